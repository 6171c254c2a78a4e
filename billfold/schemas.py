"""Field lists and Spark schemas shared by all receipt jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight receipt fields, in the order every report and trail uses.
FIELDS = (
    "vendor_name",
    "receipt_number",
    "date",
    "time",
    "total",
    "subtotal",
    "tax",
    "address",
)

MONEY_FIELDS = ("total", "subtotal", "tax")
TEXT_FIELDS = ("vendor_name", "address")

BBOX = T.ArrayType(T.ArrayType(T.DoubleType()))

LINE = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("bbox", BBOX),
    ]
)
LINES = T.ArrayType(LINE)

NOTE = T.StructType(
    [
        T.StructField("field_name", T.StringType()),
        T.StructField("original_value", T.StringType()),
        T.StructField("corrected_value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
NOTES = T.ArrayType(NOTE)

FIELD_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])

TRUTH_STRUCT = T.StructType(
    [T.StructField(f, T.StringType()) for f in FIELDS]
    + [T.StructField("raw_text", T.StringType())]
)

ENTITY_STRUCT = T.StructType(
    [T.StructField(f, T.StringType()) for f in FIELDS]
    + [
        T.StructField("raw_text", T.StringType()),
        T.StructField("field_confidence", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("correction_notes", NOTES),
    ]
)

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("predicted", T.StringType()),
        T.StructField("ground_truth", T.StringType()),
        T.StructField("exact_match", T.BooleanType()),
        T.StructField("fuzzy_score", T.DoubleType()),
        T.StructField("extracted", T.BooleanType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("num_entities_extracted", T.LongType()),
        T.StructField("exact_match_accuracy", T.DoubleType()),
        T.StructField("avg_fuzzy_score", T.DoubleType()),
    ]
)

OVERALL_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("num_records_evaluated", T.LongType()),
        T.StructField("num_field_rows", T.LongType()),
        T.StructField("num_entities_extracted", T.LongType()),
        T.StructField("overall_exact_match_accuracy", T.DoubleType()),
        T.StructField("overall_avg_fuzzy_score", T.DoubleType()),
    ]
)

ERROR_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# The four evaluation configurations, in declared order: mode name, OCR
# backend and whether the language-model merges run.
DEFAULT_MODES = (
    ("raw_ocr", 1, "detector", False),
    ("improved_ocr_multimodal_llm", 2, "multimodal", False),
    ("raw_ocr_entity_llm", 3, "detector", True),
    ("improved_ocr_multimodal_llm_entity_llm", 4, "multimodal", True),
)
MODE_NAMES = tuple(m[0] for m in DEFAULT_MODES)
