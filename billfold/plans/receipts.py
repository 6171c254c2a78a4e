"""Process receipts: rules, optional model merges and correction.

``process_receipts`` gives, per receipt and backend, the entities after
extraction and after correction.  ``process_receipts_with_model`` adds the
fill merge before correction and the correction merge after it, using the
usable replies of the model log for a mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.operators.correct import correct_entities
from billfold.operators.extract import extract_entities
from billfold.operators.merge import apply_corrections, fill_missing_fields
from billfold.schemas import ENTITY_STRUCT, FIELDS

ENTITY_COLUMNS = list(FIELDS) + ["raw_text", "field_confidence", "correction_notes"]


def entity_struct(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in ENTITY_COLUMNS]).cast(ENTITY_STRUCT)


def results_from_receipts(receipts: DataFrame) -> DataFrame:
    """Rule-only results for assembled receipts (image_path, backend, ocr_lines, raw_text)."""
    entities = extract_entities(receipts, keys=("image_path", "backend", "ocr_lines"))
    extracted = entities.select(
        "image_path", "backend", "ocr_lines", entity_struct().alias("extracted_entities"), *ENTITY_COLUMNS
    )
    corrected = correct_entities(extracted)
    return corrected.select(
        "image_path", "backend", "ocr_lines", "extracted_entities", entity_struct().alias("corrected_entities")
    ).select(
        "image_path",
        F.col("backend").alias("ocr_backend"),
        "ocr_lines",
        F.col("extracted_entities.raw_text").alias("raw_text"),
        "extracted_entities",
        "corrected_entities",
        F.lit(None).cast("string").alias("error"),
    )


def process_entities(entities: DataFrame, use_model: bool | None = None) -> DataFrame:
    """From rule entities to (extracted_entities, corrected_entities).

    With a ``use_model`` column (or argument) true, the ``fill_reply`` and
    ``correction_reply`` columns are merged; otherwise they are ignored.
    """
    flag = F.col("use_model") if use_model is None else F.lit(use_model)
    has = set(entities.columns)
    df = entities
    if "fill_reply" not in has:
        df = df.withColumn("fill_reply", F.lit(None).cast("string"))
    if "correction_reply" not in has:
        df = df.withColumn("correction_reply", F.lit(None).cast("string"))
    df = df.withColumn("fill_reply", F.when(flag, F.col("fill_reply"))).withColumn(
        "correction_reply", F.when(flag, F.col("correction_reply"))
    )
    filled = fill_missing_fields(df, "fill_reply").withColumn("extracted_entities", entity_struct())
    corrected = apply_corrections(correct_entities(filled), "correction_reply")
    return corrected.withColumn("corrected_entities", entity_struct()).drop(*ENTITY_COLUMNS)
