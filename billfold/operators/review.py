"""Review tables and keyword question answering over receipt results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.columns import strip_ws
from billfold.schemas import FIELDS

DEFAULT_THRESHOLD = 0.65

# Answers for the keyword branches: the keywords that select a field, the
# field, and the reply when the field is empty.
QUESTION_RULES = (
    (("total",), "total", "Total is not confidently available."),
    (("vendor", "seller"), "vendor_name", "Vendor is not confidently available."),
    (("date",), "date", "Date is not confidently available."),
    (("address",), "address", "Address is not confidently available."),
)
UNCERTAIN_WORDS = ("uncertain", "confidence")
NO_UNCERTAIN = "No fields are currently flagged as uncertain."
NO_FIELDS = "No structured fields are available."


def review_table(results: DataFrame, keys=("image_path", "ocr_backend")) -> DataFrame:
    """Eight rows per receipt: raw and corrected value with confidence."""
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col("extracted_entities")[f].alias("raw_value"),
                F.col("corrected_entities")[f].alias("corrected_value"),
                F.try_element_at(F.col("corrected_entities.field_confidence"), F.lit(f)).alias("confidence"),
            )
            for f in FIELDS
        ]
    )
    return results.select(*keys, F.inline_outer(rows))


def uncertain(field_confidence: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Field names whose confidence is strictly below ``threshold``, in map order."""
    return F.map_keys(F.map_filter(F.coalesce(field_confidence, F.create_map().cast("map<string,double>")),
                                   lambda k, v: v < F.lit(threshold)))


def uncertain_fields(results: DataFrame, threshold: float = DEFAULT_THRESHOLD, keys=("image_path", "ocr_backend")) -> DataFrame:
    return results.select(*keys, uncertain(F.col("corrected_entities.field_confidence"), threshold).alias("uncertain"))


def _py_repr(s: Column) -> Column:
    """A string as Python's repr() writes it for ordinary text."""
    has_single = s.contains("'")
    has_double = s.contains('"')
    escaped = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    single = F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(has_single & ~has_double, double).otherwise(single)


def supported_fields(entities: Column) -> Column:
    """'{'vendor_name': 'X', ...}' over the non-empty fields, in field order."""
    parts = F.array(
        *[
            F.when(
                F.coalesce(entities[f], F.lit("")) != "",
                F.concat(F.lit(f"'{f}': "), _py_repr(entities[f])),
            )
            for f in FIELDS
        ]
    )
    present = F.filter(parts, lambda p: p.isNotNull())
    return F.when(F.size(present) > 0, F.concat(F.lit("Supported fields: {"), F.array_join(present, ", "), F.lit("}"))).otherwise(
        F.lit(NO_FIELDS)
    )


def answer(question: Column, entities: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Keyword answer from structured fields only; null without entities."""
    q = F.lower(strip_ws(F.coalesce(question, F.lit(""))))
    out = None
    for words, field, empty in QUESTION_RULES:
        hit = F.lit(False)
        for w in words:
            hit = hit | q.contains(w)
        value = entities[field]
        ans = F.when(F.coalesce(value, F.lit("")) != "", value).otherwise(F.lit(empty))
        out = F.when(hit, ans) if out is None else out.when(hit, ans)
    unc_hit = q.contains(UNCERTAIN_WORDS[0]) | q.contains(UNCERTAIN_WORDS[1])
    flagged = uncertain(entities["field_confidence"], threshold)
    unc = F.when(F.size(flagged) > 0, F.array_join(flagged, ", ")).otherwise(F.lit(NO_UNCERTAIN))
    out = out.when(unc_hit, unc).otherwise(supported_fields(entities))
    return F.when(entities.isNotNull(), out)


def answer_questions(questions: DataFrame, results: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One answer per question from the corrected entities of its image."""
    ents = results.select("image_path", F.col("corrected_entities").alias("_e"))
    return questions.join(ents, "image_path", "left").select(
        "question_id", "image_path", "question", answer(F.col("question"), F.col("_e"), threshold).alias("answer")
    )
