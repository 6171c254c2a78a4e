"""Small builders for hand-made receipts."""

from pyspark.sql import functions as F

from billfold.schemas import LINES


def receipts_from_texts(spark, receipts, confidence=1.0):
    """One row per receipt: (image_path, backend, ocr_lines) from lists of texts."""
    rows = [
        (key, "detector", [(t, confidence, []) for t in texts]) for key, texts in receipts.items()
    ]
    schema = f"image_path string, backend string, ocr_lines {LINES.simpleString()}"
    return spark.createDataFrame(rows, schema)


def by_key(df, key="image_path"):
    return {r[key]: r.asDict() for r in df.collect()}


__all__ = ["receipts_from_texts", "by_key", "F"]
