"""How well and how fast the OCR backends read receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (50, 95, 99)


def retry_latency(ocr_responses: DataFrame) -> DataFrame:
    """Per backend, the seconds from an image's first attempt to its last success.

    Percentiles are exact: the smallest latency that so many percent of the
    succeeded images don't exceed.  They come from counts per whole second, of
    which there are no more than seconds in the log's period.
    """
    images = ocr_responses.groupBy("backend", "image_path").agg(
        F.min("received_at").alias("first"),
        F.max(F.when(F.col("error").isNull(), F.col("received_at"))).alias("success"),
        # Deliveries of one attempt share its id.
        (F.min("response_id") < F.max("response_id")).alias("again"),
    )
    micros = F.unix_micros("success") - F.unix_micros("first")
    counts = images.groupBy("backend", F.floor(micros / 1_000_000).alias("seconds")).agg(
        F.count("*").alias("n"), F.count_if("again").alias("retried")
    )
    success = F.col("seconds").isNotNull()
    counts = counts.withColumn("succeeded", F.when(success, F.col("n")).otherwise(0))
    backend = Window.partitionBy("backend")
    ranked = counts.withColumns(
        {"up_to": F.sum("succeeded").over(backend.orderBy("seconds")), "total": F.sum("succeeded").over(backend)}
    )

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("seconds"))).alias(f"p{p}_seconds")

    return ranked.groupBy("backend").agg(
        F.sum("n").alias("images"),
        F.sum("succeeded").alias("succeeded"),
        F.coalesce(F.sum(F.when(success, F.col("retried"))), F.lit(0).cast("long")).alias("retried"),
        *map(percentile, PERCENTILES),
        F.max("seconds").alias("max_seconds"),
    )


def _sorted_words(lines: Column) -> Column:
    """Lower-case words of all lines, in order of the alphabet."""
    text = F.array_join(lines["text"], " ")
    return F.sort_array(F.array_remove(F.split(F.lower(text), r"(?U)[\s\x1c-\x1f,]+"), ""))


def _numbered(words: Column) -> Column:
    """Sorted words, each with its number among its equals, so that bags compare as sets.

    ``words`` must be a column of its own: an expression would be computed again for every word.
    """
    return F.transform(words, lambda w, i: F.concat(w, F.lit(" "), i + 1 - F.array_position(words, w)))


def text_accuracy(receipts: DataFrame) -> DataFrame:
    """Word recall and precision of recognized lines against reference lines.

    ``receipts`` has image_path, backend, and the arrays reference and recognized.
    """
    words = receipts.select(
        "image_path", "backend", _sorted_words(F.col("reference")).alias("a"), _sorted_words(F.col("recognized")).alias("b")
    )
    numbered = words.select("image_path", "backend", _numbered(F.col("a")).alias("a"), _numbered(F.col("b")).alias("b"))
    counted = numbered.select(
        "image_path",
        "backend",
        F.size("a").cast("long").alias("reference_words"),
        F.size("b").cast("long").alias("recognized_words"),
        F.size(F.array_intersect("a", "b")).cast("long").alias("matched_words"),
    )
    return _with_rates(counted)


def text_accuracy_totals(accuracy: DataFrame) -> DataFrame:
    """Recall and precision per backend over all words of all receipts."""
    counts = ("reference_words", "recognized_words", "matched_words")
    return _with_rates(accuracy.groupBy("backend").agg(*[F.sum(c).alias(c) for c in counts]))


def _with_rates(counted: DataFrame) -> DataFrame:
    return counted.withColumns(
        {
            "recall": F.try_divide("matched_words", "reference_words"),
            "precision": F.try_divide("matched_words", "recognized_words"),
        }
    )
