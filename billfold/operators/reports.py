"""Summaries, pivots and drill-down reports over evaluation details.

Details are eight rows per receipt and mode; every report here is one
aggregation with map-side partial aggregation.  Pivots and ordered reports
work on the summary, which is at most modes x fields rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.schemas import MODE_NAMES


def _rate(flag: str) -> Column:
    return F.avg(F.col(flag).cast("double"))


def field_summary(details: DataFrame) -> DataFrame:
    """Per mode and field: extraction count, exact accuracy, mean fuzzy score."""
    return details.groupBy("mode", "field").agg(
        F.count_if(F.col("extracted")).cast("bigint").alias("num_entities_extracted"),
        _rate("exact_match").alias("exact_match_accuracy"),
        F.avg("fuzzy_score").cast("double").alias("avg_fuzzy_score"),
    )


def overall_summary(details: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row per mode; with ``approximate`` the record count is a sketch."""
    records = (
        F.approx_count_distinct("image_path", rsd) if approximate else F.count_distinct("image_path")
    )
    return details.groupBy("mode").agg(
        records.cast("bigint").alias("num_records_evaluated"),
        F.count(F.lit(1)).cast("bigint").alias("num_field_rows"),
        F.count_if(F.col("extracted")).cast("bigint").alias("num_entities_extracted"),
        _rate("exact_match").alias("overall_exact_match_accuracy"),
        F.avg("fuzzy_score").cast("double").alias("overall_avg_fuzzy_score"),
    )


def pivot_summary(summary: DataFrame, metric: str, modes=MODE_NAMES) -> DataFrame:
    """Fields by modes for one summary metric; absent modes give nulls."""
    return summary.groupBy("field").pivot("mode", list(modes)).agg(F.first(metric)).select(
        "field", *[F.col(f"`{m}`").alias(m) for m in modes]
    )


def exact_match_pivot(summary: DataFrame, modes=MODE_NAMES) -> DataFrame:
    return pivot_summary(summary, "exact_match_accuracy", modes)


def fuzzy_score_pivot(summary: DataFrame, modes=MODE_NAMES) -> DataFrame:
    return pivot_summary(summary, "avg_fuzzy_score", modes)


def extracted_count_pivot(summary: DataFrame, modes=MODE_NAMES) -> DataFrame:
    return pivot_summary(summary, "num_entities_extracted", modes)


def order_reports(summary: DataFrame, eval_modes: DataFrame) -> DataFrame:
    """Number summary rows by declared mode position, then field name.

    The summary holds at most modes x fields rows, so one ordered window
    over it is bounded; both join sides are that small, so the join strategy
    is left to adaptive execution.
    """
    with_pos = summary.join(eval_modes.select("mode", "position"), "mode", "left")
    w = Window.orderBy(F.col("position").asc_nulls_last(), "field", "mode")
    return with_pos.select(
        F.row_number().over(w).cast("bigint").alias("ordinal"),
        "mode",
        "field",
        "num_entities_extracted",
        "exact_match_accuracy",
        "avg_fuzzy_score",
    )


def combine_summaries(by_mode: dict[str, DataFrame]) -> DataFrame | None:
    """Tag each mode's field summary with its mode and stack them."""
    out = None
    for mode, df in by_mode.items():
        tagged = df.select(F.lit(mode).alias("mode"), *[c for c in df.columns if c != "mode"])
        out = tagged if out is None else out.unionByName(tagged)
    return out


def combine_tables(tables, empty: DataFrame) -> DataFrame:
    """Stack tables by column name, duplicates kept; ``empty`` when none."""
    out = None
    for df in tables:
        out = df if out is None else out.unionByName(df)
    return empty if out is None else out


def metric_series(summary: DataFrame, metric: str = "exact") -> DataFrame:
    """Chart-ready (mode, field, value) for exact accuracy or fuzzy score."""
    column = {"exact": "exact_match_accuracy", "fuzzy": "avg_fuzzy_score"}[metric]
    return summary.select("mode", "field", F.col(column).cast("double").alias("value"))


def filter_details(details: DataFrame, mode: str = "All", field: str = "All", mismatches_only: bool = False) -> DataFrame:
    """Detail rows matching every active filter; 'All' disables a filter."""
    out = details
    if mode != "All":
        out = out.where(F.col("mode") == mode)
    if field != "All":
        out = out.where(F.col("field") == field)
    if mismatches_only:
        out = out.where(~F.col("exact_match"))
    return out


def vendor_accuracy(details: DataFrame) -> DataFrame:
    """Exact accuracy by labeled vendor and mode.

    A receipt's vendor is the ground truth of its vendor_name row; the
    grouping key is attached in one pass per (mode, image) aggregation.
    """
    per_receipt = details.groupBy("mode", "image_path").agg(
        F.max(F.when(F.col("field") == "vendor_name", F.struct(F.col("ground_truth")))).alias("v"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("exact_match")).alias("hits"),
        F.count_if((F.col("field") == "vendor_name")).alias("vrows"),
        F.count_if((F.col("field") == "vendor_name") & F.col("exact_match")).alias("vhits"),
    )
    return per_receipt.groupBy("mode", F.col("v.ground_truth").alias("vendor")).agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"),
        (F.sum("hits") / F.sum("rows")).cast("double").alias("exact_match_accuracy"),
        (F.sum("vhits") / F.sum("vrows")).cast("double").alias("vendor_accuracy"),
    )


def mode_disagreement(details: DataFrame) -> DataFrame:
    """(image, field) pairs where modes predict different values."""
    agg = details.groupBy("image_path", "field").agg(
        F.count(F.lit(1)).cast("bigint").alias("modes"),
        (
            F.count_distinct(F.col("predicted"))
            + F.max(F.col("predicted").isNull().cast("int"))
        ).cast("bigint").alias("distinct_values"),
        F.max(F.col("exact_match")).alias("any_exact"),
    )
    return agg.where((F.col("modes") >= 2) & (F.col("distinct_values") > 1))


def confidence_calibration(details: DataFrame, confidences: DataFrame) -> DataFrame:
    """Exact accuracy per mode and percent of OCR confidence.

    ``confidences`` holds one mean_confidence per (mode, image_path).  Receipts
    without lines have none and form a band of their own.
    """
    percent = F.floor(F.col("mean_confidence").cast("decimal(12,6)") * 100).cast("int")
    return (
        details.join(confidences.select("mode", "image_path", percent.alias("confidence_percent")), ["mode", "image_path"])
        .groupBy("mode", "confidence_percent")
        .agg(
            F.count_distinct("image_path").alias("num_records_evaluated"),
            F.count("*").alias("num_field_rows"),
            _rate("exact_match").alias("exact_match_accuracy"),
        )
    )


def _mode_pairs(eval_modes: DataFrame) -> DataFrame:
    """Pairs of modes that differ in the OCR backend or in the use of the model, but not in both."""
    new = eval_modes.select([F.col(c).alias(f"new_{c}") for c in ("mode", "position", "ocr_backend", "use_model")])
    model = eval_modes.join(new, F.col("ocr_backend") == F.col("new_ocr_backend")).where("not use_model and new_use_model")
    in_order = F.struct("position", "mode") < F.struct("new_position", "new_mode")
    ocr = eval_modes.join(new, F.col("use_model") == F.col("new_use_model")).where(in_order & F.expr("ocr_backend <> new_ocr_backend"))
    names = [F.col("mode").alias("base_mode"), "new_mode"]
    return model.select(F.lit("model").alias("setting"), *names).union(ocr.select(F.lit("ocr").alias("setting"), *names))


def improvement_sources(details: DataFrame, eval_modes: DataFrame) -> DataFrame:
    """What a better OCR backend and what the model change per field.

    Modes that differ in one setting are compared over the receipts that both evaluated.
    """
    roles = F.array(
        F.struct(F.col("base_mode").alias("mode"), F.lit(False).alias("is_new")),
        F.struct(F.col("new_mode").alias("mode"), F.lit(True).alias("is_new")),
    )
    roles = _mode_pairs(eval_modes).select("*", F.inline(roles))
    key = ["setting", "base_mode", "new_mode", "field"]
    is_new = F.col("is_new")
    both = (
        details.join(roles, "mode")
        .groupBy(*key, "image_path")
        .agg(
            F.count("*").alias("n"),
            F.bool_or(~is_new & F.col("exact_match")).alias("base"),
            F.bool_or(is_new & F.col("exact_match")).alias("new"),
            F.max(F.when(~is_new, F.col("fuzzy_score"))).alias("base_fuzzy"),
            F.max(F.when(is_new, F.col("fuzzy_score"))).alias("new_fuzzy"),
        )
        .where("n = 2")
    )
    return both.groupBy(*key).agg(
        F.count("*").alias("receipts"),
        F.count_if(F.expr("new and not base")).alias("fixed"),
        F.count_if(F.expr("base and not new")).alias("broken"),
        _rate("base").alias("base_accuracy"),
        _rate("new").alias("new_accuracy"),
        F.avg("base_fuzzy").alias("base_fuzzy"),
        F.avg("new_fuzzy").alias("new_fuzzy"),
    )


def compare_evaluations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per mode and field, how accuracy changed between the details of two evaluations."""
    columns = ["mode", "field", "image_path", "exact_match"]
    runs = before.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).union(
        after.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    hit = F.col("exact_match").cast("int")
    receipts = runs.groupBy("mode", "field", "image_path").agg(
        F.sum("old").alias("old"),
        F.sum("new").alias("new"),
        F.sum(F.col("old") * hit).alias("old_hits"),
        F.sum(F.col("new") * hit).alias("new_hits"),
    )
    in_both = F.expr("old > 0 and new > 0")
    return receipts.groupBy("mode", "field").agg(
        F.sum("old").alias("receipts_before"),
        F.sum("new").alias("receipts_after"),
        F.try_divide(F.sum("old_hits"), F.sum("old")).alias("accuracy_before"),
        F.try_divide(F.sum("new_hits"), F.sum("new")).alias("accuracy_after"),
        F.count_if(in_both & F.expr("old_hits = 0 and new_hits > 0")).alias("fixed"),
        F.count_if(in_both & F.expr("old_hits > 0 and new_hits = 0")).alias("broken"),
    )


def field_mismatch_examples(details: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent wrong predictions per mode and field, with an example receipt.

    A missed field is a null prediction.  Fields without a label don't count.
    ``share`` is the pair's part of all mismatches of its mode and field.
    """
    wrong = details.where("not exact_match and ground_truth is not null")
    key = ["mode", "field"]
    pairs = wrong.groupBy(*key, "predicted", "ground_truth").agg(
        F.count("*").alias("receipts"), F.min("image_path").alias("example_path")
    )
    order = [F.desc("receipts"), F.asc_nulls_first("predicted"), F.asc("ground_truth")]
    top = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("rank") <= k)
    return top.join(wrong.groupBy(*key).agg(F.count("*").alias("total")), key).select(
        *key, "rank", "predicted", "ground_truth", "receipts", (F.col("receipts") / F.col("total")).alias("share"), "example_path"
    )
