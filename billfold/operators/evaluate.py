"""Pairing receipts with labels, planning modes and scoring fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.columns import normalize_for_field
from billfold.functions.fuzzy import sorted_similarity, token_sort
from billfold.schemas import FIELDS, TEXT_FIELDS, TRUTH_STRUCT
from billfold.sources.files import box_listing, image_paths
from billfold.sources.labels import LABEL_KEYS, label_table
from billfold.sources.paths import FOLDERS, Folders, stem


def null_truth() -> Column:
    return F.struct(*[F.lit(None).cast("string").alias(k) for k in LABEL_KEYS]).cast(TRUTH_STRUCT)


def pair_dataset(
    image_files: DataFrame,
    label_files: DataFrame,
    box_files: DataFrame,
    split: str = "test",
    folders: Folders = FOLDERS,
) -> DataFrame:
    """Each image of a split with at most one label and one box file by stem.

    Stems match case-sensitively.  Among files sharing a stem the greatest
    path wins, the same for every image with that stem.  The ground truth of
    a quarantined or missing label is all null.  Labels and boxes without an
    image are dropped by the left joins.
    """
    images = image_paths(image_files, split, folders.images)
    labels = label_table(label_files, split, folders.labels)
    chosen_label = labels.groupBy("stem").agg(
        F.max_by(
            F.struct(
                F.col("label_path"),
                F.when(
                    F.col("label_format") != "error",
                    F.struct(*[F.col(k) for k in LABEL_KEYS]),
                ).alias("truth"),
            ),
            F.col("label_path"),
        ).alias("l")
    ).select("stem", F.col("l.label_path").alias("label_path"), F.col("l.truth").alias("truth"))
    chosen_box = box_listing(box_files, split, folders.boxes).select(stem("box_path").alias("stem"), "box_path").groupBy(
        "stem"
    ).agg(F.max("box_path").alias("box_path"))
    return images.join(chosen_label, "stem", "left").join(chosen_box, "stem", "left").select(
        "receipt_id",
        "split",
        "image_path",
        "label_path",
        "box_path",
        F.coalesce(F.col("truth"), null_truth()).cast(TRUTH_STRUCT).alias("ground_truth"),
    )


def unpivot_fields(df: DataFrame, struct_col: str = "ground_truth", keys=("receipt_id",)) -> DataFrame:
    """Eight rows per row of ``df``: field and value, nulls kept."""
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(struct_col)[f].alias("value")) for f in FIELDS])
    return df.select(*keys, F.inline_outer(rows))


def attach_truth(results: DataFrame, records: DataFrame, key: str = "receipt_id") -> DataFrame:
    """Corrected predictions next to their labels; results without a record drop."""
    return results.join(records.select(key, "ground_truth"), key).select(
        key,
        F.struct(*[F.col("corrected_entities")[f].alias(f) for f in FIELDS]).alias("predicted"),
        F.struct(*[F.col("ground_truth")[f].alias(f) for f in FIELDS]).alias("truth"),
    )


def compare_fields(paired: DataFrame, keys=("image_path",), predicted: str = "predicted", truth: str = "truth") -> DataFrame:
    """Eight comparison rows per receipt with normalized values and scores.

    Each field is normalized with its own rule, and the two that are compared
    by similarity are scored, before the rows are exploded.  So Python sees a
    receipt once, and only where those differ.
    """
    sides = {"p": predicted, "t": truth}
    columns = {f"_{side}_{f}": normalize_for_field(f, F.col(c)[f]) for f in FIELDS for side, c in sides.items()}
    staged = paired.select(*keys, *[value.alias(name) for name, value in columns.items()])
    tokens = {f"{name}_sorted": token_sort(name) for name in columns if name[3:] in TEXT_FIELDS}
    staged = staged.withColumns(tokens)
    rows = []
    for f in FIELDS:
        p, t = F.col(f"_p_{f}"), F.col(f"_t_{f}")
        if f in TEXT_FIELDS:
            both = p.isNotNull() & t.isNotNull()
            a, b = (F.when(both, F.col(f"_{side}_{f}_sorted")) for side in sides)
            score = F.when(both, sorted_similarity(a, b)).otherwise(0.0)
        else:
            score = F.when(p == t, 100.0).otherwise(0.0)
        exact = F.coalesce(p == t, F.lit(False))
        names = ("field", "predicted", "ground_truth", "exact_match", "fuzzy_score", "extracted")
        values = (F.lit(f), p, t, exact, score.cast("double"), p.isNotNull())
        rows.append(F.struct(*[value.alias(name) for name, value in zip(names, values)]))
    return staged.select(*keys, F.inline_outer(F.array(*rows)))


def mode_table(eval_modes: DataFrame) -> DataFrame:
    """The columns of the evaluation modes that plans need."""
    return eval_modes.select("mode", "position", "ocr_backend", "use_model")


def expand_modes(records: DataFrame, eval_modes: DataFrame, backends: Iterable[str]) -> DataFrame:
    """Every record under every mode whose OCR backend is available.

    Records fan out over the available backends and meet the mode table
    in an equi-join on the backend.
    """
    modes = mode_table(eval_modes).where(F.col("ocr_backend").isin(*backends))
    fanned = records.select("receipt_id", F.explode(F.array(*[F.lit(b) for b in backends])).alias("ocr_backend"))
    return fanned.join(modes, "ocr_backend").select("receipt_id", "mode", "position", "ocr_backend", "use_model")


def first_records(records: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` records by path, compared component by component.

    ``None`` keeps all records and 0 keeps none; a negative limit is an
    error.  Rank is the 1-based position in that order.
    """
    from billfold.operators.ranking import global_rank

    if limit is not None and limit < 0:
        raise ValueError("limit must be None or >= 0")
    order = [F.split(F.col("image_path"), "/")]
    ranked = global_rank(records.select("receipt_id", "image_path"), order, "rank")
    return ranked if limit is None else ranked.where(F.col("rank") <= limit)
