"""The evaluation run: every record under every mode, scored field by field.

One plan covers all modes.  OCR outcomes are computed once per backend and
rules run once per (receipt, backend); only then do rows fan out over the
broadcast mode table, pick up their model replies with one join and get
corrected and scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.operators.evaluate import compare_fields, first_records, mode_table, pair_dataset
from billfold.operators.extract import extract_entities
from billfold.plans.receipts import process_entities
from billfold.schemas import DETAIL_SCHEMA
from billfold.sources.model_log import usable_replies
from billfold.sources.ocr_log import ocr_outcomes, responses_of
from billfold.sources.paths import FOLDERS, Folders

NO_RESPONSE = "no OCR response"


@dataclass
class Evaluation:
    """Details (8 rows per successful receipt and mode) and per-mode errors."""

    details: DataFrame
    errors: DataFrame


def backends_of(eval_modes: DataFrame) -> list[str]:
    """The OCR backends that the evaluation modes name."""
    return sorted(r[0] for r in eval_modes.select("ocr_backend").distinct().collect())


def mode_runs(records: DataFrame, outcomes: DataFrame, eval_modes: DataFrame, backends=None) -> DataFrame:
    """Records fanned out over the modes' backends and joined to their final OCR outcome.

    ``backends`` narrows the evaluation to some of them.
    """
    backends = backends or backends_of(eval_modes)
    fanned = records.select(
        "receipt_id", "image_path", "ground_truth", F.explode(F.array(*[F.lit(b) for b in backends])).alias("backend")
    )
    return fanned.join(
        outcomes.select("image_path", "backend", "status", "error", "lines"), ["image_path", "backend"], "left"
    )


def quarantine_errors(runs: DataFrame, eval_modes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (receipt, backend) runs into successes and per-mode failures."""
    modes = mode_table(eval_modes)
    ok = runs.where(F.col("status") == "ok")
    failed = runs.where(F.col("status").isNull() | (F.col("status") != "ok")).join(
        modes, F.col("backend") == F.col("ocr_backend")
    ).select("mode", "image_path", F.coalesce(F.col("error"), F.lit(NO_RESPONSE)).alias("error"))
    return ok, failed


def score_runs(ok_runs: DataFrame, eval_modes: DataFrame, model_replies: DataFrame | None) -> DataFrame:
    """Extract, fan out over modes, merge replies, correct and score."""
    entities = extract_entities(
        ok_runs, keys=("receipt_id", "image_path", "backend", "ground_truth"), lines_col="lines"
    )
    modes = mode_table(eval_modes)
    per_mode = entities.join(modes, F.col("backend") == F.col("ocr_backend")).drop("ocr_backend")
    if model_replies is not None:
        per_mode = per_mode.join(usable_replies(model_replies), ["image_path", "mode"], "left")
    processed = process_entities(per_mode)
    return compare_fields(
        processed, keys=("mode", "image_path"), predicted="corrected_entities", truth="ground_truth"
    ).select(*[f.name for f in DETAIL_SCHEMA.fields])


def evaluate_modes(
    image_files: DataFrame,
    label_files: DataFrame,
    box_files: DataFrame,
    ocr_responses: DataFrame,
    model_replies: DataFrame | None,
    eval_modes: DataFrame,
    split: str = "test",
    limit: int | None = None,
    backends=None,
    keep_runs=None,
    folders: Folders = FOLDERS,
) -> Evaluation:
    """Details and errors of every mode for the records of a split.

    Both outputs come from the same (receipt, backend) runs.  A caller that
    computes both passes ``keep_runs``, a function that stores a DataFrame and
    returns the stored copy, so the OCR log is reduced only once.
    """
    records = pair_dataset(image_files, label_files, box_files, split, folders)
    if limit is not None:
        chosen = first_records(records, limit).select("receipt_id")
        records = records.join(chosen, "receipt_id", "left_semi")
        ocr_responses = responses_of(ocr_responses, records)
    runs = mode_runs(records, ocr_outcomes(ocr_responses), eval_modes, backends)
    if keep_runs is not None:
        runs = keep_runs(runs)
    ok, errors = quarantine_errors(runs, eval_modes)
    details = score_runs(ok, eval_modes, model_replies)
    return Evaluation(details=details, errors=errors)
