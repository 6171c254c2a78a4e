"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame.  ``tables_dir`` holds one Parquet table per input:
image_files, box_files, label_files, ocr_responses, model_replies,
questions and eval_modes.  Jobs that write files do so in a new folder under
the session's shared checkpoint folder (see :mod:`billfold.storage`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions.columns import is_json_object, normalize_currency, normalize_date, normalize_for_field
from billfold.functions.columns import normalize_text as _normalize_text
from billfold.functions.columns import normalize_whitespace as _normalize_whitespace
from billfold.functions.columns import salvage_json as _salvage
from billfold.operators import correct as _correct
from billfold.operators import evaluate as _evaluate
from billfold.operators import extract as _extract
from billfold.operators import inference as _inference
from billfold.operators import merge as _merge
from billfold.operators import ocr_quality as _ocr_quality
from billfold.operators import reports as _reports
from billfold.operators import review as _review
from billfold.plans import evaluation as _evaluation
from billfold.plans.receipts import ENTITY_COLUMNS, entity_struct, process_entities, results_from_receipts
from billfold.schemas import DETAIL_SCHEMA, FIELDS, MONEY_FIELDS, SUMMARY_SCHEMA, TEXT_FIELDS
from billfold.sinks import outputs as _outputs
from billfold.sources import boxes as _boxes
from billfold.sources import files as _files
from billfold.sources import folders as _folders
from billfold.sources import labels as _labels
from billfold.sources import model_log as _model_log
from billfold.sources import ocr_log as _ocr_log
from billfold.sources.paths import FOLDERS, IMAGE_EXTENSIONS, Folders, extension, stem
from billfold.storage import new_run_dir, write_parquet

INPUT_TABLES = (
    "image_files",
    "box_files",
    "label_files",
    "ocr_responses",
    "model_replies",
    "questions",
    "eval_modes",
)


class Tables:
    """Lazy access to the input tables of a folder by attribute name."""

    folders: Folders = FOLDERS

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "dir"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.dir}/{name}.parquet")
        return self._cache[name]


# ---------------------------------------------------------------- shared steps


def _all_images(image_files: DataFrame) -> DataFrame:
    """Image paths of every split."""
    return image_files.where(
        F.col("image_path").rlike(r"^[^/]+/img/") & extension("image_path").isin(*IMAGE_EXTENSIONS)
    ).select("image_path")


def _log_receipts(t: Tables) -> DataFrame:
    """Every successful final OCR outcome of the log with its lines."""
    out = _ocr_log.ocr_outcomes(t.ocr_responses).where(F.col("status") == "ok")
    return out.select("image_path", "backend", F.col("lines"))


def _log_clean(t: Tables) -> DataFrame:
    r = _log_receipts(t)
    return r.select(
        "image_path",
        "backend",
        _extract.raw_text(F.col("lines")).alias("raw_text"),
        _extract.clean_lines(F.col("lines")).alias("clean"),
    )


def _assembled(
    t: Tables, split: str, backends=None, all_splits: bool = False, only: DataFrame | None = None
) -> DataFrame:
    """OCR lines and raw text per (image, backend), by default for all backends of the log.

    ``only`` limits the images before the log is reduced.
    """
    images = _all_images(t.image_files) if all_splits else _files.image_paths(t.image_files, split)
    if only is not None:
        images = images.join(only.select("image_path"), "image_path", "left_semi")
    log = t.ocr_responses if only is None else _ocr_log.responses_of(t.ocr_responses, only)
    ok = _ocr_log.ocr_outcomes(log).where(F.col("status") == "ok")
    if backends is not None:
        ok = ok.where(F.col("backend").isin(*backends))
    return images.select("image_path").join(ok.select("image_path", "backend", "lines"), "image_path").select(
        "image_path",
        "backend",
        F.col("lines").alias("ocr_lines"),
        _extract.raw_text(F.col("lines")).alias("raw_text"),
        F.size("lines").cast("int").alias("num_lines"),
    )


def _results(
    t: Tables, split: str = "test", backends=None, all_splits: bool = False, only: DataFrame | None = None
) -> DataFrame:
    return results_from_receipts(_assembled(t, split, backends, all_splits, only))


def _model_modes(t: Tables, mode: str | None) -> DataFrame:
    modes = _evaluate.mode_table(t.eval_modes).where(F.col("use_model"))
    if mode is not None:
        modes = modes.where(F.col("mode") == mode)
    return modes


def _model_entities(t: Tables, split: str, mode: str | None) -> DataFrame:
    """Rule entities of the model modes' backends, with their usable replies."""
    receipts = _assembled(t, split)
    entities = _extract.extract_entities(receipts, keys=("image_path", "backend", "ocr_lines"))
    per_mode = entities.join(_model_modes(t, mode), F.col("backend") == F.col("ocr_backend")).drop("ocr_backend")
    return per_mode.join(_model_log.usable_replies(t.model_replies), ["image_path", "mode"], "left")


def _evaluation_of(t: Tables, split: str = "test", limit: int | None = None, keep_runs=None) -> _evaluation.Evaluation:
    return _evaluation.evaluate_modes(
        t.image_files, t.label_files, t.box_files, t.ocr_responses, t.model_replies, t.eval_modes, split, limit,
        keep_runs=keep_runs, folders=t.folders,
    )


def _details(t: Tables, split: str = "test", limit: int | None = None) -> DataFrame:
    return _evaluation_of(t, split, limit).details


def _mode_names(t: Tables) -> list[str]:
    rows = t.eval_modes.select("mode", "position").collect()
    return [r["mode"] for r in sorted(rows, key=lambda r: (r["position"], r["mode"]))]


def _records(t: Tables, split: str = "test") -> DataFrame:
    return _evaluate.pair_dataset(t.image_files, t.label_files, t.box_files, split)


def _label_long(t: Tables, fields=FIELDS) -> DataFrame:
    canon = _labels.canonicalize_labels(t.label_files)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return canon.select("label_path", F.inline_outer(rows))


def _materialized_evaluation(spark: SparkSession, t: Tables, job: str, split: str, limit: int | None):
    """Details and errors written once to a run folder and read back."""
    run = new_run_dir(spark, job)
    ev = _evaluation_of(t, split, limit, keep_runs=lambda runs: write_parquet(runs, f"{run}/tables/runs"))
    details = write_parquet(ev.details, f"{run}/tables/details")
    errors = write_parquet(ev.errors, f"{run}/tables/errors")
    return run, details, errors


def _stored_summary(details: DataFrame, run: str) -> DataFrame:
    """The field summary (modes x fields rows) computed once and stored.

    Mode tables, the ordered report and the three pivots all read this copy,
    so the details are aggregated once rather than once per report.
    """
    return write_parquet(_reports.field_summary(details), f"{run}/tables/field_summary")


def _report_tables(details: DataFrame, t: Tables, summary: DataFrame) -> dict[str, DataFrame]:
    modes = _mode_names(t)
    ordered = _reports.order_reports(summary, t.eval_modes).orderBy("ordinal").drop("ordinal")
    return {
        "field_summary": ordered,
        "overall_summary": _reports.overall_summary(details).orderBy("mode"),
        "exact_match_pivot": _reports.exact_match_pivot(summary, modes).orderBy("field"),
        "fuzzy_score_pivot": _reports.fuzzy_score_pivot(summary, modes).orderBy("field"),
        "extracted_count_pivot": _reports.extracted_count_pivot(summary, modes).orderBy("field"),
    }


# ---------------------------------------------------------------- sources


def ingest_images(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Receipt images of a split with stem, format, size and readability."""
    return _files.ingest_images(Tables(spark, tables_dir).image_files, split)


def ingest_box_files(spark: SparkSession, tables_dir: str, split: str = "test", keep_blank: bool = False) -> DataFrame:
    """Annotation box files of a split as ordered OCR lines."""
    return _boxes.ingest_box_files(Tables(spark, tables_dir).box_files, split, keep_blank)


def ingest_labels(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Parse a split's label files; write the labels and the quarantine."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "ingest_labels")
    # Parse once; both written tables are cut from the stored parse.
    parsed = write_parquet(_labels.label_table(t.label_files, split), f"{run}/parsed")
    labels, quarantine = _labels.split_label_table(parsed)
    write_parquet(quarantine, f"{run}/quarantine")
    return write_parquet(labels, f"{run}/labels")


def pair_dataset(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Evaluation records: each image with its chosen label and box file."""
    return _records(Tables(spark, tables_dir), split)


def scan_split(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """A split's image, label and box files by kind."""
    t = Tables(spark, tables_dir)
    return _files.scan_split(t.image_files, t.label_files, t.box_files, split)


def read_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded text of every label and box file."""
    t = Tables(spark, tables_dir)
    return _files.read_text_files(t.label_files, t.box_files)


def read_json_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labels.read_json_labels(Tables(spark, tables_dir).label_files)


def read_kv_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labels.read_kv_labels(Tables(spark, tables_dir).label_files)


def read_freetext_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labels.read_freetext_labels(Tables(spark, tables_dir).label_files)


def canonicalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labels.canonicalize_labels(Tables(spark, tables_dir).label_files)


def collect_ocr_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final OCR lines per image and backend, with error rows for failures."""
    return _ocr_log.collect_ocr_lines(Tables(spark, tables_dir).ocr_responses)


def latest_ocr_responses(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current outcome per image and backend; a later call with the same ``state_dir`` merges in new files only."""
    from billfold.streaming import jobs as streams

    state_dir = state_dir or new_run_dir(spark, "latest_ocr_responses")
    return streams.stream_latest_responses(spark, tables_dir, state_dir, file_name="ocr_responses.parquet")


def latest_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_log.latest_model_replies(Tables(spark, tables_dir).model_replies)


def flatten_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ocr_log.flatten_detections(Tables(spark, tables_dir).ocr_responses)


def parse_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ocr_log.parse_transcripts(Tables(spark, tables_dir).ocr_responses)


def salvage_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON object cut out of every distinct OCR and model reply."""
    t = Tables(spark, tables_dir)
    ocr = t.ocr_responses.where(F.col("reply").isNotNull()).select(
        F.lit("ocr").alias("source"), F.col("response_id").alias("id"), "reply"
    )
    model = t.model_replies.where(F.col("reply").isNotNull()).select(
        F.lit("model").alias("source"), F.col("reply_id").alias("id"), "reply"
    )
    both = ocr.unionByName(model).dropDuplicates(["source", "id"])
    js = _salvage(F.col("reply"))
    return both.select("source", F.col("id").cast("bigint").alias("id"), js.alias("json")).select(
        "source", "id", "json", is_json_object(F.col("json")).alias("valid")
    )


# ---------------------------------------------------------------- extraction


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _log_clean(Tables(spark, tables_dir))
    return r.select("image_path", "backend", F.col("clean").alias("clean_lines"))


def extract_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _log_clean(Tables(spark, tables_dir))
    return r.select("image_path", "backend", _extract.vendor_name(F.col("clean")).alias("vendor_name"))


def extract_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _log_clean(Tables(spark, tables_dir))
    return r.select("image_path", "backend", _extract.date_field(F.col("raw_text")).alias("date"))


def extract_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _log_clean(Tables(spark, tables_dir))
    return r.select("image_path", "backend", _extract.time_field(F.col("raw_text")).alias("time"))


def extract_receipt_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _log_clean(Tables(spark, tables_dir))
    return r.select(
        "image_path",
        "backend",
        _extract.receipt_number(F.col("raw_text"), F.col("clean")).alias("receipt_number"),
    )


def extract_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _log_clean(Tables(spark, tables_dir))
    return r.select("image_path", "backend", F.inline_outer(_extract.amounts(F.col("clean")))).where(F.col("token").isNotNull()).select(
        "image_path",
        "backend",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("pos").cast("int").alias("pos"),
        "token",
        "amount",
    )


def extract_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _log_clean(Tables(spark, tables_dir))
    return r.select("image_path", "backend", _extract.address(F.col("clean")).alias("address"))


def money_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _log_clean(Tables(spark, tables_dir))
    return r.select("image_path", "backend", _extract.money_fields(F.col("clean")).alias("m")).select(
        "image_path", "backend", "m.subtotal", "m.tax", "m.total"
    )


def fallback_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _log_clean(Tables(spark, tables_dir))
    return r.select(
        "image_path",
        "backend",
        _extract.fallback_total(_extract.money_fields(F.col("clean"))["total"], _extract.amounts(F.col("clean"))).alias(
            "total"
        ),
    )


def assemble_receipts(spark: SparkSession, tables_dir: str, split: str = "test", backends=None) -> DataFrame:
    """Successful receipts of a split per backend: ordered lines and raw text."""
    return _assembled(Tables(spark, tables_dir), split, backends)


def field_confidence(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    a = _assembled(Tables(spark, tables_dir), split)
    return a.select(
        "image_path",
        "backend",
        _extract.mean_confidence(F.col("ocr_lines")).alias("mean_confidence"),
        _extract.field_confidence(F.col("ocr_lines")).alias("field_confidence"),
    )


def extract_entities(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Rule-based fields of every receipt of a split, per backend."""
    a = _assembled(Tables(spark, tables_dir), split)
    return _extract.extract_entities(a).drop("correction_notes")


def correct_entities(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    a = _assembled(Tables(spark, tables_dir), split)
    return _correct.correct_entities(_extract.extract_entities(a)).select("image_path", "backend", *FIELDS)


def correction_audit(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    a = _assembled(Tables(spark, tables_dir), split)
    return _correct.correction_audit(_extract.extract_entities(a))


# ---------------------------------------------------------------- model merges


def build_requests(spark: SparkSession, tables_dir: str, split: str = "test", mode: str | None = None) -> DataFrame:
    """Fill and correction requests for every receipt of the model modes."""
    t = Tables(spark, tables_dir)
    receipts = _assembled(t, split)
    entities = _extract.extract_entities(receipts, keys=("image_path", "backend", "ocr_lines"))
    per_mode = entities.join(_model_modes(t, mode), F.col("backend") == F.col("ocr_backend"))
    return _inference.build_requests(per_mode.withColumnRenamed("ocr_lines", "lines"))


def fill_missing_fields(spark: SparkSession, tables_dir: str, split: str = "test", mode: str | None = None) -> DataFrame:
    """Rule entities of the model modes after the fill merge."""
    filled = _merge.fill_missing_fields(_model_entities(Tables(spark, tables_dir), split, mode), "fill_reply")
    return filled.select("image_path", "mode", *_merge.FILL_FIELDS)


def apply_corrections(spark: SparkSession, tables_dir: str, split: str = "test", mode: str | None = None) -> DataFrame:
    """Corrected entities of the model modes after the correction merge."""
    ents = _model_entities(Tables(spark, tables_dir), split, mode)
    corrected = _merge.apply_corrections(
        _correct.correct_entities(_merge.fill_missing_fields(ents, "fill_reply")), "correction_reply"
    )
    return corrected.select("image_path", "mode", *FIELDS, "correction_notes")


def reply_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest model replies counted by how the merge rules will treat them."""
    latest = _model_log.latest_model_replies(Tables(spark, tables_dir).model_replies)
    return _merge.with_reply_outcome(latest.select("mode", "task", "reply")).groupBy(
        "mode", "task", "outcome"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("pairs"))


# ---------------------------------------------------------------- results, review


def review_table(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _review.review_table(_results(Tables(spark, tables_dir), split))


def uncertain_fields(spark: SparkSession, tables_dir: str, split: str = "test", threshold: float = 0.65) -> DataFrame:
    return _review.uncertain_fields(_results(Tables(spark, tables_dir), split), threshold)


def answer_questions(
    spark: SparkSession, tables_dir: str, backend: str = "detector", threshold: float = 0.65
) -> DataFrame:
    """Keyword answers to every stored question from its receipt's fields."""
    t = Tables(spark, tables_dir)
    # Only receipts that were asked about are extracted.
    results = _results(t, backends=(backend,), all_splits=True, only=t.questions)
    return _review.answer_questions(t.questions, results, threshold)


def write_results(spark: SparkSession, tables_dir: str, split: str = "test", out_dir: str | None = None) -> DataFrame:
    """Save full results as JSON per backend and return them read back.

    Results written to the same ``out_dir`` again take the place of the earlier ones.
    """
    results = _results(Tables(spark, tables_dir), split)
    back = _outputs.write_results(results, out_dir or new_run_dir(spark, "write_results"))
    return back.select("stem", "ocr_backend", "image_path", "raw_text")


def write_entities(spark: SparkSession, tables_dir: str, split: str = "test", out_dir: str | None = None) -> DataFrame:
    """Save the corrected fields as JSON per backend and return them read back; reruns as in ``write_results``."""
    results = _results(Tables(spark, tables_dir), split)
    return _outputs.write_entities(results, out_dir or new_run_dir(spark, "write_entities"))


# ---------------------------------------------------------------- evaluation


def unpivot_fields(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _evaluate.unpivot_fields(_records(Tables(spark, tables_dir), split))


def attach_truth(spark: SparkSession, tables_dir: str, split: str = "test", backend: str = "detector") -> DataFrame:
    """Corrected predictions of one backend next to their labels."""
    t = Tables(spark, tables_dir)
    results = _results(t, split, (backend,)).withColumnRenamed("image_path", "receipt_id")
    return _evaluate.attach_truth(results, _records(t, split))


def compare_fields(spark: SparkSession, tables_dir: str, split: str = "test", backend: str = "detector") -> DataFrame:
    paired = attach_truth(spark, tables_dir, split, backend).withColumnRenamed("receipt_id", "image_path")
    return _evaluate.compare_fields(paired)


def fuzzy_score(spark: SparkSession, tables_dir: str, split: str = "test", backend: str = "detector") -> DataFrame:
    return compare_fields(spark, tables_dir, split, backend).select("image_path", "field", "fuzzy_score")


def expand_modes(spark: SparkSession, tables_dir: str, split: str = "test", backends=None) -> DataFrame:
    """Records under every mode; ``backends`` names those available, all by default."""
    t = Tables(spark, tables_dir)
    return _evaluate.expand_modes(_records(t, split), t.eval_modes, backends or _evaluation.backends_of(t.eval_modes))


def first_records(spark: SparkSession, tables_dir: str, split: str = "test", limit: int | None = None) -> DataFrame:
    return _evaluate.first_records(_records(Tables(spark, tables_dir), split), limit)


def quarantine_errors(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Per-mode failures: the final OCR outcome failed or never arrived."""
    return _evaluation_of(Tables(spark, tables_dir), split).errors


def evaluate_modes(spark: SparkSession, tables_dir: str, split: str = "test", limit: int | None = None) -> DataFrame:
    """Score all modes; write details and errors as CSV per mode."""
    t = Tables(spark, tables_dir)
    run, details, errors = _materialized_evaluation(spark, t, "evaluate_modes", split, limit)
    _outputs.write_mode_tables(details, _stored_summary(details, run), run)
    _outputs.write_errors(errors, run)
    return details


def evaluation_reports(spark: SparkSession, tables_dir: str, split: str = "test", limit: int | None = None) -> DataFrame:
    """All evaluation outputs written; returns the ordered combined summary."""
    t = Tables(spark, tables_dir)
    run, details, errors = _materialized_evaluation(spark, t, "evaluation_reports", split, limit)
    summary = _stored_summary(details, run)
    reports = _report_tables(details, t, summary)
    _outputs.write_mode_tables(details, summary, run)
    _outputs.write_errors(errors, run)
    _outputs.write_reports(reports, run)
    return reports["field_summary"]


def read_metrics(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Write an evaluation, then reload its details from the CSV files."""
    run = new_run_dir(spark, "read_metrics")
    save_evaluation(Tables(spark, tables_dir), run, split)
    return _outputs.read_metrics(spark, run)["details"]


def write_mode_tables(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    t = Tables(spark, tables_dir)
    run, details, _ = _materialized_evaluation(spark, t, "write_mode_tables", split, None)
    return _outputs.write_mode_tables(details, _stored_summary(details, run), run)


def write_errors(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "write_errors")
    return _outputs.write_errors(_evaluation_of(t, split).errors, run)


def write_reports(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    t = Tables(spark, tables_dir)
    run, details, _ = _materialized_evaluation(spark, t, "write_reports", split, None)
    return _outputs.write_reports(_report_tables(details, t, _stored_summary(details, run)), run)


def field_summary(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _reports.field_summary(_details(Tables(spark, tables_dir), split))


def overall_summary(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _reports.overall_summary(_details(Tables(spark, tables_dir), split)).orderBy("mode")


def approx_overall_summary(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _reports.overall_summary(_details(Tables(spark, tables_dir), split), approximate=True)


def _pivot(spark: SparkSession, tables_dir: str, split: str, metric: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    summary = _reports.field_summary(_details(t, split))
    return _reports.pivot_summary(summary, metric, _mode_names(t)).orderBy("field")


def exact_match_pivot(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _pivot(spark, tables_dir, split, "exact_match_accuracy")


def fuzzy_score_pivot(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _pivot(spark, tables_dir, split, "avg_fuzzy_score")


def extracted_count_pivot(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _pivot(spark, tables_dir, split, "num_entities_extracted")


def order_reports(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    t = Tables(spark, tables_dir)
    return _reports.order_reports(_reports.field_summary(_details(t, split)), t.eval_modes)


def _details_by_mode(spark: SparkSession, t: Tables, job: str, split: str) -> dict[str, DataFrame]:
    """Details computed once, stored partitioned by mode, read back per mode.

    Each per-mode table reads only its own partition, so splitting the
    details costs one pass over them instead of one evaluation per mode.
    """
    path = f"{new_run_dir(spark, job)}/tables/details"
    _details(t, split).write.partitionBy("mode").parquet(path)
    stored = spark.read.schema(DETAIL_SCHEMA).parquet(path).select(*DETAIL_SCHEMA.fieldNames())
    return {m: stored.where(F.col("mode") == m) for m in _mode_names(t)}


def combine_summaries(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Per-mode field summaries tagged with their mode and stacked."""
    t = Tables(spark, tables_dir)
    parts = _details_by_mode(spark, t, "combine_summaries", split)
    by_mode = {m: _reports.field_summary(d).drop("mode") for m, d in parts.items()}
    out = _reports.combine_summaries(by_mode)
    return out if out is not None else spark.createDataFrame([], SUMMARY_SCHEMA)


def combine_details(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Per-mode detail tables stacked into one, duplicates kept."""
    t = Tables(spark, tables_dir)
    parts = list(_details_by_mode(spark, t, "combine_details", split).values())
    return _reports.combine_tables(parts, spark.createDataFrame([], DETAIL_SCHEMA))


def metric_series(spark: SparkSession, tables_dir: str, split: str = "test", metric: str = "exact") -> DataFrame:
    return _reports.metric_series(_reports.field_summary(_details(Tables(spark, tables_dir), split)), metric)


def filter_details(
    spark: SparkSession,
    tables_dir: str,
    split: str = "test",
    mode: str = "All",
    field: str = "All",
    mismatches_only: bool = False,
) -> DataFrame:
    return _reports.filter_details(_details(Tables(spark, tables_dir), split), mode, field, mismatches_only)


def mode_disagreement(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _reports.mode_disagreement(_details(Tables(spark, tables_dir), split))


def vendor_accuracy(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return _reports.vendor_accuracy(_details(Tables(spark, tables_dir), split))


# ---------------------------------------------------------------- label values


def normalize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = _label_long(Tables(spark, tables_dir))
    return long.select("label_path", "field", "value", _normalize_whitespace(F.col("value")).alias("normalized"))


def normalize_currency_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = _label_long(Tables(spark, tables_dir), MONEY_FIELDS)
    return long.select("label_path", "field", "value", normalize_currency(F.col("value")).alias("normalized"))


def normalize_date_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    canon = _labels.canonicalize_labels(Tables(spark, tables_dir).label_files)
    return canon.select("label_path", F.col("date").alias("value"), normalize_date(F.col("date")).alias("normalized"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = _label_long(Tables(spark, tables_dir), TEXT_FIELDS)
    return long.select("label_path", "field", "value", _normalize_text(F.col("value")).alias("normalized"))


def normalize_for_field_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    canon = _labels.canonicalize_labels(Tables(spark, tables_dir).label_files)
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), normalize_for_field(f, F.col(f)).alias("normalized"))
            for f in FIELDS
        ]
    )
    return canon.select("label_path", F.inline_outer(rows))


# ---------------------------------------------------------------- data quality


def label_quality_report(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Label files per format and how often each canonical field is filled."""
    table = _labels.label_table(Tables(spark, tables_dir).label_files, split)
    keys = _labels.LABEL_KEYS
    agg = table.groupBy("label_format").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.count_if(F.col(k).isNotNull() & (F.col("label_format") != "error")).alias(k) for k in keys],
    )
    rows = F.array(*[F.struct(F.lit(k).alias("field"), F.col(k).cast("bigint").alias("filled")) for k in keys])
    return agg.select("label_format", F.col("files").cast("bigint").alias("files"), F.inline_outer(rows)).select(
        "label_format", "field", "files", "filled"
    )


def dataset_coverage(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Images without labels or boxes, orphan labels and boxes, shared stems."""
    t = Tables(spark, tables_dir)
    files = _files.scan_split(t.image_files, t.label_files, t.box_files, split)
    per_stem = files.groupBy("stem").agg(
        F.count_if(F.col("kind") == "image").alias("images"),
        F.count_if(F.col("kind") == "label").alias("labels"),
        F.count_if(F.col("kind") == "box").alias("boxes"),
    )
    joined = files.join(per_stem, "stem")
    same_kind = (
        F.when(F.col("kind") == "image", F.col("images"))
        .when(F.col("kind") == "label", F.col("labels"))
        .otherwise(F.col("boxes"))
    )
    problems = F.array(
        F.when((F.col("kind") == "image") & (F.col("labels") == 0), F.lit("no_label")),
        F.when((F.col("kind") == "image") & (F.col("boxes") == 0), F.lit("no_box")),
        F.when((F.col("kind") != "image") & (F.col("images") == 0), F.lit("orphan")),
        F.when(same_kind > 1, F.lit("shared_stem")),
    )
    return joined.select("kind", "path", "stem", F.explode_outer(F.filter(problems, lambda p: p.isNotNull())).alias("problem")).where(F.col("problem").isNotNull()).select(
        "kind", "problem", "path", "stem"
    )


def ocr_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts failing recognition per backend and error class."""
    log = Tables(spark, tables_dir).ocr_responses
    # Error classes never look at detector lines: nulling them keeps the
    # blocks column out of the scan and out of the shuffle.
    final = _ocr_log.final_responses(log.withColumn("blocks", F.lit(None).cast(log.schema["blocks"].dataType)))
    reply_error = F.when(
        (F.col("backend") == "multimodal") & F.col("attempt_error").isNull(),
        _ocr_log.transcript_error(F.col("reply")),
    )
    cls = F.when(F.col("attempt_error").isNotNull(), F.trim(F.substring_index(F.col("attempt_error"), ":", 1))).when(
        reply_error.isNotNull(), F.lit("invalid_reply")
    )
    return final.select("backend", "image_path", cls.alias("error_class")).where(F.col("error_class").isNotNull()).groupBy(
        "backend", "error_class"
    ).agg(F.count_distinct("image_path").cast("bigint").alias("receipts"))


# ---------------------------------------------------------------- box files as OCR


def process_box_receipts(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Score rule extraction on annotation box files, mode 'box'; receipts without one are written as errors."""
    run = new_run_dir(spark, "process_box_receipts")
    details, errors = box_evaluation(Tables(spark, tables_dir), split)
    _outputs.write_errors(errors, run)
    return write_parquet(details, f"{run}/details")


def box_evaluation(t: Tables, split: str = "test") -> tuple[DataFrame, DataFrame]:
    records = _records(t, split)
    boxes = _boxes.read_box_receipts(t.box_files, split).select("box_path", "lines")
    with_box = records.where(F.col("box_path").isNotNull()).join(boxes, "box_path")
    errors = records.where(F.col("box_path").isNull()).select(
        F.lit("box").alias("mode"), "image_path", F.lit("no box file").alias("error")
    )
    entities = _extract.extract_entities(with_box, keys=("image_path", "ground_truth"), lines_col="lines")
    processed = process_entities(entities, use_model=False)
    details = _evaluate.compare_fields(processed, keys=("image_path",), predicted="corrected_entities", truth="ground_truth")
    return details.select(F.lit("box").alias("mode"), *details.columns), errors


def field_mismatch_examples(spark: SparkSession, tables_dir: str, split: str = "test", k: int = 10) -> DataFrame:
    """What the rules get wrong most often, per mode and field."""
    return _reports.field_mismatch_examples(_details(Tables(spark, tables_dir), split), k)


def confidence_calibration(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """How often fields are right at each OCR confidence, to choose the threshold for uncertain fields."""
    t = Tables(spark, tables_dir)
    runs = f"{new_run_dir(spark, 'confidence_calibration')}/runs"
    details = _evaluation_of(t, split, keep_runs=lambda found: write_parquet(found, runs)).details
    confidences = spark.read.parquet(runs).where("status = 'ok'").select(
        "image_path", F.col("backend").alias("ocr_backend"), _extract.mean_confidence(F.col("lines")).alias("mean_confidence")
    )
    return _reports.confidence_calibration(details, confidences.join(t.eval_modes.select("mode", "ocr_backend"), "ocr_backend"))


def improvement_sources(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """What the better OCR and what the model contribute to each field."""
    t = Tables(spark, tables_dir)
    return _reports.improvement_sources(_details(t, split), t.eval_modes)


def unsupported_model_values(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Values from model replies that the recognized text doesn't support."""
    return _merge.unsupported_model_values(_model_entities(Tables(spark, tables_dir), split, None))


def ocr_retry_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long images take from their first recognition attempt to their last success."""
    return _ocr_quality.retry_latency(Tables(spark, tables_dir).ocr_responses)


def ocr_text_accuracy(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """How well each backend reads receipts that have a box file; totals per backend are written beside it."""
    t = Tables(spark, tables_dir)
    boxes = _boxes.read_box_receipts(t.box_files, split).select("box_path", F.col("lines").alias("reference"))
    recognized = _log_receipts(t).withColumnRenamed("lines", "recognized")
    receipts = _records(t, split).select("image_path", "box_path").join(boxes, "box_path").join(recognized, "image_path")
    run = new_run_dir(spark, "ocr_text_accuracy")
    accuracy = write_parquet(_ocr_quality.text_accuracy(receipts), f"{run}/receipts")
    write_parquet(_ocr_quality.text_accuracy_totals(accuracy), f"{run}/totals")
    return accuracy


def save_evaluation(t: Tables, out_dir: str, split: str = "test") -> DataFrame:
    """Evaluate all modes, save details, errors and reports as CSV in ``out_dir``, and return the details."""
    spark = t.spark
    run, details, errors = _materialized_evaluation(spark, t, "save_evaluation", split, None)
    summary = _stored_summary(details, run)
    _outputs.write_mode_tables(details, summary, out_dir)
    _outputs.write_errors(errors, out_dir)
    _outputs.write_reports(_report_tables(details, t, summary), out_dir)
    return details


class FolderTables:
    """The listings of a dataset folder's split beside the logs of ``tables``.

    The folder holds ``<split>/img``, ``<split>/entities`` and ``<split>/box``.  A kind of file
    whose folder is missing is sought in the whole split.  Only labels are read, not images.
    """

    def __init__(self, tables: Tables, root: str, split: str):
        self.folders = _folders.folders_of(root, split)
        files = _folders.list_files(tables.spark, f"{root.rstrip('/')}/{split}")
        files = files.withColumn("path", F.concat(F.lit(f"{split}/"), "path"))
        labels = _files.label_listing(files.withColumnRenamed("path", "label_path"), split, self.folders.labels)
        labels = _folders.with_content(labels.withColumnRenamed("label_path", "path"), root)
        self.image_files = files.withColumnRenamed("path", "image_path")
        self.box_files = files.withColumnRenamed("path", "box_path")
        self.label_files = labels.withColumnRenamed("path", "label_path")
        self._tables = tables

    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        return getattr(self._tables, name)


def evaluate_dataset_folder(
    spark: SparkSession, root: str, tables_dir: str, split: str = "test", out_dir: str | None = None
) -> DataFrame:
    """Evaluate all modes on a folder of image, label and box files.

    Image paths relative to ``root`` find their OCR responses and model replies in the tables.
    Everything that :func:`save_evaluation` saves goes to ``out_dir`` or a new run folder.
    Raises SplitNotFound if the folder has no such split.
    """
    tables = FolderTables(Tables(spark, tables_dir), root, split)
    return save_evaluation(tables, out_dir or new_run_dir(spark, "evaluate_dataset_folder"), split)


def compare_saved_evaluations(spark: SparkSession, before_dir: str, after_dir: str) -> DataFrame:
    """What improved or broke between two saved evaluations; reads their files only.

    A folder without a saved evaluation counts as an empty one.
    """
    before, after = (_outputs.read_metrics(spark, folder)["details"] for folder in (before_dir, after_dir))
    return _reports.compare_evaluations(before, after)


# ---------------------------------------------------------------- model stages


def recognize_images(spark: SparkSession, tables_dir: str, factory) -> DataFrame:
    """Run a caller's recognizer over every image of every split."""
    return _inference.recognize_images(_files.image_contents(Tables(spark, tables_dir).image_files), factory)


def complete_requests(spark: SparkSession, tables_dir: str, factory, split: str = "test") -> DataFrame:
    """Run a caller's language model over every needed request."""
    requests = build_requests(spark, tables_dir, split).where(F.col("needed"))
    return _inference.complete_requests(requests, factory)


__all__ = [name for name in dir() if not name.startswith("_")]


# ---------------------------------------------------------------- restartable and incremental runs


class CutoffTables:
    """The input tables as they stood at ``cutoff``: files by modified_at, logs by received_at."""

    def __init__(self, tables: Tables, cutoff):
        self._t = tables
        self.spark, self.folders = tables.spark, tables.folders
        self._cutoff = cutoff

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = getattr(self._t, name)
        if "modified_at" in df.columns:
            return df.where(F.col("modified_at") <= F.lit(self._cutoff))
        if "received_at" in df.columns:
            return df.where(F.col("received_at") <= F.lit(self._cutoff))
        return df


def resume_evaluation(
    spark: SparkSession, tables_dir: str, split: str = "test", limit: int | None = None, chunks: int = 4
) -> DataFrame:
    """An evaluation that stops half way and is resumed; reports from final details."""
    from billfold.plans import incremental

    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "resume_evaluation")
    incremental.resume_evaluation(spark, t, run, split, limit, chunks, stop_after=chunks // 2)
    final = incremental.resume_evaluation(spark, t, run, split, limit, chunks)
    _outputs.write_reports(_report_tables(final.details, t, _stored_summary(final.details, run)), run)
    return final.details


def incremental_evaluation(spark: SparkSession, tables_dir: str, split: str = "test", cutoff=None) -> DataFrame:
    """Evaluate the tables as of ``cutoff``, then merge in everything newer.

    Without a cutoff, the midpoint of the OCR log's time range is used.
    """
    from billfold.plans import incremental

    t = Tables(spark, tables_dir)
    if cutoff is None:
        span = t.ocr_responses.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).collect()[0]
        # An empty log means that nothing has arrived yet.
        cutoff = span["lo"] + (span["hi"] - span["lo"]) / 2 if span["lo"] else datetime(1970, 1, 1)
    run = new_run_dir(spark, "incremental_evaluation")
    incremental.update_evaluation(CutoffTables(t, cutoff), f"{run}/state", split)
    details = incremental.update_evaluation(t, f"{run}/state", split).details
    _outputs.write_reports(_report_tables(details, t, _stored_summary(details, run)), run)
    return details


# ---------------------------------------------------------------- streams over the logs


def stream_ocr_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from billfold.streaming import jobs as streams

    return streams.stream_ocr_lines(
        spark, tables_dir, new_run_dir(spark, "stream_ocr_lines"), file_name="ocr_responses.parquet"
    )


def stream_ocr_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    from billfold.streaming import jobs as streams

    return streams.stream_ocr_health(
        spark, tables_dir, new_run_dir(spark, "stream_ocr_health"), file_name="ocr_responses.parquet"
    )


def stream_entity_upserts(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    from billfold.streaming import jobs as streams

    t = Tables(spark, tables_dir)
    return streams.stream_entity_upserts(
        spark,
        tables_dir,
        tables_dir,
        new_run_dir(spark, "stream_entity_upserts"),
        t.image_files,
        t.eval_modes,
        split,
        responses_file="ocr_responses.parquet",
        replies_file="model_replies.parquet",
    )


def stream_question_answers(spark: SparkSession, tables_dir: str, backend: str = "detector") -> DataFrame:
    from billfold.streaming import jobs as streams

    t = Tables(spark, tables_dir)
    results = _results(t, backends=(backend,), all_splits=True, only=t.questions)
    return streams.stream_question_answers(
        spark, tables_dir, new_run_dir(spark, "stream_question_answers"), results, file_name="questions.parquet"
    )
