"""Restartable and incremental evaluation runs.

``resume_evaluation`` splits the records into hash chunks of image_path and
writes each chunk's details and errors as its own committed folder; a
restart skips every chunk whose folder is committed, so finished work is
never redone and no row is written twice.

``update_evaluation`` keeps, next to the details, a fingerprint of
each (mode, image) input: the image file's time, the chosen label file and
its time, the final OCR response of the mode's backend and the usable model
replies.  A later run recomputes only receipts whose fingerprint changed
and merges them into the stored details by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billfold.operators.evaluate import first_records, mode_table, pair_dataset
from billfold.plans import evaluation as ev
from billfold.schemas import DETAIL_SCHEMA, ERROR_SCHEMA
from billfold.sinks.outputs import _exists
from billfold.sources.files import image_paths, label_listing
from billfold.sources.ocr_log import ocr_outcomes, responses_of
from billfold.sources.paths import stem
from billfold.storage import new_run_dir, write_parquet
from billfold.streaming.changelog import Changelog

FINGERPRINT_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("fingerprint", T.LongType()),
    ]
)


def _chunk(col: str, chunks: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(chunks))


def _staged(spark: SparkSession, df: DataFrame, path: str, chunks: int) -> DataFrame:
    """``df`` written once under ``path``, partitioned by hash chunk of image_path.

    A restart reuses a committed copy, so the inputs are prepared only once
    and every chunk reads just its own partition.
    """
    if not _exists(spark, f"{path}/_SUCCESS"):
        df.withColumn("chunk", _chunk("image_path", chunks)).write.mode("overwrite").partitionBy("chunk").parquet(path)
    return spark.read.parquet(path)


def _planned_chunks(spark: SparkSession, path: str, chunks: int) -> int:
    """The number of chunks that the run started with, whatever a restart asks for."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        spark.range(chunks).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def resume_evaluation(
    spark: SparkSession,
    tables,
    run_dir: str,
    split: str = "test",
    limit: int | None = None,
    chunks: int = 8,
    stop_after: int | None = None,
) -> ev.Evaluation:
    """Evaluate chunk by chunk into ``run_dir``, skipping committed chunks.

    Records, their final OCR outcomes and the model replies are staged once,
    partitioned by chunk, so each log is read once however many chunks there are.
    ``stop_after`` ends the run after that many newly written chunks, as an
    interruption would.  Returns what ``run_dir`` holds.
    """
    chunks = _planned_chunks(spark, f"{run_dir}/stage/plan", chunks)
    records = pair_dataset(tables.image_files, tables.label_files, tables.box_files, split)
    if limit is not None:
        records = records.join(first_records(records, limit).select("receipt_id"), "receipt_id", "left_semi")
    staged_records = _staged(spark, records, f"{run_dir}/stage/records", chunks)
    outcomes = ocr_outcomes(responses_of(tables.ocr_responses, staged_records))
    staged_outcomes = _staged(spark, outcomes, f"{run_dir}/stage/outcomes", chunks)
    staged_replies = _staged(spark, tables.model_replies, f"{run_dir}/stage/replies", chunks)
    written = 0
    for k in range(chunks):
        target = f"{run_dir}/chunks/chunk={k}"
        if _exists(spark, f"{target}/details/_SUCCESS") and _exists(spark, f"{target}/errors/_SUCCESS"):
            continue
        if stop_after is not None and written >= stop_after:
            break
        part = staged_records.where(F.col("chunk") == k).drop("chunk")
        outcomes = staged_outcomes.where(F.col("chunk") == k).drop("chunk")
        runs = ev.mode_runs(part, outcomes, tables.eval_modes)
        ok, errors = ev.quarantine_errors(runs, tables.eval_modes)
        details = ev.score_runs(ok, tables.eval_modes, staged_replies.where(F.col("chunk") == k).drop("chunk"))
        errors.write.mode("overwrite").parquet(f"{target}/errors")
        details.write.mode("overwrite").parquet(f"{target}/details")
        written += 1
    return read_chunks(spark, run_dir)


def read_chunks(spark: SparkSession, run_dir: str) -> ev.Evaluation:
    base = f"{run_dir}/chunks"
    if not _exists(spark, base):
        return ev.Evaluation(spark.createDataFrame([], DETAIL_SCHEMA), spark.createDataFrame([], ERROR_SCHEMA))
    details = spark.read.schema(DETAIL_SCHEMA).option("basePath", base).parquet(f"{base}/chunk=*/details")
    errors = spark.read.schema(ERROR_SCHEMA).option("basePath", base).parquet(f"{base}/chunk=*/errors")
    return ev.Evaluation(details.select(*DETAIL_SCHEMA.fieldNames()), errors.select(*ERROR_SCHEMA.fieldNames()))


def fingerprints(tables, split: str = "test", backends=None) -> DataFrame:
    """One row per (mode, image_path) with a hash of everything its result depends on.

    The label an image pairs with is the greatest label path of its stem,
    parsed or not, so it is found from the listing alone: no label content
    is read.
    """
    chosen = label_listing(tables.label_files, split).groupBy(stem("label_path").alias("stem")).agg(
        F.max("label_path").alias("label_path")
    )
    records = image_paths(tables.image_files, split).join(chosen, "stem", "left")
    images = tables.image_files.select("image_path", F.col("modified_at").alias("image_time"))
    labels = tables.label_files.select("label_path", F.col("modified_at").alias("label_time"))
    rec = records.select("image_path", "label_path").join(images, "image_path", "left").join(labels, "label_path", "left")
    # Status and winner never depend on detector lines: leaving them out
    # keeps the blocks column out of this reduction's scan and shuffle.
    log = tables.ocr_responses
    slim = log.withColumn("blocks", F.lit(None).cast(log.schema["blocks"].dataType))
    outcomes = ocr_outcomes(slim).select("image_path", F.col("backend").alias("ocr_backend"), "response_id", "status")
    backends = backends or ev.backends_of(tables.eval_modes)
    modes = mode_table(tables.eval_modes).where(F.col("ocr_backend").isin(*backends))
    replies = usable_replies_ids(tables.model_replies)
    fanned = rec.select("*", F.explode(F.array(*[F.lit(b) for b in backends])).alias("ocr_backend")).join(
        modes, "ocr_backend"
    )
    full = fanned.join(outcomes, ["image_path", "ocr_backend"], "left").join(replies, ["image_path", "mode"], "left")
    fp = F.xxhash64(
        "image_time", "label_path", "label_time", "response_id", "status",
        F.when(F.col("use_model"), F.col("fill_id")), F.when(F.col("use_model"), F.col("correction_id")),
    )
    return full.select("mode", "image_path", fp.alias("fingerprint"))


def usable_replies_ids(model_replies: DataFrame) -> DataFrame:
    ok = model_replies.where(F.col("reply").isNotNull())
    order = F.struct("received_at", "reply_id")

    def pick(task):
        return F.max_by(F.when(F.col("task") == task, F.col("reply_id")), F.when(F.col("task") == task, order))

    return ok.groupBy("image_path", "mode").agg(pick("fill").alias("fill_id"), pick("correction").alias("correction_id"))


def evaluate_changed(tables, images: DataFrame, split: str, keep_runs) -> ev.Evaluation:
    """Details and errors for the given images only.

    Pairing is by stem and outcomes are per image, so the image, label and
    box listings are cut to the changed images' stems, and the OCR log to
    the changed images, before anything is parsed or reduced.
    """
    changed = tables.image_files.join(images, "image_path", "left_semi")
    stems = changed.select(stem("image_path").alias("_stem")).distinct()
    labels = tables.label_files.join(stems, stem("label_path") == F.col("_stem"), "left_semi")
    boxes = tables.box_files.join(stems, stem("box_path") == F.col("_stem"), "left_semi")
    records = pair_dataset(changed, labels, boxes, split)
    log = responses_of(tables.ocr_responses, images)
    runs = keep_runs(ev.mode_runs(records, ocr_outcomes(log), tables.eval_modes))
    ok, errors = ev.quarantine_errors(runs, tables.eval_modes)
    return ev.Evaluation(ev.score_runs(ok, tables.eval_modes, tables.model_replies), errors)


def update_evaluation(tables, state_dir: str, split: str = "test") -> ev.Evaluation:
    """Bring the evaluation kept in ``state_dir`` up to date and return it.

    Only receipts whose fingerprint changed are evaluated, and only their rows
    are written.  The fingerprints come last, so an update that was cut short
    is done again in full.
    """
    spark, receipt = tables.spark, ("mode", "image_path")
    details = Changelog(f"{state_dir}/details", DETAIL_SCHEMA, (*receipt, "field"))
    errors = Changelog(f"{state_dir}/errors", ERROR_SCHEMA, receipt)
    known = Changelog(f"{state_dir}/fingerprints", FINGERPRINT_SCHEMA, receipt)
    batch = known.next_batch(spark)
    before = known.current(spark, batch).withColumnRenamed("fingerprint", "before")
    both = fingerprints(tables, split).join(before, list(receipt), "full")
    run = new_run_dir(spark, "changed_receipts")
    changed = write_parquet(both.where(~F.col("fingerprint").eqNullSafe(F.col("before"))), f"{run}/fingerprints")
    images = changed.select("image_path").distinct()
    fresh = evaluate_changed(tables, images, split, keep_runs=lambda runs: write_parquet(runs, f"{run}/runs"))
    details.replace(fresh.details, images, batch)
    errors.replace(fresh.errors, images, batch)
    known.write(changed.withColumn("deleted", F.col("fingerprint").isNull()), batch)
    return ev.Evaluation(
        details.current(spark).select(*DETAIL_SCHEMA.fieldNames()), errors.current(spark).select(*ERROR_SCHEMA.fieldNames())
    )
