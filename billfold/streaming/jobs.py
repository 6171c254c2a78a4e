"""Streaming jobs: OCR lines, OCR health, entity upserts and answers.

Sources are folders that receive Parquet files of the logs (any arrival
order, late rows and repeated deliveries included); ``file_name`` narrows a
folder to one file pattern.  Each job keeps its checkpoint and output under
``state_dir`` so a stopped job restarts where it left off, and returns the
current result table once all available input has been processed
(``availableNow`` trigger).  Winners are merged with max-by-order rules that
are idempotent, so replays and duplicate deliveries never double a row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billfold.operators.evaluate import mode_table
from billfold.operators.extract import extract_entities
from billfold.operators.review import answer_questions
from billfold.plans.receipts import entity_struct, process_entities
from billfold.schemas import FIELDS
from billfold.sources import ocr_log
from billfold.sources.files import image_paths
from billfold.streaming.changelog import Changelog


def _read_stream(spark: SparkSession, source_dir: str, file_name: str, schema: T.StructType, max_files: int | None):
    """Stream a table, stored as one file or as a folder of part files.

    A streaming source wants a folder or a pattern; the last letter in
    brackets makes the table's own path a pattern that matches only itself.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{source_dir}/{file_name[:-1]}[{file_name[-1]}]")


def _run(query_df: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    q = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ------------------------------------------------------------ OCR lines


def ocr_winner_log(state_dir: str, schema: T.StructType) -> Changelog:
    fields = [
        T.StructField("image_path", T.StringType()),
        T.StructField("backend", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        schema["blocks"],
        T.StructField("reply", T.StringType()),
        T.StructField("attempt_error", T.StringType()),
    ]
    return Changelog(f"{state_dir}/ocr_winners", T.StructType(fields), ("image_path", "backend"))


def stream_ocr_lines(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    file_name: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Keep the final OCR outcome per image and backend current as responses stream in.

    A streaming aggregation holds the winner per pair in the state store;
    each micro-batch logs the pairs it changed.  Returns the current lines,
    with one error row per pair that never succeeded.
    """
    schema = schema or spark.read.parquet(f"{source_dir}/{file_name}").schema
    stream = _read_stream(spark, source_dir, file_name, schema, max_files_per_trigger)
    winners = ocr_log.winners_to_columns(
        stream.groupBy(*ocr_log.PAIR).agg(F.max_by(ocr_log.final_payload(), ocr_log.winner_order()).alias("r"))
    )
    log = ocr_winner_log(state_dir, schema)
    _run(winners, lambda df, bid: log.write(df, bid), f"{state_dir}/checkpoints/ocr_lines")
    return ocr_log.lines_of_outcomes(ocr_log.outcomes_from_final(log.current(spark)))


def stream_latest_responses(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    file_name: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep one current outcome with attempt counts per image and backend.

    Each micro-batch logs only the pairs that it changed.
    """
    schema = spark.read.parquet(f"{source_dir}/{file_name}").schema
    latest = ocr_log.latest_ocr_responses(_read_stream(spark, source_dir, file_name, schema, max_files_per_trigger))
    log = Changelog(f"{state_dir}/latest_responses", latest.schema, ocr_log.PAIR)
    _run(latest, lambda df, bid: log.write(df, bid), f"{state_dir}/checkpoints/latest_responses")
    return log.current(spark)


# ------------------------------------------------------------ OCR health


def stream_ocr_health(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    file_name: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Attempts, failures and distinct images per UTC hour and backend.

    Two streaming queries share the source: one de-duplicates attempts by
    response_id and counts them, the other de-duplicates (hour, backend,
    image) and counts images.  No watermark: late rows count in their hour
    however late they arrive, so the de-duplication state keeps every key.
    """
    schema = schema or spark.read.parquet(f"{source_dir}/{file_name}").schema
    stream = _read_stream(spark, source_dir, file_name, schema, max_files_per_trigger).select(
        "response_id", "image_path", "backend", F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600).alias("hour"), "error"
    )
    attempts = stream.dropDuplicates(["response_id"]).groupBy("hour", "backend").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("error").alias("failures")
    )
    images = stream.dropDuplicates(["hour", "backend", "image_path"]).groupBy("hour", "backend").agg(
        F.count(F.lit(1)).alias("images")
    )
    key = ("hour", "backend")
    base = [T.StructField("hour", T.TimestampType()), T.StructField("backend", T.StringType())]
    a_log = Changelog(
        f"{state_dir}/attempts",
        T.StructType(base + [T.StructField("attempts", T.LongType()), T.StructField("failures", T.LongType())]),
        key,
    )
    i_log = Changelog(f"{state_dir}/images", T.StructType(base + [T.StructField("images", T.LongType())]), key)
    _run(attempts, lambda df, bid: a_log.write(df, bid), f"{state_dir}/checkpoints/attempts")
    _run(images, lambda df, bid: i_log.write(df, bid), f"{state_dir}/checkpoints/images")
    return a_log.current(spark).join(i_log.current(spark), list(key), "left").select(
        "hour",
        "backend",
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("failures").cast("bigint").alias("failures"),
        F.coalesce("images", F.lit(0)).cast("bigint").alias("images"),
    )


# ------------------------------------------------------------ entity upserts

REPLY_KEY = ("image_path", "mode", "task")


def reply_winner_log(state_dir: str) -> Changelog:
    schema = T.StructType(
        [
            T.StructField("image_path", T.StringType()),
            T.StructField("mode", T.StringType()),
            T.StructField("task", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("reply_id", T.LongType()),
            T.StructField("reply", T.StringType()),
        ]
    )
    return Changelog(f"{state_dir}/reply_winners", schema, REPLY_KEY)


def entity_log(state_dir: str) -> Changelog:
    schema = T.StructType(
        [T.StructField("image_path", T.StringType()), T.StructField("mode", T.StringType())]
        + [T.StructField(f, T.StringType()) for f in FIELDS]
    )
    return Changelog(f"{state_dir}/entities", schema, ("image_path", "mode"))


def _merge_winners(
    batch: DataFrame, current: DataFrame, touched: DataFrame, keys, value_cols, order
) -> DataFrame:
    """Best row per key of the touched images, among the batch and the current winners.

    ``arrived`` is true for the keys that the batch holds.
    """
    old = current.join(touched, "image_path", "left_semi").select(*keys, *value_cols, F.lit(False).alias("arrived"))
    both = batch.select(*keys, *value_cols, F.lit(True).alias("arrived")).unionByName(old)
    return both.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order).alias("_w"), F.max("arrived").alias("arrived")
    ).select(*keys, *[F.col("_w")[c].alias(c) for c in value_cols], "arrived")


def entities_for(
    images: DataFrame, ocr_final: DataFrame, replies: DataFrame, eval_modes: DataFrame
) -> DataFrame:
    """Corrected entities per (image_path, mode) from final OCR and reply winners."""
    outcomes = ocr_log.outcomes_from_final(ocr_final).where(F.col("status") == "ok")
    receipts = images.select("image_path").join(outcomes.select("image_path", "backend", "lines"), "image_path")
    ents = extract_entities(receipts, keys=("image_path", "backend"), lines_col="lines")
    per_mode = ents.join(mode_table(eval_modes), F.col("backend") == F.col("ocr_backend")).drop("ocr_backend")
    usable = replies.where(F.col("reply").isNotNull()).groupBy("image_path", "mode").agg(
        F.max(F.when(F.col("task") == "fill", F.col("reply"))).alias("fill_reply"),
        F.max(F.when(F.col("task") == "correction", F.col("reply"))).alias("correction_reply"),
    )
    done = process_entities(per_mode.join(usable, ["image_path", "mode"], "left"))
    return done.select("image_path", "mode", *[F.col("corrected_entities")[f].alias(f) for f in FIELDS])


def stream_entity_upserts(
    spark: SparkSession,
    responses_dir: str,
    replies_dir: str,
    state_dir: str,
    image_files: DataFrame,
    eval_modes: DataFrame,
    split: str = "test",
    responses_file: str = "*.parquet",
    replies_file: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Corrected entities per (image_path, mode), upserted as responses and replies arrive.

    Both logs are read as one stream.  Each micro-batch merges its rows into
    the OCR and reply winner logs, then recomputes the entities of the images
    it touched and logs them keyed by (image_path, mode).  A receipt that now
    fails loses its earlier entities.
    """
    r_schema = spark.read.parquet(f"{responses_dir}/{responses_file}").schema
    m_schema = spark.read.parquet(f"{replies_dir}/{replies_file}").schema
    ocr = _read_stream(spark, responses_dir, responses_file, r_schema, max_files_per_trigger)
    model = _read_stream(spark, replies_dir, replies_file, m_schema, max_files_per_trigger)
    both = ocr.select(
        F.lit("ocr").alias("source"),
        "image_path",
        "backend",
        F.lit(None).cast("string").alias("mode"),
        F.lit(None).cast("string").alias("task"),
        F.col("response_id").alias("id"),
        "received_at",
        "blocks",
        "reply",
        "error",
    ).unionByName(
        model.select(
            F.lit("model").alias("source"),
            "image_path",
            F.lit(None).cast("string").alias("backend"),
            "mode",
            "task",
            F.col("reply_id").alias("id"),
            "received_at",
            F.lit(None).cast(r_schema["blocks"].dataType).alias("blocks"),
            "reply",
            "error",
        )
    )
    ocr_winners = ocr_winner_log(state_dir, r_schema)
    reply_winners = reply_winner_log(state_dir)
    entities = entity_log(state_dir)
    images = image_paths(image_files, split)
    ocr_cols = ["response_id", "received_at", "blocks", "reply", "attempt_error"]
    reply_cols = ["received_at", "reply_id", "reply"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = batch.select("image_path").distinct().persist(StorageLevel.DISK_ONLY)
        new_ocr = batch.where(F.col("source") == "ocr").select(
            "image_path", "backend", F.col("id").alias("response_id"), "received_at", "blocks", "reply",
            F.col("error").alias("attempt_error"),
        )
        ocr_order = F.struct(F.col("attempt_error").isNull(), F.col("received_at"), F.col("response_id"))
        # The logs get what arrived, the entities all winners of the same images: both from one merge, kept on disk.
        ocr_now = _merge_winners(
            new_ocr, ocr_winners.current(spark, batch_id), touched, ocr_log.PAIR, ocr_cols, ocr_order
        ).persist(StorageLevel.DISK_ONLY)
        ocr_winners.write(ocr_now.where("arrived"), batch_id)
        new_reply = batch.where((F.col("source") == "model") & F.col("reply").isNotNull()).select(
            *REPLY_KEY, "received_at", F.col("id").alias("reply_id"), "reply"
        )
        reply_order = F.struct(F.col("received_at"), F.col("reply_id"))
        replies_now = _merge_winners(
            new_reply, reply_winners.current(spark, batch_id), touched, REPLY_KEY, reply_cols, reply_order
        ).persist(StorageLevel.DISK_ONLY)
        reply_winners.write(replies_now.where("arrived"), batch_id)
        batch.unpersist()
        now = entities_for(images.join(touched, "image_path", "left_semi"), ocr_now, replies_now, eval_modes)
        entities.replace(now, touched, batch_id)
        for kept in (ocr_now, replies_now, touched):
            kept.unpersist()

    _run(both, upsert, f"{state_dir}/checkpoints/entities", mode="append")
    return entities.current(spark)


# ------------------------------------------------------------ answers


def stream_question_answers(
    spark: SparkSession,
    questions_dir: str,
    state_dir: str,
    results: DataFrame,
    file_name: str = "*.parquet",
    threshold: float = 0.65,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Log streamed questions by question_id, then answer them from ``results``.

    Answers are computed from the entities current when read, so an answer
    follows its receipt's entities when they change.
    """
    schema = spark.read.parquet(f"{questions_dir}/{file_name}").schema
    stream = _read_stream(spark, questions_dir, file_name, schema, max_files_per_trigger)
    log = Changelog(f"{state_dir}/questions", schema, ("question_id",))
    _run(stream, lambda df, bid: log.write(df, bid), f"{state_dir}/checkpoints/questions", mode="append")
    return answer_questions(log.current(spark), results, threshold)


__all__ = [
    "entities_for",
    "entity_struct",
    "stream_entity_upserts",
    "stream_latest_responses",
    "stream_ocr_health",
    "stream_ocr_lines",
    "stream_question_answers",
]
