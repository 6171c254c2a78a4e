"""The OCR response log: retried, duplicated and late recognition attempts.

Rows with the same ``response_id`` are copies.  Per (image_path, backend)
the final outcome is the latest successful attempt (ties by the larger
response_id), or, when every attempt failed, the latest failure.  Winners
are picked with ``max_by`` so partial aggregation collapses hot images map
side and only one candidate per image, backend and task crosses the shuffle;
copies need no separate de-duplication because they are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.columns import is_json_object, salvage_json, strip_ws
from billfold.schemas import LINES

PAIR = ("image_path", "backend")

NO_JSON_ERROR = "transcript reply holds no JSON object"
BAD_JSON_ERROR = "transcript reply holds malformed JSON"
TRANSCRIPT_SCHEMA = "struct<lines: array<string>>"


def _winner_order() -> Column:
    return F.struct(F.col("error").isNull(), F.col("received_at"), F.col("response_id"))


def detector_lines(blocks: Column) -> Column:
    """All lines of all non-empty blocks in order, text trimmed, blanks kept."""
    kept = F.filter(blocks, lambda b: b.isNotNull() & (F.size(b) > 0))
    flat = F.filter(F.flatten(kept), lambda l: l.isNotNull())
    return F.transform(
        flat,
        lambda l: F.struct(
            strip_ws(l["text"]).alias("text"),
            l["confidence"].alias("confidence"),
            l["bbox"].alias("bbox"),
        ),
    ).cast(LINES)


def transcript_lines(json_text: Column) -> Column:
    """Lines of a `{"lines": [{"text": ...}]}` transcript: trimmed, blanks dropped.

    Each element is read on its own; one without a text counts as blank.
    """
    parsed = F.from_json(json_text, TRANSCRIPT_SCHEMA, {"allowSingleQuotes": "false"})
    texts = F.transform(
        F.coalesce(parsed["lines"], F.array()),
        lambda e: strip_ws(F.coalesce(F.get_json_object(e, "$.text"), F.lit(""))),
    )
    return F.transform(
        F.filter(texts, lambda t: t != ""),
        lambda t: F.struct(
            t.alias("text"),
            F.lit(1.0).alias("confidence"),
            F.array().cast("array<array<double>>").alias("bbox"),
        ),
    ).cast(LINES)


def transcript_error(reply: Column) -> Column:
    """Why a transcript reply cannot be read, or null when it can."""
    js = salvage_json(reply)
    return F.when(js.isNull(), F.lit(NO_JSON_ERROR)).when(~is_json_object(js), F.lit(BAD_JSON_ERROR))


def final_payload() -> Column:
    """The response columns kept for the winner of a pair."""
    return F.struct("response_id", "received_at", "blocks", "reply", "error")


def winner_order() -> Column:
    """Successes first, then latest received_at, then larger response_id."""
    return _winner_order()


def responses_of(ocr_responses: DataFrame, images: DataFrame, salts: int = 32) -> DataFrame:
    """Attempts on the given images.

    The images are repeated once per salt, so an image with very many attempts
    is spread over several tasks when the join has to shuffle.
    """
    salted = images.select("image_path").distinct().select("image_path", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    log = ocr_responses.withColumn("salt", F.pmod(F.hash("response_id"), F.lit(salts)))
    return log.join(salted, ["image_path", "salt"], "left_semi").select(*ocr_responses.columns)


def final_responses(ocr_responses: DataFrame) -> DataFrame:
    """The final response per (image_path, backend), payload included."""
    return winners_to_columns(ocr_responses.groupBy(*PAIR).agg(F.max_by(final_payload(), _winner_order()).alias("r")))


def winners_to_columns(winners: DataFrame) -> DataFrame:
    """Flatten aggregated winners (a struct column ``r``) to response columns."""
    return winners.select(
        *PAIR,
        F.col("r.response_id").alias("response_id"),
        F.col("r.received_at").alias("received_at"),
        F.col("r.blocks").alias("blocks"),
        F.col("r.reply").alias("reply"),
        F.col("r.error").alias("attempt_error"),
    )


def outcomes_from_final(final: DataFrame) -> DataFrame:
    """Turn final responses into status, error and ordered line arrays."""
    is_mm = F.col("backend") == "multimodal"
    parse_error = F.when(is_mm & F.col("attempt_error").isNull(), transcript_error(F.col("reply")))
    error = F.coalesce(F.col("attempt_error"), parse_error)
    lines = F.when(
        F.col("attempt_error").isNull(),
        F.when(is_mm, transcript_lines(salvage_json(F.col("reply")))).otherwise(
            detector_lines(F.coalesce(F.col("blocks"), F.array()))
        ),
    )
    return final.select(
        *PAIR, "response_id", "received_at", error.alias("error"), lines.alias("lines")
    ).select(
        *PAIR,
        "response_id",
        "received_at",
        F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        "error",
        F.when(F.col("error").isNull(), F.col("lines")).alias("lines"),
    )


def ocr_outcomes(ocr_responses: DataFrame) -> DataFrame:
    """One outcome per (image_path, backend): status, error and lines."""
    return outcomes_from_final(final_responses(ocr_responses))


def collect_ocr_lines(ocr_responses: DataFrame) -> DataFrame:
    """Final OCR lines per image and backend, plus one error row per failed pair."""
    return lines_of_outcomes(ocr_outcomes(ocr_responses))


def lines_of_outcomes(out: DataFrame) -> DataFrame:
    """One row per line of successful outcomes, one error row per failure."""
    ok = out.where(F.col("status") == "ok").select(
        *PAIR, F.posexplode_outer("lines").alias("line_no", "l")
    ).where(F.col("l").isNotNull()).select(
        *PAIR,
        F.col("line_no").cast("int").alias("line_no"),
        F.col("l.text").alias("text"),
        F.col("l.confidence").alias("confidence"),
        F.col("l.bbox").alias("bbox"),
        F.lit(None).cast("string").alias("error"),
    )
    failed = out.where(F.col("status") == "failed").select(
        *PAIR,
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("array<array<double>>").alias("bbox"),
        "error",
    )
    return ok.unionByName(failed)


def latest_ocr_responses(ocr_responses: DataFrame) -> DataFrame:
    """Current outcome per (image_path, backend) with attempt counts.

    Copies are removed by response_id on the narrow columns only, so the
    detector payload never crosses a shuffle here.
    """
    narrow = ocr_responses.select("response_id", *PAIR, "received_at", "error").dropDuplicates(["response_id"])
    return narrow.groupBy(*PAIR).agg(
        F.max_by(F.struct("response_id", "received_at", "error"), _winner_order()).alias("w"),
        F.count(F.lit(1)).alias("attempts"),
        F.count("error").alias("failed_attempts"),
    ).select(
        *PAIR,
        F.col("w.response_id").alias("response_id"),
        F.col("w.received_at").alias("received_at"),
        F.when(F.col("w.error").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.col("w.error").alias("error"),
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("failed_attempts").cast("bigint").alias("failed_attempts"),
    )


def flatten_detections(ocr_responses: DataFrame) -> DataFrame:
    """Lines of every distinct successful detector response."""
    ok = ocr_responses.where((F.col("backend") == "detector") & F.col("error").isNull()).dropDuplicates(
        ["response_id"]
    )
    return ok.select(
        "response_id", "image_path", F.posexplode_outer(detector_lines(F.coalesce("blocks", F.array()))).alias("line_no", "l")
    ).where(F.col("l").isNotNull()).select(
        "response_id",
        "image_path",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("l.text").alias("text"),
        F.col("l.confidence").alias("confidence"),
        F.col("l.bbox").alias("bbox"),
    )


def parse_transcripts(ocr_responses: DataFrame) -> DataFrame:
    """Lines of every distinct successful multimodal reply, or one error row."""
    ok = ocr_responses.where((F.col("backend") == "multimodal") & F.col("error").isNull()).dropDuplicates(
        ["response_id"]
    ).select("response_id", "image_path", "reply", transcript_error(F.col("reply")).alias("error"))
    lines = ok.where(F.col("error").isNull()).select(
        "response_id", "image_path", F.posexplode_outer(transcript_lines(salvage_json(F.col("reply")))).alias("line_no", "l")
    ).where(F.col("l").isNotNull()).select(
        "response_id",
        "image_path",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("l.text").alias("text"),
        F.col("l.confidence").alias("confidence"),
        F.col("l.bbox").alias("bbox"),
        F.lit(None).cast("string").alias("error"),
    )
    errors = ok.where(F.col("error").isNotNull()).select(
        "response_id",
        "image_path",
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("array<array<double>>").alias("bbox"),
        "error",
    )
    return lines.unionByName(errors)
