"""The language-model call log: one usable reply per image, mode and task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("image_path", "mode", "task")


def latest_model_replies(model_replies: DataFrame) -> DataFrame:
    """Latest non-null reply per (image_path, mode, task), ties by reply_id.

    ``calls`` counts distinct reply ids, ``failed`` those without a reply;
    both reply columns are null when every call failed.
    """
    narrow = model_replies.select("reply_id", *KEY, "received_at", "reply").dropDuplicates(["reply_id"])
    order = F.struct(F.col("reply").isNotNull(), F.col("received_at"), F.col("reply_id"))
    return narrow.groupBy(*KEY).agg(
        F.max_by(F.struct("reply_id", "reply"), order).alias("w"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("reply").isNull()).alias("failed"),
    ).select(
        *KEY,
        F.when(F.col("w.reply").isNotNull(), F.col("w.reply_id")).alias("reply_id"),
        F.col("w.reply").alias("reply"),
        F.col("calls").cast("bigint").alias("calls"),
        F.col("failed").cast("bigint").alias("failed"),
    )


def usable_replies(model_replies: DataFrame) -> DataFrame:
    """Fill and correction replies side by side per (image_path, mode).

    One aggregation picks both winners, so the merge step needs a single
    join.  Copies are identical, so ``max_by`` needs no de-duplication.
    """
    ok = model_replies.where(F.col("reply").isNotNull())
    order = F.struct(F.col("received_at"), F.col("reply_id"))

    def pick(task: str):
        return F.max_by(F.when(F.col("task") == task, F.col("reply")), F.when(F.col("task") == task, order))

    return ok.groupBy("image_path", "mode").agg(
        pick("fill").alias("fill_reply"), pick("correction").alias("correction_reply")
    )
