"""Consecutive 1-based ranks over a global sort without a single-task window.

The frame is range-partitioned and sorted, then checkpointed so partition
ids are fixed.  A row's rank is the number of rows in earlier partitions
plus its position inside its own partition; only the per-partition counts
(one row per partition) meet on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold.storage import materialize


def global_rank(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Add a 1-based consecutive rank column for a total order."""
    keyed = df.withColumn("_k", F.struct(*order) if len(order) > 1 else order[0])
    sorted_df = keyed.repartitionByRange("_k").sortWithinPartitions("_k")
    tagged = materialize(
        sorted_df.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    # One offset row per partition: the broadcast is bounded by the partition count.
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *df.columns,
        (F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1).cast("bigint").alias(name),
    )
