"""An append-only changelog of keyed rows written by streaming micro-batches.

Each micro-batch writes its rows into its own folder ``batch=<id>``; a
replayed batch rewrites the same folder, so output is exactly once together
with the query's checkpoint.  The current table is the latest row per key,
without keys whose latest row is marked as deleted.

Every ``compact_every`` batches the current table is also written as a
snapshot ``upto=<k>`` (the current rows of batches below ``k``, each with
the batch that wrote it).  Readers start from the latest complete snapshot
and scan only the batch folders after it, so the cost of reading the
current table stays bounded as batches accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billfold.storage import numbered

COMPACT_EVERY = 16


class Changelog:
    def __init__(self, path: str, schema: T.StructType, keys: tuple[str, ...], compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.schema = schema
        self.keys = keys
        self.compact_every = COMPACT_EVERY if compact_every is None else compact_every
        self._full = T.StructType(
            schema.fields + [T.StructField("deleted", T.BooleanType()), T.StructField("batch", T.LongType())]
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Log ``df``; rows may carry a boolean column ``deleted``."""
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        df.select(*[f.name for f in self.schema.fields], "deleted").write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(df.sparkSession, batch_id + 1)

    def replace(self, df: DataFrame, touched: DataFrame, batch_id: int) -> None:
        """Log ``df`` as all that now exists for the values in ``touched``; their other keys are deleted."""
        keys = list(self.keys)
        before = self.current(df.sparkSession, batch_id).join(touched, touched.columns, "left_semi").select(*keys)
        both = before.join(df.withColumn("deleted", F.lit(False)), keys, "full")
        self.write(both.withColumn("deleted", F.coalesce("deleted", F.lit(True))), batch_id)

    def next_batch(self, spark: SparkSession) -> int:
        """The number after the last batch that was written to the end."""
        return max(numbered(spark, self.path, "batch="), default=-1) + 1

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the current rows of batches below ``upto`` as a snapshot."""
        rows = self.rows(spark, upto)
        latest = self._latest(rows)
        latest.write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Logged rows with their ``batch`` number, enough to find the latest per key.

        Rows already superseded inside the latest snapshot are left out.
        """
        bounds = [k for k in numbered(spark, self.snapshots, "upto=") if before is None or k <= before]
        start = max(bounds) if bounds else None
        if numbered(spark, self.path, "batch="):
            tail = spark.read.schema(self._full).parquet(self.path)
            if start is not None:
                tail = tail.where(F.col("batch") >= start)
            if before is not None:
                tail = tail.where(F.col("batch") < before)
        else:
            tail = spark.createDataFrame([], self._full)
        if start is None:
            return tail
        snapshot = spark.read.schema(self._full).parquet(f"{self.snapshots}/upto={start}")
        return snapshot.unionByName(tail)

    def _latest(self, rows: DataFrame) -> DataFrame:
        others = [f.name for f in self.schema.fields if f.name not in self.keys] + ["deleted"]
        value = F.struct(*[F.col(c) for c in others], F.col("batch"))
        return rows.groupBy(*self.keys).agg(F.max_by(value, F.col("batch")).alias("_v")).select(
            *self.keys, *[F.col("_v")[c].alias(c) for c in others + ["batch"]]
        ).select(*[f.name for f in self._full.fields])

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest row per key (written by the highest batch)."""
        others = [f.name for f in self.schema.fields if f.name not in self.keys]
        return self._latest(self.rows(spark, before)).where("deleted is not true").select(*self.keys, *others)
