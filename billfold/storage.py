"""Where jobs keep intermediate and output tables.

Jobs write under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``, or the SparkContext's checkpoint
directory).  In local mode the warehouse folder is the fallback; on a cluster
one of the two must be set, as executors don't share local folders.
Every run writes into a new folder of its own, so nothing earlier is
replaced or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def numbered(spark: SparkSession, folder: str, prefix: str, finished: bool = True) -> list[int]:
    """Numbers of the tables ``<prefix><number>`` in ``folder``; only those written to the end if ``finished``."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path(folder)):
        return []
    found = [s.getPath() for s in fs.listStatus(path(folder)) if s.getPath().getName().startswith(prefix)]
    return [int(p.getName()[len(prefix):]) for p in found if not finished or fs.exists(path(p, "_SUCCESS"))]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_dir(spark)}/billfold/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder when none is set yet."""
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/billfold/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
