"""Snapshot compaction never changes what a changelog reads as current."""

import tempfile

from pyspark.sql import types as T

from billfold.streaming.changelog import Changelog

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])

# Each batch re-sends some keys; later batches win.
BATCHES = [
    [("a", 1), ("b", 1)],
    [("b", 2), ("c", 2)],
    [("a", 3)],
    [("d", 4), ("c", 4)],
    [("b", 5)],
    [("e", 6), ("a", 6)],
    [],
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_compacted_reads_equal_plain_reads(spark):
    root = tempfile.mkdtemp(prefix="changelog-")
    plain = Changelog(f"{root}/plain", SCHEMA, ("k",), compact_every=0)
    compacted = Changelog(f"{root}/compacted", SCHEMA, ("k",), compact_every=2)
    for batch_id, rows in enumerate(BATCHES):
        df = spark.createDataFrame(rows, SCHEMA)
        plain.write(df, batch_id)
        compacted.write(df, batch_id)
        assert _rows(compacted.current(spark)) == _rows(plain.current(spark))
        for before in range(batch_id + 2):
            assert _rows(compacted.current(spark, before)) == _rows(plain.current(spark, before))
    assert _rows(plain.current(spark)) == [("a", 6), ("b", 5), ("c", 4), ("d", 4), ("e", 6)]
    assert compacted.current(spark).columns == ["k", "v"]


def test_replayed_batch_rewrites_the_same_state(spark):
    root = tempfile.mkdtemp(prefix="changelog-")
    log = Changelog(f"{root}/log", SCHEMA, ("k",), compact_every=2)
    for batch_id, rows in enumerate(BATCHES[:4]):
        log.write(spark.createDataFrame(rows, SCHEMA), batch_id)
    before = _rows(log.current(spark))
    log.write(spark.createDataFrame(BATCHES[3], SCHEMA), 3)
    assert _rows(log.current(spark)) == before
