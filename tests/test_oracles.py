"""Jobs equal their DuckDB reference SQL over the real tables."""

import os

import duckdb
import pytest

from billfold.oracles import oracle_queries
from billfold.plans import jobs

TABLES = ("image_files", "box_files", "label_files", "ocr_responses", "model_replies", "questions", "eval_modes")


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return "None" if v is None else str(v)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, folder, name):
    tables_dir = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    want_rel = con.sql(oracle_queries()[name])
    cols = want_rel.columns
    want = sorted(tuple(_norm(v) for v in row) for row in want_rel.fetchall())
    df = getattr(jobs, name)(spark, tables_dir)
    assert df.columns == cols
    got = sorted(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == want
