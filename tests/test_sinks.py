"""Saved results, entities and evaluation tables read back exactly as written."""

import collections
import tempfile

from pyspark.sql import functions as F

from billfold.plans import jobs
from billfold.schemas import FIELDS
from billfold.sinks import outputs


def _rows(df, cols=None):
    cols = cols or df.columns
    return collections.Counter(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_results_and_entities_round_trip(spark, sf001):
    results = jobs._results(jobs.Tables(spark, sf001), "test")
    out = tempfile.mkdtemp(prefix="sinks-")
    back = outputs.write_results(results, out)
    assert _rows(back, results.columns) == _rows(results)
    assert _rows(back.select("stem", "image_path")) == _rows(
        results.select(F.regexp_extract("image_path", r"([^/]*?)(\.[^./]*)?$", 1).alias("stem"), "image_path")
    )
    entities = outputs.write_entities(results, out)
    flat = results.select("image_path", "ocr_backend", *[F.col("corrected_entities")[f].alias(f) for f in FIELDS])
    assert _rows(entities) == _rows(flat, entities.columns)


def test_mode_tables_and_errors_round_trip(spark, sf001):
    t = jobs.Tables(spark, sf001)
    run, details, errors = jobs._materialized_evaluation(spark, t, "sinks_check", "test", None)
    summary = jobs._stored_summary(details, run)
    counts = {r["mode"]: r for r in outputs.write_mode_tables(details, summary, run).collect()}
    outputs.write_errors(errors, run)
    # CSV keeps no difference between an empty cell and a null: '' reads back as null.
    as_csv = details.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("predicted", "ground_truth")})
    assert details.where((F.col("predicted") == "") | (F.col("ground_truth") == "")).count() > 0
    assert _rows(outputs.read_details(spark, run)) == _rows(as_csv)
    assert _rows(outputs.read_summary(spark, run)) == _rows(summary)
    assert _rows(outputs.read_errors(spark, run)) == _rows(errors)
    per_mode = {r["mode"]: r["n"] for r in details.groupBy("mode").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {m: r["detail_rows"] for m, r in counts.items()} == per_mode
