"""Reports over small evaluations, OCR logs and model replies made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from billfold.operators import ocr_quality, reports
from billfold.operators.merge import unsupported_model_values
from billfold.plans import jobs
from billfold.schemas import DETAIL_SCHEMA, FIELDS, NOTES


def _details(spark, rows):
    """Rows of mode, image_path, field, predicted and truth."""
    full = [(*r, r[3] is not None and r[3] == r[4], 100.0 if r[3] == r[4] and r[3] else 0.0, r[3] is not None) for r in rows]
    return spark.createDataFrame(full, DETAIL_SCHEMA)


@pytest.fixture(scope="module")
def details(spark):
    """Receipt r2 has no label; only modes a and b saw it."""
    return _details(spark, [
        ("a", "r1", "total", "1.00", "2.00"),
        ("b", "r1", "total", "2.00", "2.00"),
        ("c", "r1", "total", None, "2.00"),
        ("a", "r2", "total", "5.00", None),
        ("b", "r2", "total", "6.00", None),
    ])


@pytest.fixture(scope="module")
def modes(spark):
    rows = [("a", 1, "x", False), ("b", 2, "x", True), ("c", 3, "y", False), ("unused", 4, "y", True)]
    return spark.createDataFrame(rows, "mode string, position int, ocr_backend string, use_model boolean")


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_summaries_and_pivots(details, modes):
    summary = reports.field_summary(details)
    assert _rows(reports.overall_summary(details), "mode", "num_records_evaluated", "overall_exact_match_accuracy") == [
        ("a", 2, 0.0), ("b", 2, 0.5), ("c", 1, 0.0)
    ]
    names = ["a", "b", "c", "unused"]
    assert _rows(reports.exact_match_pivot(summary, names), "*") == [("total", 0.0, 0.5, 0.0, None)]
    assert _rows(reports.fuzzy_score_pivot(summary, names), "*") == [("total", 0.0, 50.0, 0.0, None)]
    assert _rows(reports.extracted_count_pivot(summary, names), "*") == [("total", 2, 2, 0, None)]
    assert _rows(reports.order_reports(summary, modes), "ordinal", "mode") == [(1, "a"), (2, "b"), (3, "c")]
    assert _rows(reports.metric_series(summary, "fuzzy"), "*") == [("a", "total", 0.0), ("b", "total", 50.0), ("c", "total", 0.0)]


def test_filters_and_disagreement(details):
    assert _rows(reports.filter_details(details, mode="b", mismatches_only=True), "image_path") == [("r2",)]
    assert reports.filter_details(details, field="tax").count() == 0
    found = reports.mode_disagreement(details)
    assert _rows(found, "image_path", "modes", "distinct_values", "any_exact") == [("r1", 3, 3, True), ("r2", 2, 2, False)]


def test_improvements_compare_receipts_of_both_modes(details, modes):
    found = reports.improvement_sources(details, modes)
    assert _rows(found, "setting", "base_mode", "new_mode", "receipts", "fixed", "broken", "base_accuracy", "new_accuracy") == [
        ("model", "a", "b", 2, 1, 0, 0.0, 0.5),
        ("ocr", "a", "c", 1, 0, 0, 0.0, 0.0),
    ]


def test_confidence_bands(spark, details):
    rows = [("a", "r1", 0.57), ("b", "r1", 0.6599), ("c", "r1", 1.0), ("a", "r2", None), ("b", "r2", 0.6599999)]
    found = reports.confidence_calibration(details, spark.createDataFrame(rows, "mode string, image_path string, mean_confidence double"))
    assert _rows(found, "mode", "confidence_percent", "num_field_rows", "exact_match_accuracy") == [
        ("a", 57, 1, 0.0), ("a", None, 1, 0.0), ("b", 65, 1, 1.0), ("b", 66, 1, 0.0), ("c", 100, 1, 0.0)
    ]


def test_comparing_evaluations(spark, details, tmp_path):
    later = _details(spark, [("a", "r1", "total", "2.00", "2.00"), ("b", "r1", "total", None, "2.00"), ("a", "r3", "total", "1", "1")])
    found = _rows(reports.compare_evaluations(details, later), "mode", "receipts_before", "receipts_after", "accuracy_after", "fixed", "broken")
    assert found == [("a", 2, 2, 1.0, 1, 0), ("b", 2, 1, 0.0, 0, 1), ("c", 1, 0, None, 0, 0)]
    assert jobs.compare_saved_evaluations(spark, f"{tmp_path}/none", f"{tmp_path}/neither").count() == 0


def test_retry_latency(spark):
    start = datetime(2026, 3, 1)
    attempts = [
        ("x", "r1", 1, 0, None), ("x", "r1", 1, 0, None),
        ("x", "r2", 2, 0, "timeout"), ("x", "r2", 3, 9.9, None), ("x", "r2", 4, 50, "timeout"),
        ("x", "r3", 5, 0, "timeout"),
        ("y", "r1", 6, 0, "timeout"),
    ]
    rows = [(b, p, i, start + timedelta(seconds=s), e) for b, p, i, s, e in attempts]
    log = spark.createDataFrame(rows, "backend string, image_path string, response_id long, received_at timestamp, error string")
    assert _rows(ocr_quality.retry_latency(log), "*") == [("x", 3, 2, 1, 0, 9, 9, 9), ("y", 1, 0, 0, None, None, None, None)]


def test_text_accuracy_counts_repeated_words(spark):
    kind = "array<struct<text:string>>"
    rows = [
        ("r1", "x", [("NO 5,Jalan",), ("a a a",)], [("a  no",), (None,), ("A, b",)]),
        ("r2", "x", [("w",)], []),
        ("r3", "x", [], []),
    ]
    receipts = spark.createDataFrame(rows, f"image_path string, backend string, reference {kind}, recognized {kind}")
    found = ocr_quality.text_accuracy(receipts)
    assert _rows(found, "*") == [("r1", "x", 6, 4, 3, 0.5, 0.75), ("r2", "x", 1, 0, 0, 0.0, None), ("r3", "x", 0, 0, 0, None, None)]
    assert _rows(ocr_quality.text_accuracy_totals(found), "*") == [("x", 7, 4, 3, 3 / 7, 0.75)]


def test_text_accuracy_splits_each_text_once(spark):
    kind = "array<struct<text:string>>"
    rows = [("r1", "x", None, [("a",)]), ("r2", "x", [None, ("a a",)], [("A",)]), ("r2", "x", [None, ("a a",)], [("A",)]), (None, None, [(" ,",)], [("",)])]
    receipts = spark.createDataFrame(rows, f"image_path string, backend string, reference {kind}, recognized {kind}")
    found = ocr_quality.text_accuracy(receipts)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2
    twice = ("r2", "x", 2, 1, 1, 0.5, 1.0)
    assert sorted(map(tuple, found.collect()), key=str) == [("r1", "x", None, 1, None, None, None), twice, twice, (None, None, 0, 0, 0, None, None)]


def test_unsupported_model_values(spark):
    # Made-up model replies: one value stands in the text, one does not.
    rules = {"total": "1234.50"}
    replies = ('{"vendor_name": "Kedai  ABC", "address": "7 Jalan X"}', '{"total": "1,234.50", "tax": "9.00", "date": "2020-01-01"}')
    row = ("r1", "a", "abc KEDAI\nRM1,234.50 jalan 7", *[rules.get(f) for f in FIELDS], [], *replies)
    silent = ("r2", *row[1:-2], None, None)
    columns = ["image_path", "mode", "raw_text", *FIELDS]
    schema = ", ".join(f"{c} string" for c in columns) + f", correction_notes {NOTES.simpleString()}, fill_reply string, correction_reply string"
    found = unsupported_model_values(spark.createDataFrame([row, silent], schema))
    assert _rows(found, "image_path", "field", "value", F.array_join("missing_words", " ")) == [
        ("r1", "address", "7 Jalan X", "x"), ("r1", "tax", "9.00", "00 9")
    ]
