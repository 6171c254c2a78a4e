"""Model reply merges: fill, correction and reply classification."""

import re

from billfold.operators.merge import apply_corrections, fill_missing_fields, with_reply_outcome
from billfold.schemas import NOTES

COLS = (
    "k string, vendor_name string, receipt_number string, date string, time string, total string, "
    f"subtotal string, tax string, address string, correction_notes {NOTES.simpleString()}, reply string"
)


def _entities(spark, replies):
    rows = [(str(i), "A", None, None, None, "1.00", None, None, None, [], r) for i, r in enumerate(replies)]
    return spark.createDataFrame(rows, COLS)


def _by_k(df):
    return [r.asDict() for r in df.orderBy("k").collect()]


def test_fill(spark):
    # Made-up model replies for the test, refusals and blanks included.
    replies = [
        '{"vendor_name": "B", "address": " 1  Road", "total": "2.00"}',
        "sorry",
        "",
        None,
        '{"receipt_number": 7, "address": 0}',
        '{"receipt_number": false, "address": []}',
    ]
    out = _by_k(fill_missing_fields(_entities(spark, replies), "reply"))
    assert out[0]["vendor_name"] == "A" and out[0]["address"] == "1 Road" and out[0]["total"] == "1.00"
    for i in (1, 2, 3, 5):
        assert out[i]["address"] is None and out[i]["receipt_number"] is None
    assert out[4]["receipt_number"] == "7" and out[4]["address"] is None


def test_correction(spark):
    # Made-up model replies for the test, refusals and bad notes included.
    replies = [
        '{"vendor_name": null, "total": "$2"}',
        '{"vendor_name": "B", "total": 2.0}',
        "sorry",
        '{"address": "", "correction_notes": [{"field_name": "address", "reason": "r"}]}',
        '{"correction_notes": null}',
        '{"correction_notes": [{"field_name": "x"}]}',
    ]
    out = _by_k(apply_corrections(_entities(spark, replies), "reply"))
    assert out[0]["vendor_name"] == "A" and out[0]["total"] == "$2" and out[0]["correction_notes"] == []
    assert out[1]["vendor_name"] == "A" and out[1]["total"] == "1.00"
    assert out[2]["total"] == "1.00"
    assert out[3]["address"] == "" and [n["field_name"] for n in out[3]["correction_notes"]] == ["address"]
    assert out[4]["total"] == "1.00" and out[5]["correction_notes"] == []


def test_reply_outcomes(spark):
    # Made-up model replies for the test, prose around the JSON included.
    rows = [
        ("fill", None),
        ("fill", "sorry"),
        ("fill", '{"vendor_name": 3}'),
        ("correction", '{"total": 3}'),
        ("correction", 'ok {"total": "3"} done'),
        ("correction", ""),
        ("correction", "{'vendor_name': 'x'}"),
    ]
    df = spark.createDataFrame([(str(i), t, r) for i, (t, r) in enumerate(rows)], "k string, task string, reply string")
    got = [r["outcome"] for r in with_reply_outcome(df).orderBy("k").collect()]
    assert got == ["failed_call", "no_json", "usable", "rejected", "usable", "no_json", "no_json"]


def test_replies_with_repeated_keys_and_long_numbers(spark):
    # Made-up model replies for the test.
    replies = [
        '{"address": "x", "address": "y", "receipt_number": 100200.10}',
        'so: {"receipt_number": 1e3, "address": [null]} done',
        '{"address": "no. \\"5\\" 1.50", "receipt_number": -12345678.50}',
    ]
    out = _by_k(fill_missing_fields(_entities(spark, replies), "reply"))
    assert [(r["receipt_number"], r["address"]) for r in out] == [
        ("100200.10", "y"), ("1e3", "[null]"), ("-12345678.50", 'no. "5" 1.50')
    ]
    repeated = '{"total": "1", "total": "2", "tax": null}'
    assert _by_k(apply_corrections(_entities(spark, [repeated]), "reply"))[0]["total"] == "2"


def test_fill_parses_replies_to_incomplete_receipts_only(spark):
    # Made-up model reply for the test.
    reply = '{"vendor_name": "B", "receipt_number": 7, "address": " 1  Road "}'
    fields = [("A", "1", "x"), ("A", "1", ""), (None, "1", "x"), ("A", None, "x"), ("A", "1", "x"), (None, None, None)]
    replies = [reply, reply, reply, reply, None, "{"]
    rows = [(str(i), *f[:2], None, None, None, None, None, f[2], None, r) for i, (f, r) in enumerate(zip(fields, replies))]
    filled = fill_missing_fields(spark.createDataFrame(rows, COLS), "reply")
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"address = \)+ THEN reply", re.sub(r"#\d+", "", plan))
    assert [(r["vendor_name"], r["receipt_number"], r["address"]) for r in _by_k(filled)] == [
        ("A", "1", "x"), ("A", "1", "1 Road"), ("B", "1", "x"), ("A", "7", "x"), ("A", "1", "x"), (None, None, None)
    ]
