"""Box, label and log readers on hand-made files."""

import math
from datetime import datetime

import pytest

from billfold.sources.boxes import ingest_box_files, read_box_receipts
from billfold.sources.labels import (
    canonicalize_labels,
    ingest_labels,
    read_freetext_labels,
    read_json_labels,
    read_kv_labels,
)
from billfold.sources.model_log import latest_model_replies
from billfold.sources.ocr_log import collect_ocr_lines, latest_ocr_responses

T0 = datetime(2026, 3, 1)


def _files(spark, col, items):
    rows = [(p, T0, bytearray(c.encode("utf-8") if isinstance(c, str) else c)) for p, c in items]
    return spark.createDataFrame(rows, f"{col} string, modified_at timestamp, content binary")


def test_box_lines(spark):
    # Made-up box file: a good line, blank text, too few parts, a bad coordinate.
    content = (
        "1,2,3,4,5,6,7,8,NO 5, JALAN\r\n"
        "1,2,3,4,5,6,7,8,\n"
        "1,2,3,text\n"
        "x,2,3,4,5,6,7,8,text\n"
        "10,20,30,40,50,60,70,80,TOTAL \xff 9.00"
    )
    boxes = _files(spark, "box_path", [("test/box/a.txt", content)])
    rows = ingest_box_files(boxes).orderBy("line_no").collect()
    assert [r["text"] for r in rows] == ["NO 5,JALAN", "TOTAL \xff 9.00"]
    assert rows[0]["bbox"] == [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0], [7.0, 8.0]]
    assert [r["line_no"] for r in rows] == [0, 1]
    kept = ingest_box_files(boxes, keep_blank=True).orderBy("line_no").collect()
    assert [r["text"] for r in kept] == ["NO 5,JALAN", "", "TOTAL \xff 9.00"]


def test_box_lines_are_split_once(spark):
    # Made-up box files: numbers in other forms, spaces around parts, texts of commas only, no content.
    odd = " 1 ,inf,-.5,4e1,5.,+6,7,8 , a , b,\n1,2,3,4,5,6,7,8,,\n1,2,3,4,5,6,7,8\n1,2,3,4,5,6,7,0x8,text\n"
    boxes = _files(spark, "box_path", [("test/box/a.txt", odd), ("test/box/a.txt", odd), ("test/box/b.txt", "")])
    assert read_box_receipts(boxes)._jdf.queryExecution().optimizedPlan().toString().count("transform(split(") == 2
    missing = boxes.limit(1).selectExpr("'test/box/c.txt' box_path", "modified_at", "cast(null as binary) content")
    found = read_box_receipts(boxes.unionByName(missing))
    lines = [("a,b,", 1.0, [[1.0, math.inf], [-0.5, 40.0], [5.0, 6.0], [7.0, 8.0]]), (",", 1.0, [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0], [7.0, 8.0]])]
    assert sorted((r["stem"], [tuple(x) for x in r["lines"]]) for r in found.collect()) == [("a", lines), ("a", lines), ("b", []), ("c", [])]


def test_invalid_utf8_is_dropped(spark):
    # Made-up box line with invalid UTF-8 bytes inserted on purpose.
    boxes = _files(spark, "box_path", [("test/box/b.txt", b"1,2,3,4,5,6,7,8,BL43\xff\xfe5735\n")])
    assert ingest_box_files(boxes).collect()[0]["text"] == "BL435735"


LABELS = [
    ("test/entities/j1.json", '{"Company": "A", "seller": "B", "vendor": " ", "amount": 12.50}'),
    ("test/entities/k1.txt", "Vendor: A\ntime: 10:30"),
    ("test/entities/k2.txt", "total: 5\ntotal:"),
    ("test/entities/f1.txt", "Shop\nTOTAL RM\n12,50"),
    ("test/entities/k3.txt", "Shop\n12:30\nTotal 5.00"),
    ("test/entities/b1.txt", "   \n"),
    ("test/entities/bad.json", '{"a": 1'),
    ("test/entities/arr.json", '["x"]'),
    ("test/entities/arr.txt", '["AMTE WENMA"]'),
    ("test/entities/dup.json", '{"company": "X", "date": "1/2/24", "company": "Y", "tax": {}, "total": 0}'),
]


@pytest.fixture(scope="module")
def label_files(spark):
    return _files(spark, "label_path", LABELS)


def test_ingest_labels(label_files):
    labels, quarantine = ingest_labels(label_files)
    got = {r["label_path"].split("/")[-1]: r.asDict() for r in labels.collect()}
    assert got["j1.json"]["vendor_name"] == "B" and got["j1.json"]["total"] == "12.5"
    assert got["k1.txt"]["vendor_name"] == "A" and got["k1.txt"]["time"] == "10:30"
    assert got["k2.txt"]["total"] is None
    assert got["f1.txt"]["vendor_name"] == "Shop" and got["f1.txt"]["total"] == "12,50"
    assert got["f1.txt"]["label_format"] == "free_text" and got["f1.txt"]["raw_text"] == "Shop\nTOTAL RM\n12,50"
    assert got["k3.txt"]["label_format"] == "key_value"
    assert all(got["k3.txt"][f] is None for f in ("vendor_name", "total", "time"))
    assert got["b1.txt"]["label_format"] == "blank"
    assert got["arr.txt"]["label_format"] == "free_text" and got["arr.txt"]["vendor_name"] == '["AMTE WENMA"]'
    assert got["dup.json"]["vendor_name"] == "Y" and got["dup.json"]["total"] == "0" and got["dup.json"]["tax"] is None
    bad = sorted(r["label_path"].split("/")[-1] for r in quarantine.collect())
    assert bad == ["arr.json", "bad.json"]


def test_raw_pairs(label_files):
    pairs = read_json_labels(label_files).where("label_path like '%dup.json'").orderBy("pos").collect()
    assert [(p["pos"], p["key"], p["value"]) for p in pairs] == [
        (0, "company", "Y"),
        (1, "date", "1/2/24"),
        (2, "tax", "{}"),
        (3, "total", "0"),
    ]
    errors = read_json_labels(label_files).where("error is not null").collect()
    assert sorted(e["label_path"].split("/")[-1] for e in errors) == ["arr.json", "bad.json"]
    kv = read_kv_labels(label_files).where("label_path like '%k2.txt'").collect()
    assert [(r["pos"], r["key"], r["value"]) for r in kv] == [(0, "total", "")]
    free = {r["label_path"].split("/")[-1] for r in read_freetext_labels(label_files).collect()}
    assert free == {"f1.txt", "arr.txt"}
    canon = {r["label_path"].split("/")[-1] for r in canonicalize_labels(label_files).collect()}
    assert canon == {"j1.json", "k1.txt", "k2.txt", "k3.txt", "dup.json"}


def _responses(spark, rows):
    schema = (
        "response_id bigint, image_path string, backend string, received_at timestamp, "
        "blocks array<array<struct<bbox:array<array<double>>,text:string,confidence:double>>>, "
        "reply string, error string"
    )
    return spark.createDataFrame(rows, schema)


def test_final_ocr_outcome(spark):
    line = ([[0.0, 0.0]], "  A  ", 0.5)
    rows = [
        (1, "i1", "detector", datetime(2026, 3, 1), [[line]], None, None),
        (2, "i1", "detector", datetime(2026, 3, 2), None, None, "RuntimeError: out of memory"),
        (2, "i1", "detector", datetime(2026, 3, 2), None, None, "RuntimeError: out of memory"),
        (3, "i2", "detector", datetime(2026, 3, 1), None, None, "TimeoutError: slow"),
        (4, "i2", "detector", datetime(2026, 3, 3), None, None, "ValueError: bad"),
        (5, "i3", "multimodal", datetime(2026, 3, 1), None, 'Here: {"lines": [{"text": " x "}, {"text": " "}, {}]}', None),
        (6, "i3", "multimodal", datetime(2026, 3, 1), None, '{"lines": [{"text": "y"}]}', None),
        (7, "i4", "multimodal", datetime(2026, 3, 1), None, "sorry", None),
        (8, "i5", "detector", datetime(2026, 3, 1), [None, [], [line, line]], None, None),
    ]
    df = _responses(spark, rows)
    lines = collect_ocr_lines(df).collect()
    by = {}
    for r in lines:
        by.setdefault((r["image_path"], r["backend"]), []).append(r)
    assert [r["text"] for r in by[("i1", "detector")]] == ["A"]
    assert by[("i2", "detector")][0]["error"] == "ValueError: bad"
    assert [r["text"] for r in by[("i3", "multimodal")]] == ["y"]
    assert by[("i4", "multimodal")][0]["line_no"] is None and by[("i4", "multimodal")][0]["error"]
    assert [r["line_no"] for r in sorted(by[("i5", "detector")], key=lambda r: r["line_no"])] == [0, 1]
    latest = {r["image_path"]: r for r in latest_ocr_responses(df).collect()}
    assert latest["i1"]["status"] == "ok" and latest["i1"]["attempts"] == 2 and latest["i1"]["failed_attempts"] == 1
    assert latest["i2"]["status"] == "failed" and latest["i2"]["response_id"] == 4


def test_latest_model_replies(spark):
    rows = [
        (1, "i1", "m", "fill", datetime(2026, 3, 1), '{"a": 1}', None),
        (2, "i1", "m", "fill", datetime(2026, 3, 2), None, "TimeoutError"),
        (2, "i1", "m", "fill", datetime(2026, 3, 2), None, "TimeoutError"),
        (3, "i2", "m", "fill", datetime(2026, 3, 2), None, "TimeoutError"),
    ]
    df = spark.createDataFrame(
        rows, "reply_id bigint, image_path string, mode string, task string, received_at timestamp, reply string, error string"
    )
    got = {r["image_path"]: r for r in latest_model_replies(df).collect()}
    assert got["i1"]["reply_id"] == 1 and got["i1"]["calls"] == 2 and got["i1"]["failed"] == 1
    assert got["i2"]["reply_id"] is None and got["i2"]["reply"] is None and got["i2"]["calls"] == 1


def test_json_labels_keep_long_numbers_as_written(spark):
    # A made-up label file.
    text = b'{"total": 12345678.50, "Tax": 1.5, "no 7": "8.10", "items": [1, {"a": 2}], "paid": true}'
    found = read_json_labels(_files(spark, "label_path", [("test/entities/a.json", text)])).orderBy("pos").collect()
    assert [(r["key"], r["value"]) for r in found] == [
        ("total", "12345678.5"), ("Tax", "1.5"), ("no 7", "8.10"), ("items", '[1,{"a":2}]'), ("paid", "true")
    ]
