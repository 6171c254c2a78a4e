"""Whole jobs on a few receipts made up for the tests, one of them read by a third kind of recognizer."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from billfold.functions.columns import is_json_object
from billfold.plans import jobs
from billfold.sources.files import SplitNotFound
from billfold.sources.paths import decode_text

NOW = datetime(2026, 1, 2, tzinfo=timezone.utc)
SHOP = ["Corner Deli", "12 Jalan Besar", "Subtotal 1,010.00 2.00", "Total 1,012.50"]
LABELS = {
    "test/entities/a.json": b'{"company": "Corner Deli", "total": "1012.50"}',
    "test/entities/_b.txt": b"vendor: Bakery\ntotal: 3.00",
    "test/entities/.c.txt": b"",
}
IMAGES = {"test/img/a.jpg": b"x", "test/img/_b.png": b"", "test/img/.c.png": b"y"}
FIELD_ROWS = {"vendor_name", "receipt_number", "date", "time", "total", "subtotal", "tax", "address"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    def response(number, path, backend, lines):
        return (number, path, backend, NOW, [[([], text, 0.5) for text in lines]], None, None)

    files = lambda kind: f"{kind}_path string, content binary, modified_at timestamp"
    listed = [(path, bytearray(content), NOW, len(content)) for path, content in IMAGES.items()]
    save("image_files", listed, files("image") + ", length long")
    save("label_files", [(path, bytearray(content), NOW) for path, content in LABELS.items()], files("label"))
    save("box_files", [("test/box/a.txt", bytearray(b""), NOW)], files("box"))
    responses = [response(1, "test/img/a.jpg", "scanner", SHOP), response(2, "test/img/_b.png", "scanner", ["", "3.00"])]
    responses.append(response(3, "test/img/a.jpg", "detector", ["Deli"]))
    block = "array<array<struct<bbox: array<array<double>>, text: string, confidence: double>>>"
    save(
        "ocr_responses",
        responses,
        f"response_id long, image_path string, backend string, received_at timestamp, blocks {block}, reply string, error string",
    )
    reply = json.dumps({"vendor_name": "Bakery", "address": None})
    save(
        "model_replies",
        [(1, "test/img/_b.png", "scanned", "fill", NOW, reply, None)],
        "reply_id long, image_path string, mode string, task string, received_at timestamp, reply string, error string",
    )
    modes = [("plain", 1, "detector", False), ("scanned", 2, "scanner", True)]
    save("eval_modes", modes, "mode string, position int, ocr_backend string, use_model boolean")
    return root


def test_model_jobs_take_any_backend_of_the_modes(spark, tables):
    filled = {r.image_path: r for r in jobs.fill_missing_fields(spark, tables).collect()}
    assert {(path, r["mode"]) for path, r in filled.items()} == {("test/img/a.jpg", "scanned"), ("test/img/_b.png", "scanned")}
    assert filled["test/img/_b.png"].vendor_name == "Bakery"
    corrected = {r.image_path: r.total for r in jobs.apply_corrections(spark, tables).collect()}
    assert corrected == {"test/img/a.jpg": "1012.50", "test/img/_b.png": "3.00"}
    assert jobs.unsupported_model_values(spark, tables).first().asDict() == {
        "image_path": "test/img/_b.png", "mode": "scanned", "field": "vendor_name", "value": "Bakery", "missing_words": ["bakery"]
    }


def test_requests_carry_what_is_known_and_wanted(spark, tables):
    rows = {(r.image_path, r.task): r for r in jobs.build_requests(spark, tables).collect()}
    assert len(rows) == 4
    fill = json.loads(rows["test/img/a.jpg", "fill"].request)
    assert fill["wanted"] == ["receipt_number"] and fill["receipt"].split("\n") == SHOP
    assert fill["known"]["vendor_name"] == "Corner Deli" and fill["known"]["date"] is None
    correction = rows["test/img/_b.png", "correction"]
    assert correction.needed and json.loads(correction.request)["receipt"] == "3.00"


def test_amounts_keep_their_places(spark, tables):
    found = {tuple(r)[2:] for r in jobs.extract_amounts(spark, tables).where("image_path like '%a.jpg'").collect()}
    assert found == {(2, 0, "1010.00", "1010.00"), (2, 1, "2.00", "2.00"), (3, 0, "1012.50", "1012.50")}


def test_labels_in_long_form_and_beside_predictions(spark, tables):
    long = {(r.receipt_id, r.field): r.value for r in jobs.unpivot_fields(spark, tables).collect()}
    assert len(long) == 3 * 8 and {f for _, f in long} == FIELD_ROWS
    assert {k: v for k, v in long.items() if v} == {
        ("test/img/a.jpg", "vendor_name"): "Corner Deli",
        ("test/img/a.jpg", "total"): "1012.50",
        ("test/img/_b.png", "vendor_name"): "Bakery",
        ("test/img/_b.png", "total"): "3.00",
    }
    paired = jobs.attach_truth(spark, tables, backend="scanner").collect()
    assert {(r.receipt_id, r.predicted.total, r.truth.total) for r in paired} == {
        ("test/img/a.jpg", "1012.50", "1012.50"), ("test/img/_b.png", "3.00", "3.00")
    }


def test_stacked_tables_hold_each_mode_once(spark, tables):
    details = jobs.evaluate_modes(spark, tables)
    stacked = jobs.combine_details(spark, tables)
    assert stacked.count() == 24 and stacked.exceptAll(details).count() == 0
    summaries = {(r["mode"], r["field"]): r for r in jobs.combine_summaries(spark, tables).collect()}
    assert len(summaries) == 16
    assert summaries["scanned", "total"].exact_match_accuracy == 1.0 and summaries["plain", "total"].exact_match_accuracy == 0.0


def test_accuracy_by_vendor_and_approximate_counts(spark, tables):
    vendors = {(r["mode"], r["vendor"]): r for r in jobs.vendor_accuracy(spark, tables).collect()}
    assert set(vendors) == {("plain", "corner deli"), ("scanned", "corner deli"), ("scanned", "bakery")}
    assert vendors["scanned", "bakery"].vendor_accuracy == 1.0 and vendors["scanned", "bakery"].exact_match_accuracy == 0.25
    overall = {r["mode"]: r for r in jobs.approx_overall_summary(spark, tables).collect()}
    assert {m: (r.num_records_evaluated, r.num_field_rows) for m, r in overall.items()} == {"plain": (1, 8), "scanned": (2, 16)}


@pytest.mark.parametrize("own_folders", [True, False])
def test_a_dataset_folder_is_evaluated_like_its_tables(spark, tables, tmp_path, own_folders):
    """Empty and hidden files count, and files without folders of their own are found."""
    log = tables
    if not own_folders:
        log = str(tmp_path / "log")
        for name in ("model_replies", "eval_modes", "ocr_responses"):
            table = spark.read.parquet(f"{tables}/{name}.parquet")
            if "image_path" in table.columns:
                table = table.withColumn("image_path", F.replace("image_path", F.lit("/img/"), F.lit("/scans/")))
            table.write.parquet(f"{log}/{name}.parquet")
    for path, content in (IMAGES | LABELS).items():
        if not own_folders:
            path = path.replace("/img/", "/scans/").replace("/entities/", "/")
        file = tmp_path / "data" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    out = str(tmp_path / "out")
    found = jobs.evaluate_dataset_folder(spark, str(tmp_path / "data"), log, out_dir=out)
    found = found.withColumn("image_path", F.replace("image_path", F.lit("/scans/"), F.lit("/img/")))
    expected = jobs.evaluate_modes(spark, tables)
    assert found.count() == 24 and found.exceptAll(expected).count() == 0
    assert {r.error for r in jobs._outputs.read_errors(spark, out).collect()} == {"no OCR response"}
    with pytest.raises(SplitNotFound):
        jobs.evaluate_dataset_folder(spark, str(tmp_path / "data"), log, split="train")


def test_first_records_rank_before_they_are_cut(spark, tables):
    found = jobs.first_records(spark, tables, limit=2).collect()
    assert {(r.image_path, r["rank"]) for r in found} == {("test/img/.c.png", 1), ("test/img/_b.png", 2)}
    assert jobs.first_records(spark, tables, limit=0).count() == 0


def test_json_objects_may_repeat_keys_at_any_depth(spark):
    texts = {'{"a": {"b": 1, "b": 2}}': True, '{"a": 1, "a": 2}': True, '{"a": 1} x }': False, "{'a': 1}": False, "[1]": False, '{"a": {"b" 1}}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", is_json_object("text").alias("valid"))
    assert {r.text: r.valid for r in rows.collect()} == texts


def test_decoding_keeps_every_valid_character(spark):
    raw = "﷐ � \x01 \x01a \x01b \U0001f600".encode() + b"\xf0\x9f \x01\xff"
    row = spark.createDataFrame([(bytearray(raw),)], "content binary").select(decode_text("content")).first()
    assert row[0] == raw.decode("utf-8", errors="ignore")
