"""Evaluation, streaming and report jobs on small tables made up for the tests."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from billfold.operators import reports
from billfold.operators.evaluate import mode_table
from billfold.plans import evaluation, incremental, jobs
from billfold.schemas import DETAIL_SCHEMA
from billfold.sources.ocr_log import latest_ocr_responses, transcript_lines
from billfold.sources.paths import decode_text
from billfold.streaming import jobs as streams
from billfold.streaming.changelog import Changelog


@pytest.fixture(scope="module")
def details(spark):
    """Two modes, two receipts; the second has no label, and mode "b" misses a field."""
    rows = [
        ("a", "r1", "total", "1.00", "1.00", True, 100.0, True),
        ("a", "r1", "tax", "0.10", "0.20", False, 0.0, True),
        ("a", "r2", "total", "5.00", None, False, 0.0, True),
        ("a", "r2", "tax", None, None, False, 0.0, False),
        ("b", "r1", "total", None, "1.00", False, 0.0, False),
        ("b", "r1", "tax", "0.20", "0.20", True, 100.0, True),
    ]
    names = "mode image_path field predicted ground_truth exact_match fuzzy_score extracted".split()
    kinds = ["string"] * 5 + ["boolean", "double", "boolean"]
    table = spark.createDataFrame(rows, ", ".join(map(" ".join, zip(names, kinds))))
    return table.select(*DETAIL_SCHEMA.fieldNames())


def test_field_summary(details):
    found = {(r["mode"], r["field"]): tuple(r[2:]) for r in reports.field_summary(details).select(
        "mode", "field", "num_entities_extracted", "exact_match_accuracy", "avg_fuzzy_score").collect()}
    assert found == {
        ("a", "total"): (2, 0.5, 50.0),
        ("a", "tax"): (1, 0.0, 0.0),
        ("b", "total"): (0, 0.0, 0.0),
        ("b", "tax"): (1, 1.0, 100.0),
    }


def test_mismatch_examples_count_missed_fields_but_not_unlabeled_ones(details):
    found = {tuple(r) for r in reports.field_mismatch_examples(details).collect()}
    assert found == {("a", "tax", 1, "0.10", "0.20", 1, 1.0, "r1"), ("b", "total", 1, None, "1.00", 1, 1.0, "r1")}


def test_transcript_elements_are_read_one_by_one(spark):
    reply = '{"lines": [{"text": " a "}, "b", {"text": "c\\u00e9"}, {"x": 1}, null]}'
    row = spark.createDataFrame([(reply,)], "reply string").select(transcript_lines(F.col("reply")).alias("lines")).first()
    assert [line["text"] for line in row["lines"]] == ["a", "cé"]


def test_decoding_drops_invalid_bytes_only(spark):
    raw = b"a\xff\xfe \xef\xbf\xbd caf\xc3\xa9 \xc3"
    row = spark.createDataFrame([(bytearray(raw),)], "content binary").select(decode_text("content")).first()
    assert row[0] == raw.decode("utf-8", errors="ignore")


def test_any_number_of_modes_and_backends(spark):
    modes = spark.createDataFrame([(f"m{i}", i, f"b{i % 3}", False) for i in range(90)], "mode string, position int, ocr_backend string, use_model boolean")
    assert mode_table(modes).count() == 90
    assert evaluation.backends_of(modes) == ["b0", "b1", "b2"]


def test_a_mode_with_an_unknown_backend_fails_visibly(spark, sf001):
    t = jobs.Tables(spark, sf001)
    modes = t.eval_modes.unionByName(t.eval_modes.limit(1).withColumns({"mode": F.lit("new"), "ocr_backend": F.lit("other")}))
    found = evaluation.evaluate_modes(t.image_files, t.label_files, t.box_files, t.ocr_responses, None, modes, limit=5)
    assert found.errors.where("mode = 'new'").count() == 5


def test_resuming_with_fewer_chunks_is_complete(spark, sf001, tmp_path):
    t = jobs.Tables(spark, sf001)
    incremental.resume_evaluation(spark, t, str(tmp_path), limit=12, chunks=4, stop_after=2)
    resumed = incremental.resume_evaluation(spark, t, str(tmp_path), limit=12, chunks=2)
    whole = jobs._evaluation_of(t, limit=12)
    assert sorted(map(str, resumed.details.collect())) == sorted(map(str, whole.details.collect()))


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_of_any_layout(spark, sf001, tmp_path, parts):
    """A table is one Parquet file, or a folder of part files."""
    tables = sf001 if parts == 1 else str(tmp_path)
    for name in ("ocr_responses", "image_files", "eval_modes", "questions") if parts > 1 else ():
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(parts).write.parquet(f"{tables}/{name}.parquet")
    streamed, batch = jobs.stream_ocr_lines(spark, tables), jobs.collect_ocr_lines(spark, sf001)
    assert streamed.count() == batch.count() > 0
    hours = jobs.stream_ocr_health(spark, tables)
    assert hours.agg(F.sum("attempts")).first()[0] == spark.read.parquet(f"{sf001}/ocr_responses.parquet").select("response_id").distinct().count()


def test_health_counts_utc_hours_in_any_time_zone(spark, sf001):
    hours = lambda: sorted(r[0] for r in jobs.stream_ocr_health(spark, sf001).select(F.unix_seconds("hour")).collect())
    utc = hours()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert hours() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_a_receipt_that_later_fails_loses_its_entities(spark, small, tmp_path):
    """Two responses made up for the test: a readable one, then one without JSON."""
    t = jobs.Tables(spark, small)
    path, schema = "test/img/a.jpg", t.ocr_responses.select("response_id", "image_path", "backend", "received_at", "blocks", "reply", "error").schema
    t.model_replies.limit(0).coalesce(1).write.parquet(f"{tmp_path}/model_replies.parquet")
    images = spark.createDataFrame([(path,)], "image_path string")
    counts = []
    for number, reply in enumerate(['{"lines": [{"text": "SHOP A"}]}', "sorry"]):
        row = (number, path, "multimodal", datetime(2026, 3, 1 + number), None, reply, None)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/ocr_responses.parquet")
        found = streams.stream_entity_upserts(
            spark, str(tmp_path), str(tmp_path), f"{tmp_path}/state", images, t.eval_modes,
            responses_file="ocr_responses.parquet", replies_file="model_replies.parquet",
        )
        counts.append(found.count())
    assert counts == [t.eval_modes.where("ocr_backend = 'multimodal'").count(), 0]


def test_each_log_is_read_once_per_micro_batch(spark, small, tmp_path, monkeypatch):
    """A response and, later, a model reply to the same image, both made up for the test; copies and a reply of null come along."""
    t = jobs.Tables(spark, small)
    path, mode = "test/img/a.jpg", t.eval_modes.where("use_model and ocr_backend = 'multimodal'").first()["mode"]
    ocr, model = (f"{tmp_path}/{name}.parquet" for name in ("ocr_responses", "model_replies"))
    schema = t.ocr_responses.select("response_id", "image_path", "backend", "received_at", "blocks", "reply", "error").schema
    response = (1, path, "multimodal", datetime(2026, 3, 1), None, '{"lines": [{"text": "SHOP A"}]}', None)
    spark.createDataFrame([response, response], schema).coalesce(1).write.parquet(ocr)
    schema = t.model_replies.select("reply_id", "image_path", "mode", "task", "received_at", "reply", "error").schema
    spark.createDataFrame([], schema).coalesce(1).write.parquet(model)
    reads, current = [], Changelog.current
    monkeypatch.setattr(Changelog, "current", lambda log, *a: (reads.append(os.path.basename(log.path)), current(log, *a))[1])
    vendors = []
    for _ in range(2):
        found = streams.stream_entity_upserts(
            spark, str(tmp_path), str(tmp_path), f"{tmp_path}/state", spark.createDataFrame([(path,)], "image_path string"), t.eval_modes,
            responses_file="ocr_responses.parquet", replies_file="model_replies.parquet",
        )
        vendors.append({r["mode"]: r["vendor_name"] for r in found.collect()})
        replies = [(i, path, mode, "correction", datetime(2026, 3, 1 + i), text, None) for i, text in ((1, '{"vendor_name": "SHOP B"}'), (2, None))]
        spark.createDataFrame(replies, schema).coalesce(1).write.mode("append").parquet(model)
    assert set(vendors[0].values()) == {"SHOP A"} and vendors[1] == vendors[0] | {mode: "SHOP B"}
    assert spark.read.parquet(f"{tmp_path}/state/ocr_winners/batch=1").count() == 0
    assert sorted(reads) == ["entities"] * 4 + ["ocr_winners"] * 2 + ["reply_winners"] * 2


def test_an_update_writes_changed_receipts_only(spark, small, tmp_path):
    t = jobs.Tables(spark, small)
    first = sorted(map(str, incremental.update_evaluation(t, str(tmp_path)).details.collect()))
    again = sorted(map(str, incremental.update_evaluation(t, str(tmp_path)).details.collect()))
    assert first == again == sorted(map(str, jobs._details(t).collect()))
    assert spark.read.parquet(f"{tmp_path}/details/batch=1").count() == 0


def test_latest_responses_merge_new_files(spark, small, tmp_path):
    log = jobs.Tables(spark, small).ocr_responses
    for part in (0, 1):
        log.where(F.col("response_id") % 2 == part).write.mode("append").parquet(f"{tmp_path}/ocr_responses.parquet")
        found = jobs.latest_ocr_responses(spark, str(tmp_path), f"{tmp_path}/state")
    assert sorted(map(str, found.collect())) == sorted(map(str, latest_ocr_responses(log).collect()))


def test_a_rerun_replaces_saved_entities(spark, small, tmp_path):
    jobs.write_entities(spark, small, "test", str(tmp_path))
    found = jobs.write_entities(spark, small, "train", str(tmp_path))
    assert {r[0].split("/")[0] for r in found.select("image_path").collect()} == {"train"}


def test_receipts_without_a_box_file_are_errors(spark, small):
    t = jobs.Tables(spark, small)
    details, errors = jobs.box_evaluation(t)
    without = {r[0] for r in jobs._records(t).where("box_path is null").select("image_path").collect()}
    assert {r["image_path"] for r in errors.collect()} == without
    assert not without & {r["image_path"] for r in details.collect()}
