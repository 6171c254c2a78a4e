"""Jobs that must equal another job's result over the same tables."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from billfold.plans import jobs
from billfold.streaming import jobs as streams


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_resume_equals_full_run(spark, sf001):
    full = jobs.filter_details(spark, sf001)
    resumed = jobs.resume_evaluation(spark, sf001)
    assert _rows(resumed) == _rows(full)


def test_stored_runs_give_the_lazy_results(spark, sf001):
    """Details and errors derived from stored receipt runs equal the lazy plan's."""
    t = jobs.Tables(spark, sf001)
    lazy = jobs._evaluation_of(t)
    _, details, errors = jobs._materialized_evaluation(spark, t, "stored_runs_check", "test", None)
    assert _rows(details) == _rows(lazy.details)
    assert _rows(errors) == _rows(lazy.errors)


def test_answers_only_extract_asked_receipts(spark, sf001):
    """Restricting extraction to asked-about receipts changes no answer."""
    from billfold.operators import review

    t = jobs.Tables(spark, sf001)
    everything = jobs._results(t, backends=("detector",), all_splits=True)
    assert _rows(jobs.answer_questions(spark, sf001)) == _rows(review.answer_questions(t.questions, everything))


def test_incremental_equals_full_run(spark, sf001):
    full = jobs.filter_details(spark, sf001)
    inc = jobs.incremental_evaluation(spark, sf001)
    assert inc.columns == full.columns
    assert _rows(inc) == _rows(full)


def _split_into_files(spark, src, name, parts, out_dir):
    """Copy a table into ``parts`` files delivered in a scrambled order."""
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    bucket = F.pmod(F.xxhash64(F.col(df.columns[0]).cast("string")), F.lit(parts))
    for k in range(parts):
        df.where(bucket == k).coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, f"part{k}"))
        for f in os.listdir(os.path.join(out_dir, f"part{k}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(out_dir, f"part{k}", f), os.path.join(out_dir, f"{name}-{k:03d}.parquet"))


def test_stream_ocr_lines_equals_batch(spark, sf001):
    land = tempfile.mkdtemp(prefix="land-")
    _split_into_files(spark, sf001, "ocr_responses", 4, land)
    state = tempfile.mkdtemp(prefix="state-")
    got = streams.stream_ocr_lines(spark, land, state, file_name="ocr_responses-*.parquet", max_files_per_trigger=1)
    want = jobs.collect_ocr_lines(spark, sf001)
    assert _rows(got) == _rows(want)
    again = streams.stream_ocr_lines(spark, land, state, file_name="ocr_responses-*.parquet", max_files_per_trigger=1)
    assert _rows(again) == _rows(want)


def test_stream_health_counts(spark, sf001):
    land = tempfile.mkdtemp(prefix="land-")
    _split_into_files(spark, sf001, "ocr_responses", 3, land)
    got = streams.stream_ocr_health(
        spark, land, tempfile.mkdtemp(prefix="state-"), file_name="ocr_responses-*.parquet", max_files_per_trigger=1
    )
    raw = spark.read.parquet(os.path.join(sf001, "ocr_responses.parquet"))
    want = raw.dropDuplicates(["response_id"]).groupBy(F.date_trunc("hour", "received_at").alias("hour"), "backend").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("error").alias("failures"), F.count_distinct("image_path").alias("images")
    )
    assert _rows(got) == _rows(want, got.columns)


def test_stream_entities_equal_batch(spark, sf001):
    land = tempfile.mkdtemp(prefix="land-")
    _split_into_files(spark, sf001, "ocr_responses", 3, land)
    _split_into_files(spark, sf001, "model_replies", 3, land)
    t = jobs.Tables(spark, sf001)
    got = streams.stream_entity_upserts(
        spark, land, land, tempfile.mkdtemp(prefix="state-"), t.image_files, t.eval_modes,
        responses_file="ocr_responses-*.parquet", replies_file="model_replies-*.parquet", max_files_per_trigger=1,
    )
    fields = ["vendor_name", "receipt_number", "date", "time", "total", "subtotal", "tax", "address"]
    want = jobs.apply_corrections(spark, sf001).select("image_path", "mode", *fields)
    rules = jobs.correct_entities(spark, sf001).join(
        t.eval_modes.where(~F.col("use_model")), F.col("backend") == F.col("ocr_backend")
    ).select("image_path", "mode", *fields)
    assert _rows(got) == _rows(want.unionByName(rules))


def test_stream_entities_with_snapshots_equal_batch(spark, sf001, monkeypatch):
    """Compacting the winner and entity logs after every micro-batch changes nothing."""
    from billfold.streaming import changelog

    monkeypatch.setattr(changelog, "COMPACT_EVERY", 1)
    test_stream_entities_equal_batch(spark, sf001)
    test_stream_ocr_lines_equals_batch(spark, sf001)


def test_written_reports_equal_lazy_reports(spark, sf001):
    """Reports written from the stored summary reload equal to ones computed directly."""
    from billfold.operators import reports
    from billfold.sinks import outputs

    t = jobs.Tables(spark, sf001)
    lazy = jobs._evaluation_of(t).details
    run, details, _ = jobs._materialized_evaluation(spark, t, "report_check", "test", None)
    tables = jobs._report_tables(details, t, jobs._stored_summary(details, run))
    outputs.write_reports(tables, run)
    summary = reports.field_summary(lazy)
    modes = jobs._mode_names(t)
    want = {
        "field_summary": summary,
        "overall_summary": reports.overall_summary(lazy),
        "exact_match_pivot": reports.exact_match_pivot(summary, modes),
        "fuzzy_score_pivot": reports.fuzzy_score_pivot(summary, modes),
        "extracted_count_pivot": reports.extracted_count_pivot(summary, modes),
    }
    for name, df in want.items():
        back = outputs.read_report(spark, run, name, tables[name].schema)
        assert back.columns == df.columns
        assert _rows(back) == _rows(df), name
