"""Backfill streams over a small landing folder built by the test.

The lines are made up for the test, including blank, truncated and repeated
lines and an escaped lone surrogate.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from hirescope.operators import feed
from hirescope.schemas import FEED_LINES_SCHEMA
from hirescope.sources import sinks
from hirescope.streaming import backfill


def _line(id_, date, org="Acme", skills=("SQL",)):
    return json.dumps({"id": id_, "date_posted": date, "organization": org, "ai_key_skills": list(skills),
                       "employment_type": ["FULL_TIME"], "locations_raw": [{"address": {"addressLocality": "Berlin"}}]})


LINES = [
    ("landing/backfill/2025-06-02/a.jsonl", 1, _line("1", "2025-06-01T10:00:00")),
    ("landing/backfill/2025-06-02/a.jsonl", 2, _line("1", "2025-06-01T10:00:00")),
    ("landing/backfill/2025-06-02/a.jsonl", 3, ""),
    ("landing/backfill/2025-06-02/a.jsonl", 4, '{"id": "2", "title": "trunc'),
    ("landing/backfill/2025-06-02/a.jsonl", 5, _line("2", "2025-01-02T10:00:00", skills=("SQL", "Go"))),
    ("landing/backfill/2025-06-09/b.jsonl", 1, _line("1", "2025-06-05T10:00:00", skills=("Rust",))),
    ("landing/backfill/2025-06-09/b.jsonl", 2, '[1, 2]'),
    ("landing/backfill/2025-06-09/b.jsonl", 3, _line(None, None, org="Bi\udc80rch")),
    ("landing/backfill/2025-06-16/c.jsonl", 1, _line("3", "n/a", skills=())),
]


@pytest.fixture()
def landing(spark, scratch):
    lines = spark.createDataFrame(LINES, FEED_LINES_SCHEMA)
    path = os.path.join(scratch, "landing")
    for name in sorted({f for f, _, _ in LINES}):
        lines.filter(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(path)
    return lines, path


def test_stream_ingest_restart_equals_batch(spark, scratch, landing):
    lines, path = landing
    history = os.path.join(scratch, "history")
    checkpoint = os.path.join(scratch, "checkpoint")
    backfill.ingest_feed_stream(spark, path, history, checkpoint, files_per_batch=1, first_batch_only=True)
    first, _ = sinks.read_history(spark, history)
    first_count = first.count()
    backfill.ingest_feed_stream(spark, path, history, checkpoint)
    postings, skills = sinks.read_history(spark, history)
    shaped = feed.shape_lines(lines)
    assert 0 < first_count < postings.count()
    assert postings.count() == shaped.count() == 6
    assert skills.count() == feed.split_skill_rows(shaped, ["_row_id"]).count() == 6
    # Identical lines of one file share a row id.
    assert postings.select("_row_id").distinct().count() == 5
    # A finished stream started again reads nothing twice.
    backfill.ingest_feed_stream(spark, path, history, checkpoint)
    assert sinks.read_history(spark, history)[0].count() == 6
    quarantined = spark.read.parquet(os.path.join(history, "quarantine"))
    assert {tuple(r) for r in quarantined.select("line_no", "reason").collect()} == {
        (3, "empty"), (4, "malformed"), (2, "malformed")
    }
    orgs = {r.organization for r in postings.select("organization").collect()}
    assert "Birch" in orgs


def test_expected_rows_are_counted_in_one_pass(spark, landing):
    _, path = landing
    # Skill lists made up for the test: none, empty, NULL elements only, and text instead of a list.
    odd = ["{}", '{"ai_key_skills": []}', '{"ai_key_skills": [null, null]}', '{"ai_key_skills": "[1]"}', None]
    spark.createDataFrame([("d.jsonl", i, x) for i, x in enumerate(odd)], FEED_LINES_SCHEMA).write.mode("append").parquet(path)
    counts = backfill.expected_counts(spark.read.schema(FEED_LINES_SCHEMA).parquet(path))
    assert dict(counts.collect()) == {"expected_posting_rows": 10, "expected_skill_rows": 8}
    assert counts._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    none = backfill.expected_counts(spark.createDataFrame([], FEED_LINES_SCHEMA))
    assert dict(none.collect()) == {"expected_posting_rows": 0, "expected_skill_rows": 0}


def test_a_batch_is_read_once_for_postings_skills_and_quarantine(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [*LINES, ("d.jsonl", 1, None), (None, 2, _line("4", None)), (None, None, "\\ud800")]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), FEED_LINES_SCHEMA)
    backfill.ingest_batch(batch, 0, scratch, os.path.join(scratch, "quarantine"))
    assert read.value == len(rows)
    lines = spark.createDataFrame(rows, FEED_LINES_SCHEMA)
    postings, skills = sinks.read_history(spark, scratch)
    none = F.lit(None).cast("string")
    alone = feed.raw_posting_rows(feed.shape_lines(lines), none, F.lit(None).cast("timestamp"), none, none)
    kept = [c for c in alone.columns if c not in ("_load_id", "extraction_timestamp")]
    as_rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert as_rows(postings.select(kept)) == as_rows(alone.select(kept))
    columns = ["_parent_row_id", "_position", "value"]
    assert as_rows(skills.select(columns)) == as_rows(feed.raw_skill_rows(feed.shape_lines(lines), none).select(columns))
    bad = spark.read.parquet(os.path.join(scratch, "quarantine")).drop("_load_id")
    assert as_rows(bad) == as_rows(feed.quarantine_lines(lines))
    assert (postings.count(), bad.count()) == (7, 5)


def _run(spark, scratch, path, partial, combine):
    out = os.path.join(scratch, "partials")
    backfill.run_partials(spark, path, out, os.path.join(scratch, "ck"), partial)
    return combine(spark.read.parquet(out))


def test_daily_and_file_reports(spark, scratch, landing):
    lines, path = landing
    daily = _run(spark, scratch, path, backfill.daily_partial, backfill.daily_combine)
    got = {(str(d) if d else None, n, i) for d, n, i in daily.collect()}
    assert got == {("2025-06-01", 2, 1), ("2025-01-02", 1, 1), ("2025-06-05", 1, 1), (None, 2, 1)}


def test_file_counts(spark, scratch, landing):
    _, path = landing
    files = _run(spark, scratch, path, backfill.file_partial, backfill.file_combine)
    got = {(f.rsplit("/", 1)[1], a, p, e, m) for f, a, p, e, m in files.collect()}
    assert got == {("a.jsonl", 5, 3, 1, 1), ("b.jsonl", 3, 2, 0, 1), ("c.jsonl", 1, 1, 0, 0)}


def test_late_lines(spark, scratch, landing):
    _, path = landing
    late = _run(spark, scratch, path, backfill.late_partial, backfill.late_combine)
    got = {(f.rsplit("/", 1)[1], str(w), n, u) for f, w, n, u in late.collect()}
    assert got == {("a.jsonl", "2025-06-02", 1, 0), ("b.jsonl", "2025-06-09", 0, 1), ("c.jsonl", "2025-06-16", 0, 1)}


def test_latest_versions(spark, scratch, landing):
    _, path = landing
    current, checkpoint = os.path.join(scratch, "current"), os.path.join(scratch, "ck")
    backfill.stream_latest(spark, path, current, checkpoint, files_per_batch=1)
    latest = backfill.read_latest(spark, current)
    got = {(r.job_id, r.line_no, r.job_location, r.employment_type) for r in latest.collect()}
    assert got == {(1, 1, "Berlin", "FULL_TIME"), (2, 5, "Berlin", "FULL_TIME"), (3, 1, "Berlin", "FULL_TIME")}
    row1 = latest.filter(F.col("job_id") == 1).first()
    assert row1.file_name.endswith("b.jsonl")


def test_latest_versions_survive_a_restart_and_a_retry(spark, scratch, landing):
    _, path = landing
    current, checkpoint = os.path.join(scratch, "current"), os.path.join(scratch, "ck")
    backfill.stream_latest(spark, path, current, checkpoint)
    name = "landing/backfill/2025-06-23/d.jsonl"
    more = spark.createDataFrame(
        [(name, 1, _line("3", "2025-06-20T10:00:00")), (name, 2, _line("2", "2024-01-01T10:00:00")),
         (name, 3, _line("4", None))], FEED_LINES_SCHEMA
    )
    more.coalesce(1).write.mode("append").parquet(path)
    backfill.stream_latest(spark, path, current, checkpoint)
    rows = {(r.job_id, r.file_name[-7:], r.line_no) for r in backfill.read_latest(spark, current).collect()}
    assert rows == {(1, "b.jsonl", 1), (2, "a.jsonl", 5), (3, "d.jsonl", 1), (4, "d.jsonl", 3)}
    backfill.upsert_latest(more, 1, current)
    again = {(r.job_id, r.file_name[-7:], r.line_no) for r in backfill.read_latest(spark, current).collect()}
    assert again == rows
    empty = more.limit(0)
    assert backfill.read_latest(spark, os.path.join(scratch, "new")).count() == 0
    backfill.upsert_latest(empty, 0, os.path.join(scratch, "new"))
    assert backfill.read_latest(spark, os.path.join(scratch, "new")).count() == 0


def test_monthly_trends(spark, scratch, landing):
    _, path = landing
    months = _run(spark, scratch, path, backfill.monthly_partial, backfill.monthly_combine)
    got = {(str(r.month_start), r.monthly_job_count, r.prev_month_count) for r in months.collect()}
    assert {("2025-01-01", 1), ("2025-06-01", 3), ("None", 2)} == {g[:2] for g in got}
    assert ("2025-06-01", 3, 1) in got


def test_skill_and_company_counts(spark, scratch, landing):
    _, path = landing
    sk = _run(spark, scratch, path, backfill.skill_partial, backfill.skill_combine)
    assert {tuple(r) for r in sk.collect()} == {("SQL", 2), ("Go", 1), ("Rust", 1)}
    companies = backfill.company_combine(backfill.company_partial(landing[0]))
    assert {tuple(r) for r in companies.collect()} == {("Acme", 3, 5), ("Birch", 0, 1)}
