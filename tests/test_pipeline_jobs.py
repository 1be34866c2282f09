"""Load, merge, publish and export jobs over the small tables, checked by independent means."""

import collections
import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from hirescope.operators import staging
from hirescope.plans import jobs
from hirescope.plans.sql import statements
from hirescope.schemas import RAW_POSTING_COLUMNS, STAGED_POSTING_COLUMNS

TABLES = ["raw_postings", "raw_skills", "landed_responses", "feed_lines", "search_profiles"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def _duck(tables_dir, raw_filter=""):
    con = duckdb.connect()
    for t in TABLES:
        where = raw_filter if t == "raw_postings" else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet') {where}")
    return con


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return collections.Counter(tuple(_utc(x) for x in r) for r in rows)


def _landed_objects(tables_dir):
    """(file_name, position, object) of every object in array bodies, parsed in Python."""
    con = _duck(tables_dir)
    out = []
    for file_name, body in con.execute("SELECT file_name, body FROM landed_responses").fetchall():
        try:
            value = json.loads(body)
        except ValueError:
            continue
        if isinstance(value, list):
            out += [(file_name, i, o) for i, o in enumerate(value) if isinstance(o, dict)]
    return out


def test_postings_as_of_equals_staging_of_the_earlier_loads(spark, tables_dir):
    cutoff = "TIMESTAMPTZ '2024-12-30 23:59:59.999999+00'"
    con = _duck(tables_dir, f"WHERE extraction_timestamp <= {cutoff}")
    want = _bag(con.execute(statements()["stage_postings"]).fetchall())
    assert _bag(jobs.postings_as_of(spark, tables_dir).collect()) == want


def test_scan_feed_gives_one_row_per_object(spark, tables_dir):
    objects = _landed_objects(tables_dir)
    got = {(r.file_name, r.record_pos): r for r in jobs.scan_feed(spark, tables_dir).collect()}
    assert set(got) == {(f, i) for f, i, _ in objects}
    for f, i, o in objects:
        if isinstance(o.get("title"), str):
            # Lone surrogates cannot be stored as UTF-8 and are removed on landing.
            assert got[(f, i)].title == o["title"].encode("utf-8", "ignore").decode("utf-8")
        if isinstance(o.get("id"), (str, int)) and not isinstance(o.get("id"), bool):
            assert got[(f, i)].id == str(o["id"])


def test_row_ids_are_distinct_and_stable(spark, tables_dir):
    first = jobs.assign_row_id(spark, tables_dir).collect()
    again = {tuple(r) for r in jobs.assign_row_id(spark, tables_dir).collect()}
    assert {tuple(r) for r in first} == again
    assert len({r._row_id for r in first}) == len(first) == len(_landed_objects(tables_dir))


def test_ingest_append_and_replay_agree(spark, tables_dir):
    objects = _landed_objects(tables_dir)
    loaded = jobs.ingest_feed_batch(spark, tables_dir)
    assert loaded.count() == len(objects)
    assert loaded.columns == RAW_POSTING_COLUMNS
    once = {tuple(r) for r in jobs.append_raw(spark, tables_dir).collect()}
    twice = {tuple(r) for r in jobs.replay_load(spark, tables_dir).collect()}
    assert once == twice
    assert sum(r[1] for r in once) == len(objects)
    skills = sum(
        len(o["ai_key_skills"]) for _, _, o in objects if isinstance(o.get("ai_key_skills"), list)
    )
    assert sum(r[2] for r in once) == skills


def test_evolve_schema_keeps_every_row_by_name(spark, tables_dir):
    raw_rows = spark.read.parquet(f"{tables_dir}/raw_postings.parquet").count()
    combined = jobs.evolve_schema(spark, tables_dir)
    assert combined.columns == RAW_POSTING_COLUMNS
    assert combined.count() == raw_rows + len(_landed_objects(tables_dir))
    raw, landed = jobs.scan_raw(spark, tables_dir), jobs.ingest_feed_batch(spark, tables_dir)
    assert _bag(combined.collect()) == _bag(raw.collect()) + _bag(landed.select(*combined.columns).collect())


def test_merge_latest_keeps_one_row_per_id(spark, tables_dir):
    merged = jobs.merge_latest_postings(spark, tables_dir)
    assert merged.columns == STAGED_POSTING_COLUMNS
    raw_ids = {r.id for r in spark.read.parquet(f"{tables_dir}/raw_postings.parquet").select("id").collect()}
    landed_ids = {r.id for r in jobs.scan_feed(spark, tables_dir).select("id").collect()}
    assert merged.count() == len(raw_ids | landed_ids)
    assert merged.select("_row_id").distinct().count() == merged.count()
    # Upserting gives what a rebuild from all versions gives.
    rebuilt = staging.stage_postings(jobs.evolve_schema(spark, tables_dir))
    assert _bag(merged.collect()) == _bag(rebuilt.collect())


def test_publish_marts_counts_match_the_marts(spark, tables_dir):
    con = _duck(tables_dir)
    want = {
        name: con.execute(f"SELECT count(*) FROM ({statements()[name]})").fetchone()[0]
        for name in ["industry_summary", "monthly_trends", "skill_demand"]
    }
    got = {r.mart_name: r.row_count for r in jobs.publish_marts(spark, tables_dir).collect()}
    assert got == want


def test_refresh_reports_the_four_checks(spark, tables_dir):
    checks = {r.check_name: r for r in jobs.refresh_all(spark, tables_dir).collect()}
    assert len(checks) == 4
    not_null = {r.column_name: r.failures for r in jobs.check_not_null(spark, tables_dir).collect()}
    duplicates = jobs.check_unique(spark, tables_dir).count()
    failures = sorted(r.failures for r in checks.values())
    assert failures == sorted([duplicates, *not_null.values()])
    weekly = jobs.weekly_load_and_refresh(spark, tables_dir).collect()
    assert len(weekly) == 4


def test_export_reads_back_the_staged_postings(spark, tables_dir):
    exported = jobs.export_postings_by_month(spark, tables_dir)
    staged = jobs.stage_postings(spark, tables_dir).withColumn(
        "month_start", F.trunc(F.to_date("date_posted"), "month")
    )
    assert _bag(exported.collect()) == _bag(staged.select(*exported.columns).collect())
