"""Relational edge cases of staging, marts, search and checks on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import as_set, naive, raw_postings, raw_skills, responses, utc
from hirescope.operators import marts, quality, reports, search, skills, staging
from hirescope.operators.feed import feed_file_report, rejected_files
from hirescope.plans.relations import Relations
from hirescope.schemas import SEARCH_PROFILES_SCHEMA

L1, L2 = utc(2025, 1, 6, 7, 30), utc(2025, 1, 13, 7, 30)


def _row(row_id, id_, date, ts=L1, **kw):
    return {"_row_id": row_id, "_load_id": str(ts.timestamp()), "id": id_, "date_posted": date,
            "extraction_timestamp": ts, "organization": kw.pop("org", "Acme"), **kw}


def test_later_extraction_wins_a_tie_with_its_skills(spark):
    raw = raw_postings(spark, [_row("a", "1", "2025-01-05T10:00:00", L1),
                               _row("b", "1", "2025-01-05T10:00:00", L2)])
    skills = raw_skills(spark, [("a", 0, "Old", "x"), ("b", 0, "New", "y")])
    r = Relations(raw, skills)
    assert as_set(r.postings, "_row_id") == {("b",)}
    assert as_set(r.skill_demand, "skill") == {("New",)}


def test_dated_version_beats_undated(spark):
    raw = raw_postings(spark, [_row("a", "1", None, L2), _row("b", "1", "2025-01-05T10:00:00", L1)])
    assert as_set(staging.stage_postings(raw), "_row_id") == {("b",)}


def test_padded_ids_stay_apart_and_fail_uniqueness(spark):
    raw = raw_postings(spark, [_row("a", "7", "2025-01-05"), _row("b", "007", "2025-01-05"),
                               _row("c", None, "2025-01-05"), _row("d", None, "2025-01-06")])
    staged = staging.stage_postings(raw)
    assert staged.count() == 3
    assert as_set(quality.check_unique(staged), "job_id", "n_records") == {(7, 2)}


def test_latest_per_id_is_idempotent_and_partition_independent(spark):
    rows = [_row(f"r{i}", str(i % 5) if i % 7 else None, f"2025-01-{1 + i % 9:02d}",
                 L1 if i % 2 else L2) for i in range(60)]
    raw = raw_postings(spark, rows)
    once = staging.latest_per_id(raw)
    assert as_set(staging.latest_per_id(once), "_row_id") == as_set(once, "_row_id")
    assert as_set(staging.latest_per_id(raw.repartition(7)), "_row_id") == as_set(once, "_row_id")


def test_null_parent_skill_dropped_and_null_skill_kept(spark):
    skills = raw_skills(spark, [(None, 0, "SQL", "x"), ("a", 0, None, "x")])
    staged = staging.stage_skills(skills)
    assert as_set(staged, "skill", "_parent_row_id") == {(None, "a")}


def test_only_null_skills_give_empty_set(spark):
    raw = raw_postings(spark, [_row("a", "1", "2025-01-05")])
    r = Relations(raw, raw_skills(spark, [("a", 0, None, "x")]))
    row = r.posting_skill_sets.first()
    assert row.skills_array == [] and row.skill_count == 0
    assert dict(as_set(quality.check_not_null(r.postings, r.skills), "column_name", "failures"))["skill"] == 1


def test_company_in_two_industries(spark):
    raw = raw_postings(spark, [_row("a", "1", "2025-01-05", linkedin_org_industry="X"),
                               _row("b", "2", "2025-01-05", linkedin_org_industry="Y")])
    r = Relations(raw, raw_skills(spark, []))
    assert as_set(r.industry_summary, "company_industry", "company_count") == {("X", 1), ("Y", 1)}
    assert marts.hiring_company_count(r.postings).first().company_count == 1


def test_null_month_comes_first_in_trends(spark):
    raw = raw_postings(spark, [_row("a", "1", "n/a"), _row("b", "2", "2025-01-05"),
                               _row("c", "3", "2025-03-05"), _row("d", "4", "2025-03-06")])
    r = Relations(raw, raw_skills(spark, []))
    got = {(m, n, d, p) for m, n, d, p, _ in r.monthly_trends.collect()}
    assert got == {(None, 1, 0, None), (dt.date(2025, 1, 1), 1, 1, 1), (dt.date(2025, 3, 1), 2, 2, 1)}


def test_search_window_bounds(spark):
    as_of = utc(2025, 6, 30, 7, 30)
    raw = raw_postings(spark, [_row("a", "1", "2025-06-23T07:30:00Z", title="Data Engineer"),
                               _row("b", "2", "2025-06-30T07:30:00Z", title="Data Engineer"),
                               _row("c", "3", "2025-06-29T07:30:00Z", title="Analyst")])
    searches = spark.createDataFrame([(1, "data ENG", None, 7, as_of, 10, 0)], SEARCH_PROFILES_SCHEMA)
    postings = staging.stage_postings(raw)
    assert as_set(search.search_postings(postings, searches), "_row_id") == {("b",)}
    assert as_set(search.recent_posting_count(postings, searches), "job_count") == {(2,)}


def test_paging(spark):
    as_of = utc(2025, 6, 30)
    rows = [_row(f"r{i:02d}", str(i), f"2025-06-{1 + i:02d}T00:00:00") for i in range(20)]
    searches = spark.createDataFrame([(1, None, None, 100, as_of, 5, 3)], SEARCH_PROFILES_SCHEMA)
    matches = search.search_postings(staging.stage_postings(raw_postings(spark, rows)), searches)
    last = search.last_position(searches)
    assert last == 8
    page = search.page_postings(matches, last).orderBy("position").collect()
    assert [p.position for p in page] == [4, 5, 6, 7, 8]
    assert [p.job_id for p in page] == [16, 15, 14, 13, 12]


def test_pages_of_a_busy_day_and_of_searches_with_other_limits(spark):
    rows = [_row(f"r{i:02d}", str(i), f"2025-06-{1 + i // 15:02d}T00:00:{i % 15:02d}") for i in range(40)]
    searches = spark.createDataFrame(
        [(1, None, None, 100, utc(2025, 6, 30), 3, 9), (2, None, None, 100, utc(2025, 6, 30), 2, 0),
         (3, None, None, 100, utc(2025, 6, 30), 9, 38)], SEARCH_PROFILES_SCHEMA)
    matches = search.search_postings(staging.stage_postings(raw_postings(spark, rows)), searches)
    page = search.page_postings(matches, search.last_position(searches))
    assert as_set(page, "search_id", "position", "job_id") == {
        (1, 10, 30), (1, 11, 29), (1, 12, 28), (2, 1, 39), (2, 2, 38), (3, 39, 1), (3, 40, 0)
    }


def test_repost_candidates_cross_bucket(spark):
    rows = [_row("a", "1", "2025-01-01T00:00:00", title="T"), _row("b", "2", "2025-01-07T23:00:00", title="T"),
            _row("c", "3", "2025-01-20T00:00:00", title="T"), _row("d", "4", "2025-01-26T00:00:00", title="T")]
    links = reports.repost_candidates(staging.stage_postings(raw_postings(spark, rows)))
    assert as_set(links, "_row_id", "next_row_id") == {("a", "b"), ("c", "d")}


def test_file_report_rejects_error_objects(spark):
    feed = responses(spark, [("f1", L1, [{"id": "1"}]), ("f2", L1, []), ("f3", L1, {"message": "quota"}),
                             ("f4", L1, "not json")])
    got = as_set(feed_file_report(feed), "file_name", "status", "records", "message")
    assert got == {("f1", "loaded", 1, None), ("f2", "empty", 0, None), ("f3", "rejected", 0, "quota"),
                   ("f4", "rejected", 0, None)}
    assert rejected_files(feed).count() == 2


def test_empty_history_gives_empty_marts_and_error_freshness(spark):
    r = Relations(raw_postings(spark, []), raw_skills(spark, []))
    assert r.skill_demand.count() == 0 and r.monthly_trends.count() == 0
    assert quality.check_freshness(r.raw_postings).first().status == "error"


def test_a_skill_counts_once_per_posting_without_holding_all_rows(spark):
    postings = raw_postings(spark, [_row("a", "1", "2025-01-02"), _row("b", "2", "2025-01-03"), _row("c", "3", None)])
    named = [("a", "SQL"), ("a", "Go"), ("a", "SQL"), ("a", None), ("b", "SQL"), ("b", "sql"), ("c", "SQL"), ("gone", "Go")]
    rows = [(parent, n, skill, "1") for n, (parent, skill) in enumerate(named)]
    demand = skills.skill_demand_by_month(Relations(postings, raw_skills(spark, rows)).asked_skills)
    month = dt.date(2025, 1, 1)
    assert as_set(demand, "*") == {(month, "SQL", 2), (month, "Go", 1), (month, "sql", 1), (None, "SQL", 1)}
    # No aggregation keeps a row for each posting and skill.
    assert "_row_id" not in "".join(
        line for line in demand._jdf.queryExecution().executedPlan().toString().split("\n") if "HashAggregate" in line
    )


def test_skills_are_joined_in_many_small_sorts(spark):
    postings = raw_postings(spark, [_row("a", "1", "2025-01-02")])
    named = raw_skills(spark, [("a", 0, "SQL", "1"), ("a", 1, "Go", "1")])
    asked = Relations(postings, named).asked_skills
    assert asked.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert "BroadcastHashJoin" not in asked._jdf.queryExecution().executedPlan().toString()


def test_more_skills_make_more_sorts_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(staging, "SKILLS_PER_SORT", 2)
    postings = raw_postings(spark, [_row(str(n), str(n), "2025-01-02") for n in range(10)])
    named = raw_skills(spark, [(str(n), i, skill, "1") for n in range(10) for i, skill in enumerate(["SQL", "Go", "SQL"])])
    asked = Relations(postings, named).asked_skills
    assert asked.rdd.getNumPartitions() == 15 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert as_set(skills.skill_demand_by(asked, "experience_level"), "skill", "postings") == {("SQL", 10), ("Go", 10)}


def test_hundreds_of_millions_of_skills_are_dealt_out_without_a_sort(spark):
    once = staging.distinct_skills(staging.stage_skills(raw_skills(spark, [("a", 0, "SQL", "1")])), 220_000_000)
    unsorted = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    assert 100 < once.rdd.getNumPartitions() <= unsorted
