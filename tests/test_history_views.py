"""Periods, stacks, weekly changes and the company directory against plain versions."""

import collections
import itertools
import os

import duckdb
import pytest
from helpers import as_set, raw_postings, raw_skills, utc

from hirescope.operators import graph, history, reports, skills
from hirescope.operators.staging import stage_postings
from hirescope.plans import changes, compaction, jobs
from hirescope.plans.relations import Relations
from hirescope.plans.sql import statements


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_a_period_lasts_until_the_content_changes(spark):
    version = lambda row, day, **fields: {
        "_row_id": row, "id": "7", "extraction_timestamp": utc(2025, 1, day), "title": "A", "date_posted": "2025-01-01"
    } | fields
    rows = [
        version("a", 1),
        version("b", 2, date_posted="2025-01-01T00:00Z", linkedin_org_followers="9"),  # other notation, other followers
        version("c", 3, title="B"),
        version("c", 3, title="B"),
        version("d", 4),
        version("e", 4, directapply="yes"),  # reads as NULL, as before
        version("f", 5, id=None),
    ]
    found = sorted((r._row_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.versions, r.job_title)
                   for r in history.posting_history(raw_postings(spark, rows)).collect())
    assert found == [("a", 1, 3, 2, "A"), ("c", 3, 4, 1, "B"), ("d", 4, None, 2, "A")]


def test_periods_hold_every_version_once(spark, tables_dir):
    periods = jobs.posting_history(spark, tables_dir).groupBy("id").agg({"versions": "sum"})
    assert {tuple(r) for r in periods.collect()} == as_set(jobs.posting_versions(spark, tables_dir), "id", "versions")


def test_stacks_equal_a_plain_count(spark, tables_dir):
    sets = collections.defaultdict(set)
    for row in jobs.join_skills(spark, tables_dir).collect():
        if row.skill is not None:
            sets[row._row_id].add(row.skill)
    counts = collections.Counter()
    for found in sets.values():
        for size in range(3, len(found) + 1):
            counts.update(itertools.combinations(sorted(found), size))
    expected = {s: n for s, n in counts.items() if 100 * n >= len(sets)}
    rows = jobs.tech_stacks(spark, tables_dir).collect()
    assert {tuple(r.skills): r.postings for r in rows} == expected and len(rows) == len(expected)
    assert all(r.share == r.postings / len(sets) for r in rows)


def test_stacks_of_few_postings(spark):
    schema = "_row_id string, skill string"
    assert skills.tech_stacks(spark.createDataFrame([], schema)).count() == 0
    rows = [("a", s) for s in "xyzz"] + [("b", None)]
    assert [tuple(r) for r in skills.tech_stacks(spark.createDataFrame(rows, schema)).collect()] == [(["x", "y", "z"], 1, 1.0)]


def test_weekly_changes_equal_the_marts_of_both_states(spark, tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("raw_postings", "raw_skills"):
        con.execute(f"CREATE TABLE {table} AS SELECT * FROM '{tables_dir}/{table}.parquet'")

    def figures():
        return {
            (name, None if key is None else str(key)): figure
            for name, columns in changes.FIGURES.items()
            for key, figure in con.execute(f"SELECT {', '.join(columns)} FROM ({statements()[name]})").fetchall()
        }

    after = figures()
    con.execute("DELETE FROM raw_postings WHERE extraction_timestamp >= (SELECT date_trunc('week', max(extraction_timestamp)) FROM raw_postings)")
    before = figures()
    expected = {(*k, before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert {tuple(r) for r in jobs.weekly_mart_changes(spark, tables_dir).collect()} == expected and expected


def test_compacting_twice_changes_nothing(spark, tables_dir, scratch):
    r = Relations.from_folder(spark, tables_dir)
    once = compaction.compact_history(r.raw_postings, r.raw_skills, scratch)
    twice = compaction.compact_history(*once, scratch)
    for before, first, second in zip((r.raw_postings, r.raw_skills), once, twice):
        rows = {tuple(x) for x in before.collect()}
        assert sorted(map(repr, rows)) == sorted(repr(tuple(x)) for x in first.collect()) == sorted(repr(tuple(x)) for x in second.collect())


def test_an_unfinished_rewrite_is_not_read(spark, scratch):
    skill_rows = raw_skills(spark, [("a", 0, "SQL", "1"), ("a", 0, "SQL", "1")])
    compaction.compact_history(raw_postings(spark, [{"_row_id": "a", "_load_id": "1"}]), skill_rows, scratch)
    skill_rows.limit(0).write.parquet(f"{scratch}/history-2/raw_skills")  # as a run that stopped leaves it
    postings, stored = compaction.read_compacted(spark, scratch)
    assert (postings.count(), stored.count()) == (1, 1)
    assert {tuple(r) for r in compaction.rows_by_load(postings, stored).collect()} == {("1", 1, 1)}


def test_directory_takes_each_detail_from_the_latest_posting_that_has_it(spark):
    row = lambda i, name, day, **fields: {
        "_row_id": f"r{i}", "id": str(i), "organization": name, "date_posted": day and f"2025-01-{day:02}"
    } | fields
    rows = [
        row(1, "Acme", 1, linkedin_org_url="u", linkedin_org_industry="Old", linkedin_org_employees="5"),
        row(2, "ACME", 3, linkedin_org_url="u", linkedin_org_industry="New"),
        row(3, "ACME", None, linkedin_org_employees="9", linkedin_org_followers="1"),
        row(4, "Other", None),
        row(5, None, 9, linkedin_org_url="u"),
    ]
    postings = stage_postings(raw_postings(spark, rows))
    found = reports.company_directory(postings, graph.company_identity_components(postings)).collect()
    seen = {r.component: (r.names, r.postings, r.company_industry, r.company_url, r.company_size, r.company_followers,
                          r.first_posted and r.first_posted.day, r.latest_posted and r.latest_posted.day) for r in found}
    assert seen == {"ACME": (["ACME", "Acme"], 3, "New", "u", 5, 1, 1, 3), "Other": (["Other"], 1, None, None, None, None, None, None)}


def test_copies_leave_in_the_shuffle_that_gathers_loads(spark):
    rows = [(f"p{i % 40}", i % 4, None if i % 3 else "x", f"load{i % 2}") for i in range(240)]
    skills = raw_skills(spark, rows).repartition(7)
    for most in (5, 1000):
        found = compaction.without_copies(skills, most)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, skills.distinct().collect()))
    # One shuffle finds the copies and brings each load together.
    plan = compaction.without_copies(skills)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1 and "HashAggregate(keys=[_parent_row_id" not in plan
