"""Skill pair lift and company time to fill on small made-up histories, worked out by hand."""

import datetime as dt

import pytest

from helpers import as_set, raw_postings, utc
from hirescope.operators import history, skills


def test_skill_pair_lift_by_hand(spark):
    # Four postings: {A,B}, {A,B}, {A,C}, {D}; a NULL skill row is ignored.
    joined = spark.createDataFrame(
        [
            ("r1", "A"), ("r1", "B"), ("r1", "B"),
            ("r2", "A"), ("r2", "B"),
            ("r3", "A"), ("r3", "C"), ("r3", None),
            ("r4", "D"),
        ],
        "_row_id string, skill string",
    )
    got = {(r.skill_a, r.skill_b): r for r in skills.skill_pair_lift(joined).collect()}
    assert set(got) == {("A", "B"), ("A", "C")}
    ab = got[("A", "B")]
    assert (ab.postings, ab.postings_a, ab.postings_b) == (2, 3, 2)
    assert ab.support == pytest.approx(0.5)
    assert ab.lift == pytest.approx(2 * 4 / (3 * 2))
    assert got[("A", "C")].lift == pytest.approx(1 * 4 / (3 * 1))


def _version(row_id, id_, org, date, fetched):
    return {
        "_row_id": row_id,
        "_load_id": str(int(fetched.timestamp())),
        "id": id_,
        "organization": org,
        "date_posted": date,
        "extraction_timestamp": fetched,
    }


def test_company_time_to_fill_by_hand(spark):
    w1, w2, w4 = utc(2025, 1, 6, 7, 30), utc(2025, 1, 13, 7, 31), utc(2025, 1, 27, 7, 29)
    rows = [
        # Posting 1: three weekly fetches, 20 whole days and 23 hours apart.
        _version("a1", "1", "Acme", "2025-01-05", w1),
        _version("a2", "1", "Acme", "2025-01-05", w2),
        _version("a3", "1", "Acme", "2025-01-05", w4),
        # Posting 2: fetched once.
        _version("b1", "2", "Acme", "2025-01-10", w2),
        # Posting 3: the latest version (newer date) has no company name.
        _version("c1", "3", "Birch", "2025-01-01", w1),
        _version("c2", "3", None, "2025-01-12", w2),
        # A version without an id is not a posting of its own.
        _version("d1", None, "Acme", "2025-01-05", w1),
    ]
    got = as_set(
        history.company_time_to_fill(raw_postings(spark, rows)),
        "company_name", "postings", "refetched_postings", "avg_days_open", "median_days_open", "max_days_open",
    )
    assert got == {("Acme", 2, 1, 10.0, 10.0, 20), (None, 1, 1, 7.0, 7.0, 7)}


def test_company_repost_rate_by_hand(spark):
    w1, w2 = utc(2025, 1, 6, 7, 30), utc(2025, 1, 13, 7, 30)
    rows = [
        # Posting 1 is reposted: its second version carries a later date.
        _version("a1", "1", "Acme", "2025-01-05", w1),
        _version("a2", "1", "Acme", "2025-01-12", w2),
        # Posting 2 is fetched twice with the same date; posting 3 once.
        _version("b1", "2", "Acme", "2025-01-04", w1),
        _version("b2", "2", "Acme", "2025-01-04", w2),
        _version("c1", "3", "Acme", "2025-01-10", w2),
        # Posting 4: an unreadable date next to a real one is no repost.
        _version("d1", "4", "Birch", "n/a", w1),
        _version("d2", "4", "Birch", "2025-01-08", w2),
    ]
    got = {r.company_name: r for r in history.company_repost_rate(raw_postings(spark, rows)).collect()}
    assert set(got) == {"Acme", "Birch"}
    assert (got["Acme"].postings, got["Acme"].reposted_postings) == (3, 1)
    assert got["Acme"].repost_rate == pytest.approx(1 / 3)
    assert (got["Birch"].postings, got["Birch"].reposted_postings, got["Birch"].repost_rate) == (1, 0, 0.0)


def test_positions_in_order_match_a_sort_by_hand(spark):
    from pyspark.sql import functions as F

    from hirescope.operators.reports import positions_in_order

    # Many tied counts, broken by the key; a NULL key sorts last among its ties.
    rows = [(f"s{i:03d}", i % 7) for i in range(200)] + [(None, 3)]
    df = spark.createDataFrame(rows, "skill string, jobs bigint").repartition(9)
    order = [F.col("jobs").desc(), F.col("skill").asc_nulls_last()]
    got = {(r.skill, r.jobs): r.position for r in positions_in_order(df, order).collect()}
    want_order = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert got == {r: i + 1 for i, r in enumerate(want_order)}


def test_repost_candidates_match_a_sort_by_hand(spark):
    import random

    from hirescope.operators import reports

    rng = random.Random(5)
    base = utc(2025, 1, 1)
    rows = []
    for n in range(240):
        company, title = rng.choice(["Acme", "Birch"]), rng.choice(["Dev", "Ops"])
        # Clusters inside one day, gaps of several empty days, and ties in time.
        minutes = rng.choice([0, 30, 60 * 5]) + 60 * 24 * rng.randrange(0, 40, rng.choice([1, 3, 9]))
        job_id = None if n % 17 == 0 else rng.randrange(50)
        rows.append((f"r{n:03d}", job_id, company, title, base + dt.timedelta(minutes=minutes)))
    df = spark.createDataFrame(
        rows, "_row_id string, job_id bigint, company_name string, job_title string, date_posted timestamp"
    )
    got = {
        (r._row_id, r.next_row_id, r.job_id, r.next_job_id, round(r.gap_hours, 6))
        for r in reports.repost_candidates(df).collect()
    }
    want = set()
    groups = {}
    for row in rows:
        groups.setdefault((row[2], row[3]), []).append(row)
    for group in groups.values():
        group.sort(key=lambda r: (r[4], r[1] is None, r[1] or 0, r[0]))
        for a, b in zip(group, group[1:]):
            gap = (b[4] - a[4]).total_seconds() / 3600
            if gap <= 7 * 24:
                want.add((a[0], b[0], a[1], b[1], round(gap, 6)))
    assert got == want
