"""Approximate and sampled views against brute force on the small tables."""

import math
import os

import pytest

from hirescope.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_frequent_skills_match_a_threshold_applied_by_hand(spark, tables_dir):
    sets = jobs.posting_skill_sets(spark, tables_dir).collect()
    counts = {}
    # Skill demand counts postings by non-NULL job id; the share is of all skill sets.
    for row in sets:
        if row.job_id is None:
            continue
        for skill in row.skills_array:
            counts[skill] = counts.get(skill, 0) + 1
    want = {(s, n) for s, n in counts.items() if n >= 0.01 * len(sets)}
    got = {tuple(r) for r in jobs.approx_top_skills(spark, tables_dir).collect()}
    assert got == want


def test_sample_is_reproducible_and_near_a_tenth_per_month(spark, tables_dir):
    first = {r._row_id for r in jobs.sample_postings_by_month(spark, tables_dir).collect()}
    again = {r._row_id for r in jobs.sample_postings_by_month(spark, tables_dir).collect()}
    assert first == again
    by_month = {}
    for r in jobs.stage_postings(spark, tables_dir).collect():
        month = None if r.date_posted is None else (r.date_posted.year, r.date_posted.month)
        n, k = by_month.get(month, (0, 0))
        by_month[month] = (n + 1, k + (r._row_id in first))
    for n, k in by_month.values():
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
