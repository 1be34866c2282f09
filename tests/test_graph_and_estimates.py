"""Graph jobs, estimates and learned views against brute force on the small tables."""

import math
import os

import numpy as np
import pytest

from hirescope.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_daily_company_estimates_stay_within_bounds(spark, tables_dir):
    exact = {r.posting_date: r for r in jobs.daily_postings(spark, tables_dir).collect()}
    est = {r.posting_date: r for r in jobs.approx_daily_companies(spark, tables_dir).collect()}
    assert set(est) == set(exact)
    errors = []
    for day, e in est.items():
        x = exact[day]
        assert e.daily_job_count == x.daily_job_count
        rel = abs(e.distinct_companies_est - x.distinct_companies) / max(x.distinct_companies, 1)
        assert rel <= 0.05
        errors.append(rel)
    assert sum(r <= 0.02 for r in errors) >= 0.95 * len(errors)


def _rank_ok(values, v, q):
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(positions) and min(abs(p - target) for p in positions) <= 0.01 * n


def test_follower_quantiles_are_within_rank_bounds(spark, tables_dir):
    groups = {}
    for r in jobs.company_profiles(spark, tables_dir).collect():
        if r.company_followers is not None:
            groups.setdefault(r.company_industry, []).append(r.company_followers)
    got = {r.company_industry: r for r in jobs.approx_follower_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for industry, values in groups.items():
        values.sort()
        row = got[industry]
        assert row.rows == len(values)
        assert _rank_ok(values, row.p50, 0.5)
        assert _rank_ok(values, row.p90, 0.9)


def test_company_identities_match_union_find(spark, tables_dir):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_url = {}
    for r in jobs.stage_postings(spark, tables_dir).collect():
        if r.company_name is None:
            continue
        parent.setdefault(r.company_name, r.company_name)
        if r.company_url is not None:
            by_url.setdefault(r.company_url, set()).add(r.company_name)
    for names in by_url.values():
        names = sorted(names)
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for name in parent:
        members.setdefault(find(name), []).append(name)
    want = {}
    for names in members.values():
        least = min(names)
        for name in names:
            want[name] = (least, len(names))
    got = {r.company_name: (r.component, r.component_size)
           for r in jobs.company_identity_components(spark, tables_dir).collect()}
    assert got == want


def test_skill_rank_solves_the_rank_equation(spark, tables_dir):
    pairs = jobs.skill_cooccurrence(spark, tables_dir).collect()
    nodes = sorted({p.skill_a for p in pairs} | {p.skill_b for p in pairs})
    index = {s: i for i, s in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for p in pairs:
        w[index[p.skill_a], index[p.skill_b]] += p.postings
        w[index[p.skill_b], index[p.skill_a]] += p.postings
    transition = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * transition.T @ r
    got = {row.skill: row.rank for row in jobs.skill_cooccurrence_rank(spark, tables_dir).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-6)
    for s, i in index.items():
        assert got[s] == pytest.approx(r[i], abs=1e-7)


def test_graph_jobs_on_a_long_chain_and_an_empty_graph(spark):
    from hirescope.operators import graph

    # A chain of 130 names linked pairwise: its diameter is far beyond a handful of rounds.
    edges = spark.createDataFrame(
        [(f"n{i:03d}", f"u{i}") for i in range(130)] + [(f"n{i + 1:03d}", f"u{i}") for i in range(130)],
        "name string, url string",
    )
    labels = {r.name: r.component for r in graph.connected_components(edges, "name", "url").collect()}
    assert len(labels) == 131 and set(labels.values()) == {"n000"}
    empty = spark.createDataFrame([], "a string, b string, weight bigint")
    assert graph.weighted_rank(empty).count() == 0
