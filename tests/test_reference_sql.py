"""Every query with reference SQL gives the same rows on Spark and on DuckDB."""

import collections
import datetime as dt
import math
import os

import duckdb
import pytest

from hirescope.plans import jobs
from hirescope.plans.sql import statements

TABLES = ["raw_postings", "raw_skills", "landed_responses", "feed_lines", "search_profiles"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(statements()))
def test_query_matches_reference_sql(spark, tables_dir, duck, name):
    want = _bag(duck.execute(statements()[name]).fetchall())
    got = _bag(getattr(jobs, name)(spark, tables_dir).collect())
    assert got == want
