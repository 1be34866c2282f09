"""Feed shaping step by step: kept fields, load stamps, the child skill table, appends.

All posting objects and lines are made up for the test.
"""

import json

from pyspark.sql import functions as F

from helpers import as_set, responses, utc
from hirescope.operators import feed
from hirescope.schemas import FEED_FIELDS

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_project_fields_keeps_the_kept_keys_only(spark):
    rows = [
        ("w1.jsonl", 1, json.dumps({"id": 42, "title": "Dev", "extra": "dropped", "directapply": True})),
        ("w1.jsonl", 2, json.dumps({"title": None})),
        ("w1.jsonl", 3, ""),
        ("w1.jsonl", 4, '{"id": "7", "title": "cut'),
    ]
    got = feed.project_fields(feed.posting_lines(_lines(spark, rows)), "_text")
    assert "extra" not in got.columns
    assert set(FEED_FIELDS) <= set(got.columns)
    by_line = {r.line_no: r for r in got.collect()}
    assert set(by_line) == {1, 2}
    assert (by_line[1].id, by_line[1].title, by_line[1].directapply) == ("42", "Dev", "true")
    assert by_line[2].title is None and by_line[2].id is None


def test_stamp_load_adds_the_load_columns(spark):
    ts = utc(2025, 6, 2, 7, 30, 0, 123456)
    df = responses(spark, [("d/a.json", ts, [{"id": "1"}, {"id": "2"}]), ("d/b.json", ts, [])])
    shaped = feed.shape_responses(df)
    stamped = feed.stamp_load(
        shaped,
        feed.load_id(F.col("extracted_at")),
        F.col("extracted_at"),
        F.col("search_title"),
        F.col("search_location"),
    )
    got = as_set(stamped, "file_name", "record_pos", "_load_id", "job_search_title", "job_search_location")
    load = "1748849400.123456"
    assert got == {
        ("d/a.json", 0, load, "Data Engineer", "Berlin"),
        ("d/a.json", 1, load, "Data Engineer", "Berlin"),
    }


def test_split_child_table_keeps_repeats_and_null_elements(spark):
    ts = utc(2025, 6, 9, 7, 30)
    objects = [
        {"id": "1", "ai_key_skills": ["SQL", "SQL", None]},
        {"id": "2", "ai_key_skills": []},
        {"id": "3"},
        {"id": "4", "ai_key_skills": "not a list"},
    ]
    parent, child = feed.split_child_table(feed.shape_responses(responses(spark, [("d/a.json", ts, objects)])))
    assert "ai_key_skills" not in parent.columns
    assert parent.count() == 4
    ids = {r._row_id: r.id for r in parent.collect()}
    rows = sorted((ids[r._parent_row_id], r._position, r.value) for r in child.collect())
    assert rows == [("1", 0, "SQL"), ("1", 1, "SQL"), ("1", 2, None)]


def test_where_once_equals_a_plain_filter(spark):
    rows = [(1, "a", 1.5), (2, None, None), (3, "c", -2.0), (None, "d", 0.0)]
    df = spark.createDataFrame(rows, "n int, s string, x double")
    cond = (F.col("n") % 2 == 1) & F.col("s").isNotNull()
    kept = feed.where_once(df, cond)
    assert kept.columns == df.columns
    assert kept.schema == df.schema
    assert sorted(kept.collect(), key=str) == sorted(df.filter(cond).collect(), key=str)
    # A NULL condition (n is NULL) drops the row, as a filter does.
    assert feed.where_once(df, F.col("n") > 0).count() == 3
