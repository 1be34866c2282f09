"""Feed text at the edges of what the loader accepts. All rows are made up for the tests."""

import datetime as dt
import json

from helpers import as_set, responses, utc

from hirescope.functions.casts import parse_timestamp
from hirescope.functions.json_fields import first_city, first_string_element
from hirescope.operators import feed
from hirescope.streaming import backfill
from pyspark.sql import functions as F


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_white_space_after_bodies_and_lines(spark):
    ends = ["\n", "\r\n", "\t", " \n \r"]
    files = [(f"f{i}", utc(2025, 6, 2, 7, i), f'[{{"id":"1"}},{{"id":"2"}}]{end}') for i, end in enumerate(ends)]
    assert feed.scan_feed(responses(spark, files)).count() == 8
    lines = _lines(spark, [("f", i, f'{{"id":"1"}}{end}') for i, end in enumerate(ends)])
    assert feed.quarantine_lines(lines).count() == 0


def test_times_without_seconds_take_an_offset(spark):
    texts = ["2025-01-01T10:00Z", "2025-01-01 10:00+02:00", "2025-01-01Z", "2025-01-01-01:00", "2025-01-01T10:00", "2025-02-30Z", "2025-01-01\n", "2025-01-01Z\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.date_format(parse_timestamp("t"), "dd HH:mm"))
    assert [r[0] for r in df.collect()] == ["01 10:00", "01 08:00", "01 00:00", "01 01:00", "01 10:00", None, None, None]


def test_malformed_lists_give_nothing(spark):
    df = spark.createDataFrame([('["A"] junk',), ('["A"]\n',), ('"A"',)], "t string")
    assert [r[0] for r in df.select(first_string_element(F.col("t"))).collect()] == [None, "A", None]
    city = '[{"address":{"addressLocality":"Bonn"}}]'
    df = spark.createDataFrame([(city,), (city + "]",)], "t string").select(first_city(F.col("t")))
    assert [r[0] for r in df.collect()] == ["Bonn", None]


def test_skills_only_from_lists(spark):
    rows = [("f", 1, '{"ai_key_skills":["SQL",null,"SQL"]}'), ("f", 2, '{"ai_key_skills":"[\\"SQL\\"]"}'), ("f", 3, "{}")]
    found = feed.split_skill_rows(feed.line_fields(_lines(spark, rows)), ["line_no"])
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, "SQL"), (1, 1, None), (1, 2, "SQL")]


def test_lone_surrogates_in_malformed_lines_stay_and_tell_lines_apart(spark):
    rows = [("f", 1, '{"id":"a\\udc80"'), ("f", 2, '{"id":"a\\udc80"}'), ("f", 3, '{"id":"a"}')]
    cleaned = [r.line for r in feed.clean_lines(_lines(spark, rows)).orderBy("line_no").collect()]
    assert cleaned == [rows[0][2], '{"id":"a"}', '{"id":"a"}']
    assert feed.shape_lines(_lines(spark, rows)).select("_row_id").distinct().count() == 2


def test_lines_are_graded_with_one_parse_each(spark):
    lines = spark.range(1).select(F.col("id").cast("string").alias("line"))
    graded = lines.select(feed.line_status(F.col("line")))
    code = graded._jdf.queryExecution().debug().codegenToSeq().apply(0)._2()
    assert code.count(".variant.VariantExpressionEvalUtils.parseJson(") == 1
    texts = [None, "", " \n", "\u2028", "7", "[{}]", '{"id":', "{}", ' {"id":1}\n', r"\ud800"]
    found = _lines(spark, [("f", i, x) for i, x in enumerate(texts)]).select(feed.line_status(F.col("line")))
    assert [r[0] for r in found.collect()] == ["empty"] * 4 + ["malformed"] * 3 + ["posting"] * 2 + ["malformed"]


def test_every_file_is_reported_as_late_or_not(spark):
    rows = [("2025-03-31.jsonl", 1, ""), ("undated.jsonl", 1, '{"id":"1","date_posted":"2025-01-01"}')]
    found = backfill.late_combine(backfill.late_partial(_lines(spark, rows)))
    assert as_set(found, *found.columns) == {("2025-03-31.jsonl", dt.date(2025, 3, 31), 0, 0), ("undated.jsonl", None, 0, 0)}


def test_numbers_keep_their_text(spark):
    objects = ['{"id":1.50,"title":"say \\"id\\": 2.50","url":"x"}', '{"id": 1e3}', '{"id":-0.10,"source":12}', '{"id":7}']
    expected = [("1.50", 'say "id": 2.50', None), ("1e3", None, None), ("-0.10", None, "12"), ("7", None, None)]
    found = feed.scan_feed(responses(spark, [("f", utc(2025, 6, 2), f"[{','.join(objects)}]")])).orderBy("record_pos")
    assert [(r.id, r.title, r.source) for r in found.collect()] == expected
    found = feed.line_fields(_lines(spark, [("f", i, x) for i, x in enumerate(objects)])).orderBy("line_no")
    assert [(r.id, r.title, r.source) for r in found.collect()] == expected


def test_numbers_inside_lists_and_objects_stay_numbers(spark):
    text = '[{"id":"1","locations_raw":[{"id":1.50,"at":{"id":2e3}}],"ai_key_skills":["SQL",{"id":0.10}],"seniority":"[{\\"id\\":1.5}]"}]'
    row = feed.scan_feed(responses(spark, [("f", utc(2025, 6, 2), text)])).first()
    assert json.loads(row.locations_raw) == [{"id": 1.5, "at": {"id": 2000}}] and row.seniority == '[{"id":1.5}]'
    shaped = feed.shape_responses(responses(spark, [("f", utc(2025, 6, 2), text)])).first()
    assert shaped.skill_list == ["SQL", '{"id":0.10}']
