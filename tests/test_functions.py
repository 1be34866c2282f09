"""Strict casts, JSON field access and text cleaning on hand-made values."""

import pytest
from pyspark.sql import functions as F

from hirescope.functions import (
    delete_lone_surrogates,
    first_city,
    first_string_element,
    is_json_array,
    is_json_object,
    parse_bigint,
    parse_boolean,
    parse_timestamp,
)
from helpers import naive


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,want",
    [("4200000001", 4200000001), ("007", 7), (" 7 ", 7), ("+7", 7), ("12.5", None), ("1e3", None),
     ("0x1A", None), ("n/a", None), ("", None), ("99999999999999999999", None), (None, None)],
)
def test_parse_bigint(spark, text, want):
    assert _one(spark, parse_bigint, text) == want


@pytest.mark.parametrize(
    "text,want", [("TRUE", True), ("false", False), ("yes", None), ("1", None), ("", None)]
)
def test_parse_boolean(spark, text, want):
    assert _one(spark, parse_boolean, text) == want


@pytest.mark.parametrize(
    "text,want",
    [
        ("2025-04-01T00:30:00+02:00", naive(2025, 3, 31, 22, 30)),
        ("2024-08-14T22:39:47Z", naive(2024, 8, 14, 22, 39, 47)),
        ("2023-07-12T18:40:11.000", naive(2023, 7, 12, 18, 40, 11)),
        ("2025-04-01", naive(2025, 4, 1)),
        ("2025-02-30T10:00:00", None),
        ("2025", None),
        ("2025-04", None),
        ("10:00:00", None),
        ("n/a", None),
        ("", None),
    ],
)
def test_parse_timestamp(spark, text, want):
    assert _one(spark, parse_timestamp, text) == want


@pytest.mark.parametrize(
    "field,want",
    [
        ('[{"address":{"addressLocality":"Berlin"}}]', "Berlin"),
        ('[{"address":{"addressLocality":"K\\u00f6ln"}}]', "Köln"),
        ('[{"address":{"addressLocality":"Z"}}, 5]', "Z"),
        ("[]", None),
        ("[{bad", None),
        ('{"address":{"addressLocality":"Z"}}', None),
        ('[{"address":null},{"address":{"addressLocality":"Q"}}]', None),
        ('[{"address":{"addressLocality":null}}]', None),
        (None, None),
    ],
)
def test_first_city(spark, field, want):
    assert _one(spark, first_city, field) == want


@pytest.mark.parametrize(
    "field,want",
    [('["FULL_TIME","X"]', "FULL_TIME"), ('["PART_TIME"]', "PART_TIME"), ("FULL_TIME", None),
     ('"FULL_TIME"', None), ("[]", None), ("[null]", None), ('["A",', None), (None, None)],
)
def test_first_string_element(spark, field, want):
    assert _one(spark, first_string_element, field) == want


@pytest.mark.parametrize(
    "text,want",
    [
        # Escaped lone surrogates, made up for the test.
        (r'"a\ud800b?"', r'"ab?"'),
        (r'"x\udc80y"', r'"xy"'),
        (r'"😀"', r'"😀"'),
        (r'"\\ud800"', r'"\\ud800"'),
        ('"�"', '"�"'),
        (r'"a\uDFFFb\uD83D\uDE00"', r'"ab\uD83D\uDE00"'),
        ("", ""),
        (None, None),
    ],
)
def test_delete_lone_surrogates(spark, text, want):
    once = _one(spark, delete_lone_surrogates, text)
    assert once == want
    assert _one(spark, delete_lone_surrogates, once) == once


def test_bytes_that_are_no_text_are_replaced(spark):
    # A byte that is not UTF-8, made up for the test.
    cut = spark.range(1).select(F.expr("cast(unhex('22C322') as string)").alias("t"))
    assert cut.select(F.hex(delete_lone_surrogates(F.col("t")))).first()[0] == "22EFBFBD22"


@pytest.mark.parametrize(
    "text,obj,arr",
    [('{"a":1}', True, False), ('{"a":1} x', False, False), ('{"a":', False, False),
     ("[1,2]", False, True), ("[1] junk", False, False), ('"s"', False, False), ("", False, False),
     ('{"a":1}{"b":2}', False, False), (' \t\r\n{"a":1}', True, False), ("\n[{}]", False, True),
     ('\u00a0{"a":1}', False, False), (None, False, False)],
)
def test_shape_checks(spark, text, obj, arr):
    assert _one(spark, is_json_object, text) is obj
    assert _one(spark, is_json_array, text) is arr
