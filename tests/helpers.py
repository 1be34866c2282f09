"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from hirescope.schemas import LANDED_RESPONSES_SCHEMA, RAW_POSTINGS_SCHEMA, RAW_SKILLS_SCHEMA


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def naive(*args) -> dt.datetime:
    return dt.datetime(*args)


def responses(spark: SparkSession, files: list[tuple[str, dt.datetime, object]]) -> DataFrame:
    """Landed response rows; ``body`` may be a Python object (dumped to JSON) or text."""
    rows = [
        (name, ts, "Data Engineer", "Berlin", body if isinstance(body, str) else json.dumps(body))
        for name, ts, body in files
    ]
    return spark.createDataFrame(rows, LANDED_RESPONSES_SCHEMA)


def raw_postings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in RAW_POSTINGS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_POSTINGS_SCHEMA)


def raw_skills(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SKILLS_SCHEMA)


def as_set(df: DataFrame, *cols: str) -> set:
    return {tuple(r) for r in df.select(*cols).collect()}
