"""Data checks. Each returns a small DataFrame of failures; none collects data.

The four active checks of a refresh are: ``job_id`` unique and not NULL,
``_row_id`` not NULL on staged postings, and ``skill`` not NULL on staged
skills. The relationship check and freshness grading are available as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.casts import parse_typed, parse_timestamp
from hirescope.operators.staging import latest_per_id
from hirescope.schemas import STAGED_POSTING_COLUMNS, STAGED_POSTING_FIELDS


def _unpivot(one_row: DataFrame, columns: list[str], name: str, value: str) -> DataFrame:
    return one_row.unpivot([], columns, name, value)


def check_unique(df: DataFrame, col: str = "job_id") -> DataFrame:
    """Non-NULL values held by more than one row, with their row counts."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, failures)``: NULLs per column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(counts, columns, "column_name", "failures")


def check_not_null(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """NULL counts of the tested key columns: job_id, _row_id and skill."""
    return null_counts(postings, ["job_id", "_row_id"]).unionByName(null_counts(skills, ["skill"]))


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (an anti-join)."""
    keys = parent.select(F.col(pk).alias("_pk"))
    c = child.filter(F.col(fk).isNotNull())
    return c.join(keys, c[fk] == keys["_pk"], "left_anti")


def check_freshness(
    raw_postings: DataFrame, warn_hours: float = 48.0, error_hours: float = 72.0
) -> DataFrame:
    """Grade the age of the newest posting against the newest load.

    ``as_of`` is the latest extraction instant; ``latest`` the greatest
    parseable ``date_posted``. Pass up to ``warn_hours``, warn up to
    ``error_hours``, error beyond, and error when no date parses.
    """
    agg = raw_postings.agg(
        F.max("extraction_timestamp").alias("as_of"),
        F.max(parse_timestamp("date_posted")).alias("latest"),
    )
    age = (F.unix_micros("as_of") - F.unix_micros("latest")).cast("double") / F.lit(3.6e9)
    return agg.withColumn("age_hours", age).withColumn(
        "status",
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") <= warn_hours, "pass")
        .when(F.col("age_hours") <= error_hours, "warn")
        .otherwise("error"),
    )


def data_checks(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """The four active checks of a refresh, as ``(check_name, failures, status)``."""
    dup_ids = check_unique(postings, "job_id").agg(F.count(F.lit(1)).alias("unique_job_id"))
    p_nulls = postings.agg(
        F.count_if(F.col("job_id").isNull()).alias("not_null_job_id"),
        F.count_if(F.col("_row_id").isNull()).alias("not_null_row_id"),
    )
    s_nulls = skills.agg(F.count_if(F.col("skill").isNull()).alias("not_null_skill"))
    report = (
        _unpivot(dup_ids, ["unique_job_id"], "check_name", "failures")
        .unionByName(_unpivot(p_nulls, ["not_null_job_id", "not_null_row_id"], "check_name", "failures"))
        .unionByName(_unpivot(s_nulls, ["not_null_skill"], "check_name", "failures"))
    )
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def invalid_field_values(raw_postings: DataFrame) -> DataFrame:
    """Latest postings whose present raw text failed the cast to its staged type."""
    latest = latest_per_id(raw_postings)
    typed = [(name, raw, typ) for name, raw, typ in STAGED_POSTING_FIELDS if typ != "string"]
    counts = latest.agg(
        *[
            F.count_if(F.col(raw).isNotNull() & parse_typed(raw, typ).isNull()).alias(name)
            for name, raw, typ in typed
        ]
    )
    return _unpivot(counts, [name for name, _, _ in typed], "column_name", "failures")


def column_null_counts(postings: DataFrame) -> DataFrame:
    """NULL count and share for every staged posting column."""
    counts = postings.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in STAGED_POSTING_COLUMNS],
    )
    long = counts.unpivot(["_total"], STAGED_POSTING_COLUMNS, "column_name", "null_rows")
    return long.select(
        "column_name",
        "null_rows",
        F.col("_total").alias("total_rows"),
        F.try_divide(F.col("null_rows").cast("double"), F.col("_total").cast("double")).alias(
            "null_share"
        ),
    )
