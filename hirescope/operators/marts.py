"""Intermediate relations and marts over staged postings and skills.

Counting rules differ on purpose and are kept apart: days count staged rows,
company profiles count distinct non-NULL job ids, and skill demand counts
non-NULL job ids of posting skill sets. With NULL job ids the totals disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.casts import month_start

COMPANY_KEYS = [
    "company_name",
    "company_industry",
    "company_url",
    "company_size",
    "company_followers",
]

SKILL_SET_KEYS = ["job_id", "job_title", "experience_level", "job_language"]


def company_profiles(postings: DataFrame) -> DataFrame:
    """One row per (name, industry, URL, size, followers) version of a company.

    A change in followers or size splits a company into several rows.
    The two ``*_posted_date`` columns are timestamps.
    """
    return postings.groupBy(*COMPANY_KEYS).agg(
        F.count_distinct("job_id").alias("job_posting_count"),
        F.min("date_posted").alias("first_job_posted_date"),
        F.max("date_posted").alias("latest_job_posted_date"),
    )


def daily_postings(postings: DataFrame) -> DataFrame:
    """Staged rows and distinct company names per UTC day of posting."""
    return postings.groupBy(F.to_date("date_posted").alias("posting_date")).agg(
        F.count(F.lit(1)).alias("daily_job_count"),
        F.count_distinct("company_name").alias("distinct_companies"),
    )


def join_skills(postings: DataFrame, skills: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Pair each latest posting version with its own skill rows (inner join).

    Skills of superseded versions have no partner and drop out, as do
    postings without skills. Both sides grow with the data, so the join is
    left to Catalyst and AQE (sort-merge, or broadcast when one side is small
    at run time). ``extra`` carries more posting columns along.
    """
    extra = [c for c in (extra or []) if c not in SKILL_SET_KEYS]
    p = postings.select("_row_id", *SKILL_SET_KEYS, *extra)
    return p.join(skills, p["_row_id"] == skills["_parent_row_id"], "inner").select(
        "_row_id", "job_id", "job_title", "experience_level", "job_language", "skill", *extra
    )


def posting_skill_sets(joined: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL skills per (job id, title, level, language).

    ``collect_set`` drops NULL, so a posting with only NULL skills gets ``[]``
    and a count of 0; the count is taken from the set (one shuffle, not two).
    """
    return (
        joined.groupBy(*SKILL_SET_KEYS)
        .agg(F.sort_array(F.collect_set("skill")).alias("skills_array"))
        .withColumn("skill_count", F.size("skills_array").cast("bigint"))
    )


def unnest_skills(skill_sets: DataFrame) -> DataFrame:
    """One row per posting and skill of its set (an empty set gives none)."""
    return skill_sets.select("job_id", F.explode("skills_array").alias("skill"))


def skill_demand(skill_sets: DataFrame) -> DataFrame:
    """Postings per exact skill text; NULL job ids add nothing to ``jobs``."""
    return unnest_skills(skill_sets).groupBy("skill").agg(F.count("job_id").alias("jobs"))


def monthly_postings(daily: DataFrame) -> DataFrame:
    """Roll days up to months, with the number of days that had postings.

    ``daily`` has one row per day, so counting non-NULL days is exact without
    a distinct aggregation. The NULL day becomes a NULL month with 0 days.
    """
    return daily.groupBy(F.trunc("posting_date", "month").alias("month_start")).agg(
        F.sum("daily_job_count").cast("bigint").alias("monthly_job_count"),
        F.count("posting_date").alias("days_with_data"),
    )


def add_previous_change(
    df: DataFrame,
    order_col: str,
    value_col: str,
    prev_col: str,
    change_col: str,
    partition_cols: list[str] | None = None,
) -> DataFrame:
    """Previous row's value and the percent change ``(n - prev) / prev * 100``.

    "Previous" is the previous row, not the previous calendar period: gaps
    are not filled. The ordering puts NULL first.
    """
    w = Window.orderBy(F.col(order_col).asc_nulls_first())
    if partition_cols:
        w = Window.partitionBy(*partition_cols).orderBy(F.col(order_col).asc_nulls_first())
    prev = F.lag(value_col).over(w)
    return df.withColumn(prev_col, prev).withColumn(
        change_col,
        F.try_divide(
            (F.col(value_col) - F.col(prev_col)).cast("double"), F.col(prev_col).cast("double")
        )
        * F.lit(100.0),
    )


def monthly_trends(monthly: DataFrame) -> DataFrame:
    """Monthly volume with the previous month's count and percent change.

    The window has no partition key, but it runs over one row per month
    (already aggregated), so one task holds a few hundred rows at most.
    """
    return add_previous_change(
        monthly, "month_start", "monthly_job_count", "prev_month_count", "mom_percent_change"
    ).select(
        "month_start",
        "monthly_job_count",
        "days_with_data",
        "prev_month_count",
        "mom_percent_change",
    )


def industry_summary(profiles: DataFrame, with_names: bool = True) -> DataFrame:
    """Distinct companies, total postings and sorted company names per industry.

    A company split into several profiles adds each profile's postings. The
    name list grows with the industry; ``with_names=False`` returns counts only.
    """
    if not with_names:
        return profiles.groupBy("company_industry").agg(
            F.count_distinct("company_name").alias("company_count"),
            F.sum("job_posting_count").cast("bigint").alias("total_job_postings"),
        )
    return (
        profiles.groupBy("company_industry")
        .agg(
            F.sum("job_posting_count").cast("bigint").alias("total_job_postings"),
            F.sort_array(F.collect_set("company_name")).alias("companies"),
        )
        .select(
            "company_industry",
            F.size("companies").cast("bigint").alias("company_count"),
            "total_job_postings",
            "companies",
        )
    )


def top_companies(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` company names with the most postings, profiles merged by name.

    Sort plus limit becomes a per-partition top-k (``TakeOrderedAndProject``),
    so only ``k`` rows per partition reach the final task.
    """
    merged = (
        profiles.filter(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(F.sum("job_posting_count").cast("bigint").alias("job_posting_count"))
    )
    top = merged.orderBy(F.desc("job_posting_count"), F.asc("company_name")).limit(k)
    w = Window.orderBy(F.desc("job_posting_count"), F.asc("company_name"))
    return top.select(
        F.row_number().over(w).alias("rank"), "company_name", "job_posting_count"
    )


def hiring_company_count(postings: DataFrame) -> DataFrame:
    """Distinct non-NULL company names over all latest postings."""
    return postings.agg(F.count_distinct("company_name").alias("company_count"))


def with_month(postings: DataFrame, ts_col: str = "date_posted") -> DataFrame:
    return postings.withColumn("month_start", month_start(ts_col))
