"""Hiring reports over staged postings: time buckets, places, companies, industries.

All reports group by their key with Spark's two-phase aggregation, so a hot
key (one company holds about a tenth of all postings) is combined map-side
before the shuffle. Distinct counts are exact; NULL keys form a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.casts import month_start, week_start
from hirescope.operators.marts import add_previous_change, industry_summary
from hirescope.session import checkpointed


def _postings_and_companies(postings: DataFrame, key: Column, first: str) -> DataFrame:
    return postings.groupBy(key).agg(
        F.count(F.lit(1)).alias(first),
        F.count_distinct("company_name").alias("companies"),
    )


def weekly_postings(postings: DataFrame) -> DataFrame:
    """Postings and distinct companies per week starting Monday (UTC)."""
    return _postings_and_companies(postings, week_start("date_posted").alias("week_start"), "postings")


def monthly_hiring_companies(postings: DataFrame) -> DataFrame:
    """Distinct companies and postings per UTC month (not a sum of days)."""
    return _postings_and_companies(
        postings, month_start("date_posted").alias("month_start"), "postings"
    ).select("month_start", "companies", "postings")


def location_postings(postings: DataFrame) -> DataFrame:
    """Postings and distinct companies per job city (exact text, NULL a group)."""
    return _postings_and_companies(postings, F.col("job_location"), "postings")


def industry_monthly_postings(postings: DataFrame) -> DataFrame:
    """Postings and distinct companies per (industry, month)."""
    return postings.groupBy(
        "company_industry", month_start("date_posted").alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("company_name").alias("companies"),
    )


def posting_attribute_mix(postings: DataFrame) -> DataFrame:
    """Postings by employment type, seniority and work arrangement."""
    return postings.groupBy("employment_type", "seniority_level", "work_arrangement").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("direct_apply")).alias("direct_apply_rows"),
    )


def company_monthly_activity(postings: DataFrame) -> DataFrame:
    """Postings per (company, month) and the company's share of the month.

    Month totals (NULL-name rows included) are a second aggregate of the
    per-company counts with one row per month, joined back on the month; a
    window partitioned by month would leave only one task per month.
    """
    per_company = postings.groupBy(
        "company_name", month_start("date_posted").alias("month_start")
    ).agg(F.count(F.lit(1)).alias("postings"))
    totals = per_company.groupBy("month_start").agg(F.sum("postings").alias("_total"))
    named = per_company.filter(F.col("company_name").isNotNull())
    return named.join(totals, named["month_start"].eqNullSafe(totals["month_start"])).select(
        "company_name",
        named["month_start"],
        "postings",
        (F.col("postings") / F.col("_total")).alias("share"),
    )


def company_monthly_trends(postings: DataFrame) -> DataFrame:
    """Per company, postings per month against its previous month with postings.

    Rows with a company name and a posting date only; the previous month is
    the company's previous row (gaps are not filled) and the change is a
    percentage, NULL on a company's first month. The window runs per company
    over its monthly counts, so it holds at most one row per month.
    """
    per_month = (
        postings.filter(F.col("company_name").isNotNull() & F.col("date_posted").isNotNull())
        .groupBy("company_name", month_start("date_posted").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return add_previous_change(
        per_month, "month_start", "postings", "prev_postings", "pct_change", partition_cols=["company_name"]
    ).select("company_name", "month_start", "postings", "prev_postings", "pct_change")


def new_companies_by_month(postings: DataFrame) -> DataFrame:
    """Companies whose first posting falls in each month."""
    first = (
        postings.filter(F.col("company_name").isNotNull() & F.col("date_posted").isNotNull())
        .groupBy("company_name")
        .agg(F.min("date_posted").alias("first_posted"))
    )
    return first.groupBy(month_start("first_posted").alias("month_start")).agg(
        F.count(F.lit(1)).alias("new_companies")
    )


def _distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` with NULL counted as one more value."""
    return F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def company_profile_splits(profiles: DataFrame) -> DataFrame:
    """Company names split into several profile rows, and which keys split them."""
    return (
        profiles.filter(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.count(F.lit(1)).alias("profiles"),
            _distinct_with_null("company_followers").cast("bigint").alias("followers_values"),
            _distinct_with_null("company_size").cast("bigint").alias("size_values"),
            _distinct_with_null("company_industry").cast("bigint").alias("industry_values"),
            _distinct_with_null("company_url").cast("bigint").alias("url_values"),
        )
        .filter(F.col("profiles") > 1)
    )


def industry_ranking(profiles: DataFrame) -> DataFrame:
    """Dense ranks of industries by hiring companies and by postings.

    Uses the counts-only industry summary (no name lists). The rank windows
    run over one row per industry.
    """
    summary = industry_summary(profiles, with_names=False).filter(
        F.col("company_industry").isNotNull()
    )
    return summary.select(
        "company_industry",
        "company_count",
        "total_job_postings",
        F.dense_rank().over(Window.orderBy(F.desc("company_count"))).alias("company_rank"),
        F.dense_rank().over(Window.orderBy(F.desc("total_job_postings"))).alias("posting_rank"),
    )


def positions_in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add the 1-based ``position`` of each row in a total order, spread over tasks.

    A window without partitions sorts every row in one task. Here a global
    sort range-partitions the rows and each sorted partition numbers its own
    rows; a partition's offset is the number of rows in the partitions before
    it, a table of one row per partition that is broadcast back. The sorted,
    numbered rows are checkpointed to the shared folder, so the numbers and
    the offsets come from the same partitions; the input is checkpointed
    first, so the sort's sampling pass does not compute it again. ``order``
    must be total (ties broken by a unique key).
    """
    parts = checkpointed(df).orderBy(*order).withColumn("_part", F.spark_partition_id())
    local = checkpointed(
        parts.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias("position")
    )


def _positioned(
    df: DataFrame, report: str, key: str, value: str, order: list[Column], spread: bool = False
) -> DataFrame:
    if spread:
        placed = positions_in_order(df.select(key, value), order)
    else:
        placed = df.select(key, value, F.row_number().over(Window.orderBy(*order)).alias("position"))
    return placed.select(
        F.lit(report).alias("report"),
        F.col("position").cast("bigint").alias("position"),
        F.col(key).cast("string").alias("key_text"),
        F.col(value).cast("bigint").alias("value"),
    )


def order_report(
    daily: DataFrame, trends: DataFrame, industries: DataFrame, skills: DataFrame
) -> DataFrame:
    """Presentation order of the four reports as explicit 1-based positions.

    Days ascend, months descend, industries by company count and skills by
    demand descend; ties break by the key ascending and a NULL key sorts last.
    Days, months and industries are few (one row each), so one ordered
    window numbers them; skills number one row per distinct spelling, which
    grows with the data, so their positions are assigned across tasks.
    """
    return (
        _positioned(daily, "daily_postings", "posting_date", "daily_job_count",
                    [F.col("posting_date").asc_nulls_last()])
        .unionByName(_positioned(trends, "monthly_trends", "month_start", "monthly_job_count",
                                 [F.col("month_start").desc_nulls_last()]))
        .unionByName(_positioned(industries, "industry_summary", "company_industry", "company_count",
                                 [F.col("company_count").desc(),
                                  F.col("company_industry").asc_nulls_last()]))
        .unionByName(_positioned(skills, "skill_demand", "skill", "jobs",
                                 [F.col("jobs").desc(), F.col("skill").asc_nulls_last()],
                                 spread=True))
    )


def repost_candidates(postings: DataFrame, max_days: int = 7, bucket_hours: int = 24) -> DataFrame:
    """Link each posting to the next one with the same company and title within ``max_days``.

    Rows of a (company, title) are ordered by posting time, then job id (NULL
    last), then row id. A hot company could make one such group huge, so rows
    are numbered inside ``bucket_hours``-wide time buckets only, and the last
    row of a bucket takes the first row of the next non-empty bucket. That
    next bucket is found by a window over bucket heads (one row per non-empty
    bucket of a company and title, so bounded by the length of the history,
    not by the number of postings) and joined back to the bucket tails.
    """
    keys = ["company_name", "job_title"]
    span = bucket_hours * 3_600_000_000
    p = postings.filter(
        F.col("company_name").isNotNull() & F.col("job_title").isNotNull() & F.col("date_posted").isNotNull()
    ).select(*keys, "_row_id", "job_id", "date_posted").withColumn(
        "_b", F.floor(F.unix_micros("date_posted") / F.lit(span))
    )
    order = [F.col("date_posted").asc(), F.col("job_id").asc_nulls_last(), F.col("_row_id").asc()]
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    within = p.select(
        "*",
        F.lead("_row_id").over(w).alias("next_row_id"),
        F.lead("job_id").over(w).alias("next_job_id"),
        F.lead("date_posted").over(w).alias("_next_ts"),
        F.lead(F.lit(1)).over(w).isNotNull().alias("_has_next"),
    )
    heads = p.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    following = Window.partitionBy(*keys).orderBy("_b")
    next_heads = heads.select(
        *keys,
        "_b",
        F.lead("_row_id").over(following).alias("_h_row_id"),
        F.lead("job_id").over(following).alias("_h_job_id"),
        F.lead("date_posted").over(following).alias("_h_ts"),
    ).filter(F.col("_h_row_id").isNotNull())
    tails = (
        within.filter(~F.col("_has_next"))
        .select(*keys, "_b", "_row_id", "job_id", "date_posted")
        .join(next_heads, [*keys, "_b"])
        .select(
            "_row_id",
            "job_id",
            "date_posted",
            F.col("_h_row_id").alias("next_row_id"),
            F.col("_h_job_id").alias("next_job_id"),
            F.col("_h_ts").alias("_next_ts"),
        )
    )
    linked = within.filter("_has_next").select(
        "_row_id", "job_id", "date_posted", "next_row_id", "next_job_id", "_next_ts"
    ).unionByName(tails)
    gap = (F.unix_micros("_next_ts") - F.unix_micros("date_posted")).cast("double") / F.lit(3.6e9)
    return linked.withColumn("gap_hours", gap).filter(F.col("gap_hours") <= max_days * 24.0).select(
        "_row_id", "next_row_id", "job_id", "next_job_id", "gap_hours"
    )


def company_location_spread(postings: DataFrame) -> DataFrame:
    """Each company's job cities and the share of its postings in the busiest one.

    Postings are first counted per company and city, so a company with very many
    is spread over its cities.
    """
    named = postings.filter(F.col("company_name").isNotNull())
    cities = named.groupBy("company_name", "job_location").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.min(F.when(F.col("job_location").isNotNull(), F.struct((-F.col("n")).alias("n"), "job_location")))
    found = cities.groupBy("company_name").agg(
        F.sum("n").alias("postings"), F.count("job_location").alias("cities"), busiest.alias("top")
    )
    return found.select(
        "company_name",
        "postings",
        "cities",
        F.col("top.job_location").alias("top_city"),
        (-F.col("top.n") / F.col("postings")).alias("top_city_share"),
    )


def company_directory(postings: DataFrame, identities: DataFrame) -> DataFrame:
    """One current entry per real company: its names, latest known details and span of postings.

    ``identities`` maps ``company_name`` to ``component``. Postings are reduced to
    one row per name before names are joined, so a large company is no hot key.
    """
    details = ["company_industry", "company_url", "company_size", "company_followers"]
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("date_posted", "_row_id", F.col(c).alias("value"))))
    names = postings.filter(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("date_posted").alias("first_posted"),
        F.max("date_posted").alias("latest_posted"),
        *[latest(c).alias(c) for c in details],
    )
    return names.join(identities.select("company_name", "component"), "company_name").groupBy("component").agg(
        F.sort_array(F.collect_set("company_name")).alias("names"),
        F.sum("postings").alias("postings"),
        *[F.max(c)["value"].alias(c) for c in details],
        F.min("first_posted").alias("first_posted"),
        F.max("latest_posted").alias("latest_posted"),
    )
