"""The raw history itself: loads, versions of a posting, reposts and late fetches.

A posting id has one raw row per load that returned it (at most a handful),
so per-id windows and groups stay small; NULL ids are left out of per-id
views or cut to one row per partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.casts import month_start, parse_timestamp, parse_typed, week_start
from hirescope.operators.staging import first_per_key, latest_per_id
from hirescope.schemas import STAGED_POSTING_FIELDS

# Feed columns compared between consecutive versions of a posting.
VERSIONED_FIELDS = [
    "title",
    "date_posted",
    "organization",
    "linkedin_org_employees",
    "linkedin_org_url",
    "linkedin_org_industry",
    "linkedin_org_followers",
    "employment_type",
    "seniority",
    "directapply",
    "url",
    "location_city",
    "ai_experience_level",
    "ai_job_language",
    "ai_work_arrangement",
    "source",
]


def first_versions(raw_postings: DataFrame) -> DataFrame:
    """Per non-NULL id, the version fetched first (ties: least ``_row_id``)."""
    return first_per_key(
        raw_postings.filter(F.col("id").isNotNull()),
        ["id"],
        [F.col("extraction_timestamp").asc_nulls_last(), F.col("_row_id").asc_nulls_last()],
    )


def load_summary(raw_postings: DataFrame, raw_skills: DataFrame) -> DataFrame:
    """Rows, distinct versions and ids, first-time ids and skill rows per load.

    An id is new in a load when its first fetch over the whole history is the
    load's extraction instant. One aggregation per id finds the first fetch
    and the set of loads that returned the id (at most one entry per load, so
    small even for an id fetched in every load); exploding that set and
    joining the per-load instants counts new ids without a second pass over
    the raw rows.
    """
    per_load = raw_postings.groupBy("_load_id").agg(
        F.max("extraction_timestamp").alias("extracted_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_row_id").alias("versions"),
        F.count_distinct("id").alias("ids"),
    )
    per_id = (
        raw_postings.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("extraction_timestamp").alias("_first_seen"),
            F.collect_set("_load_id").alias("_loads"),
        )
    )
    new_ids = (
        per_id.select("_first_seen", F.explode("_loads").alias("_load_id"))
        .join(per_load.select("_load_id", "extracted_at"), "_load_id")
        .filter(F.col("_first_seen") == F.col("extracted_at"))
        .groupBy("_load_id")
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    skills = raw_skills.groupBy("_load_id").agg(F.count(F.lit(1)).alias("skill_rows"))
    return (
        per_load.join(new_ids, "_load_id", "left")
        .join(skills, "_load_id", "left")
        .select(
            "_load_id",
            "extracted_at",
            "rows",
            "versions",
            "ids",
            F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
            F.coalesce("skill_rows", F.lit(0)).cast("bigint").alias("skill_rows"),
        )
    )


def posting_versions(raw_postings: DataFrame) -> DataFrame:
    """Fetch history per id: versions, first and last fetch, distinct post dates."""
    return (
        raw_postings.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count_distinct("_row_id").alias("versions"),
            F.min("extraction_timestamp").alias("first_seen"),
            F.max("extraction_timestamp").alias("last_seen"),
            F.count_distinct(parse_timestamp("date_posted")).alias("dates"),
        )
        .withColumn("reposted", F.col("dates") > 1)
    )


def retracted_postings(raw_postings: DataFrame) -> DataFrame:
    """Ids whose latest version sits in another posting month than their first."""
    first = first_versions(raw_postings).select(
        "id", month_start(parse_timestamp("date_posted")).alias("first_month")
    )
    latest = latest_per_id(raw_postings.filter(F.col("id").isNotNull())).select(
        "id", month_start(parse_timestamp("date_posted")).alias("latest_month")
    )
    return first.join(latest, "id").filter(
        F.col("first_month").isNotNull()
        & F.col("latest_month").isNotNull()
        & (F.col("first_month") != F.col("latest_month"))
    )


def late_postings(raw_postings: DataFrame, min_days: float = 28.0) -> DataFrame:
    """Ids first fetched more than ``min_days`` after their posting time."""
    first = first_versions(raw_postings).select(
        "id",
        parse_timestamp("date_posted").alias("posted"),
        F.col("extraction_timestamp").alias("first_seen"),
    )
    lag = (F.unix_micros("first_seen") - F.unix_micros("posted")).cast("double") / F.lit(86_400e6)
    return first.withColumn("lag_days", lag).filter(F.col("lag_days") > min_days)


def version_field_changes(raw_postings: DataFrame) -> DataFrame:
    """How often each feed field changes between consecutive versions of an id.

    Rows sharing a ``_row_id`` are copies, equal in every column, and sort
    next to each other; a copy paired with its original changes nothing, so
    the copies need no removal (and the raw history no shuffle for it) before
    the one window per id.
    """
    versions = raw_postings.filter(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy("extraction_timestamp", "_row_id")
    changed = versions.select(
        "id",
        *[
            F.when(F.lag(F.lit(1)).over(w).isNotNull(), ~F.col(c).eqNullSafe(F.lag(c).over(w)))
            .alias(c)
            for c in VERSIONED_FIELDS
        ],
    ).filter(F.col(VERSIONED_FIELDS[0]).isNotNull())
    long = changed.unpivot(["id"], VERSIONED_FIELDS, "column_name", "changed")
    return long.groupBy("column_name").agg(
        F.count_if("changed").alias("changes"),
        F.count_distinct(F.when(F.col("changed"), F.col("id"))).alias("ids_changed"),
    )


def duplicate_raw_versions(raw_postings: DataFrame, raw_skills: DataFrame) -> DataFrame:
    """Versions stored more than once, whether the copies agree, and their skill rows.

    Repeated ``_row_id`` values are found on the key alone; only the rows of
    those versions are then compared column by column, so the wide rows of
    the whole history never move through a shuffle.
    """
    repeated = (
        raw_postings.groupBy("_row_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    all_cols = F.struct(*[F.col(c) for c in raw_postings.columns])
    variants = (
        raw_postings.join(repeated.select("_row_id"), "_row_id", "left_semi")
        .groupBy("_row_id")
        .agg(F.count_distinct(all_cols).alias("_variants"))
    )
    skills = (
        raw_skills.filter(F.col("_parent_row_id").isNotNull())
        .join(repeated.select(F.col("_row_id").alias("_parent_row_id")), "_parent_row_id", "left_semi")
        .groupBy("_parent_row_id")
        .agg(F.count(F.lit(1)).alias("skill_rows"))
    )
    return (
        repeated.join(variants, "_row_id")
        .join(skills, F.col("_row_id") == F.col("_parent_row_id"), "left")
        .select(
            "_row_id",
            "copies",
            (F.col("_variants") == 1).alias("identical"),
            F.coalesce("skill_rows", F.lit(0)).cast("bigint").alias("skill_rows"),
        )
    )


def superseded_skill_rows(
    skills: DataFrame, postings: DataFrame, raw_postings: DataFrame
) -> DataFrame:
    """Staged skill rows outside the latest versions: superseded or stray."""
    orphans = skills.join(
        postings.select(F.col("_row_id").alias("_p")), F.col("_parent_row_id") == F.col("_p"), "left_anti"
    )
    known = raw_postings.select(F.col("_row_id").alias("_k")).distinct()
    flagged = orphans.join(known, F.col("_parent_row_id") == F.col("_k"), "left").select(
        F.col("_k").isNotNull().alias("_superseded")
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_if("_superseded").alias("superseded_rows"),
        F.count_if(~F.col("_superseded")).alias("stray_rows"),
    )


def latest_value(c: str) -> Column:
    """Aggregate: ``c`` of the group's latest version, in the staging order.

    ``max_by`` over (parsed date_posted, extraction instant, row id); a NULL
    sorts lowest in a struct, so NULL dates and instants come last, as they
    do in staging.
    """
    order = F.struct(
        parse_timestamp("date_posted").alias("ts"),
        F.col("extraction_timestamp").alias("extracted"),
        F.col("_row_id").alias("row_id"),
    )
    return F.max_by(c, order)


def company_time_to_fill(raw_postings: DataFrame) -> DataFrame:
    """How long a company's postings stay listed: days from first to last fetch.

    A posting that later loads stop returning has probably been filled, so
    the whole days between its first and last fetch stand in for its time
    open (0 for a posting fetched once). Each non-NULL id counts once, under
    the company name of its latest version. One aggregation per id finds the
    fetch span and the latest version's company together; the per-company
    step is partially aggregated before its shuffle, and the exact median
    keeps one counter per distinct whole day, so a company holding a third of
    all postings still has a small buffer.
    """
    span_us = F.unix_micros(F.max("extraction_timestamp")) - F.unix_micros(F.min("extraction_timestamp"))
    per_id = (
        raw_postings.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            latest_value("organization").alias("company_name"),
            F.floor(span_us / F.lit(86_400_000_000)).alias("days_open"),
            F.count_distinct("_load_id").alias("loads"),
        )
    )
    return per_id.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("loads") > 1).alias("refetched_postings"),
        F.avg("days_open").alias("avg_days_open"),
        F.median("days_open").alias("median_days_open"),
        F.max("days_open").alias("max_days_open"),
    )


def company_repost_rate(raw_postings: DataFrame) -> DataFrame:
    """Share of each company's postings that were reposted.

    A posting is reposted when its versions carry more than one parsed
    ``date_posted`` (a repost moves the date later); roles reposted often
    are hard to fill. Each non-NULL id counts once, under the company name of
    its latest version, found in the same aggregation per id.
    """
    per_id = (
        raw_postings.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            latest_value("organization").alias("company_name"),
            (F.count_distinct(parse_timestamp("date_posted")) > 1).alias("reposted"),
        )
    )
    return per_id.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if("reposted").alias("reposted_postings"),
        (F.count_if("reposted") / F.count(F.lit(1))).alias("repost_rate"),
    )


# What a posting says about itself; the company's own figures change without it.
POSTING_CONTENT = [
    (name, raw, kind)
    for name, raw, kind in STAGED_POSTING_FIELDS
    if name not in ("job_id", "_row_id", "company_size", "company_industry", "company_url", "company_followers")
]


def posting_history(raw_postings: DataFrame) -> DataFrame:
    """One row per period in which a posting's content stayed the same, with its start and end.

    Versions of an id follow each other by fetch time. A period starts at the
    first one and wherever a typed field differs from the version before, so a
    value that returns starts a new period. It ends where the next one starts,
    and the last is open. All steps use one shuffle and one order of the rows.
    """
    content = [name for name, _, _ in POSTING_CONTENT]
    versions = (
        raw_postings.filter(F.col("id").isNotNull())
        .dropDuplicates(["id", "_row_id"])
        .select("id", "_row_id", "extraction_timestamp", *[parse_typed(raw, kind).alias(name) for name, raw, kind in POSTING_CONTENT])
    )
    per_id = Window.partitionBy("id")
    order = per_id.orderBy("extraction_timestamp", "_row_id")
    same = F.lag(F.struct(*content)).over(order).eqNullSafe(F.struct(*content))
    place = F.row_number().over(order)
    starts = (
        versions.withColumns({"_place": place, "_same": same, "_all": F.count(F.lit(1)).over(per_id)})
        .filter((F.col("_place") == 1) | ~F.col("_same"))
        .withColumn("_next", F.coalesce(F.lead("_place").over(order), F.col("_all") + 1))
        .withColumn("valid_to", F.lead("extraction_timestamp").over(order))
    )
    return starts.select(
        "id",
        "_row_id",
        F.col("extraction_timestamp").alias("valid_from"),
        "valid_to",
        (F.col("_next") - F.col("_place")).alias("versions"),
        *content,
    )


def open_postings_by_week(raw_postings: DataFrame) -> DataFrame:
    """Postings listed in each calendar week, with how many appear and how many are seen last.

    A posting is open from the week of its first fetch to that of its last. Only
    these two weeks are counted; running sums along the calendar give the stock.
    """
    week = week_start("extraction_timestamp")
    weeks = raw_postings.agg(F.min(week).alias("a"), F.max(week).alias("b")).filter("a IS NOT NULL")
    calendar = weeks.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    spans = raw_postings.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min(week).alias("a"), F.max(week).alias("b"))
    end = lambda c, came: F.struct(F.col(c).alias("week_start"), F.lit(came).alias("came"), F.lit(1 - came).alias("went"))
    ends = spans.select(F.inline(F.array(end("a", 1), end("b", 0))))
    counts = ends.groupBy("week_start").agg(F.sum("came").alias("first_seen"), F.sum("went").alias("last_seen"))
    # One row a week, so one task orders them all.
    so_far = Window.orderBy("week_start")
    return (
        calendar.join(counts, "week_start", "left")
        .fillna(0, ["first_seen", "last_seen"])
        .withColumn("open_postings", F.sum(F.col("first_seen") - F.col("last_seen")).over(so_far) + F.col("last_seen"))
        .select("week_start", "open_postings", "first_seen", "last_seen")
    )
