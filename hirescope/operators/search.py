"""Saved searches over the latest postings: trailing windows, text filters, paging.

A search matches postings with ``as_of - lookback_days < date_posted <= as_of``.
That is a range join; Spark has no range-join operator, so each search is
expanded to the UTC days its window touches and joined to postings on the
day (an equi-join), then the exact bounds are applied. Adaptive execution
broadcasts the searches where they are small, and splits hot days otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window_days(searches: DataFrame) -> DataFrame:
    start = F.col("as_of") - F.make_interval(days=F.col("lookback_days"))
    return searches.withColumn(
        "_day", F.explode(F.sequence(F.to_date(start), F.to_date(F.col("as_of"))))
    ).withColumn("_start", start)


def in_window(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Pairs of (search, posting) with the posting inside the search's window.

    Postings with NULL ``date_posted`` never match. The result carries every
    search column and every posting column.
    """
    days = _window_days(searches)
    p = postings.filter(F.col("date_posted").isNotNull()).withColumn(
        "_pday", F.to_date("date_posted")
    )
    joined = p.join(days, p["_pday"] == days["_day"], "inner")
    return joined.filter(
        (F.col("date_posted") > F.col("_start")) & (F.col("date_posted") <= F.col("as_of"))
    ).drop("_pday", "_day", "_start")


def _matches(text: Column, pattern: Column) -> Column:
    """Case-insensitive substring test; a NULL filter matches everything."""
    return pattern.isNull() | F.coalesce(F.lower(text).contains(F.lower(pattern)), F.lit(False))


def search_postings(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Postings matching each search's title and city filters and window."""
    hits = in_window(postings, searches).filter(
        _matches(F.col("job_title"), F.col("title_filter"))
        & _matches(F.col("job_location"), F.col("location_filter"))
    )
    return hits.select("search_id", "_row_id", "job_id", "job_title", "job_location", "date_posted",
                       "page_limit", "page_offset")


def page_postings(matches: DataFrame, last: int) -> DataFrame:
    """One page per search: newest first, then job id (NULL last), then row id.

    ``last`` is the greatest position that any page reaches. Matches are ranked
    within each day of a search first, and only ``last`` of a day go on. Spark
    applies such a fixed limit before the shuffle too, so a search that matches
    most postings moves few of them, and no task sorts them all.
    """
    order = [
        F.col("date_posted").desc(),
        F.col("job_id").asc_nulls_last(),
        F.col("_row_id").asc(),
    ]
    ranked = matches.withColumn("_day", F.to_date("date_posted"))
    for group in (["search_id", "_day"], ["search_id"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        ranked = ranked.withColumn("_rank", place).filter(F.col("_rank") <= last)
    on_page = F.col("_rank").between(F.col("page_offset") + 1, F.col("page_offset") + F.col("page_limit"))
    return ranked.filter(on_page).select(
        "search_id",
        F.col("_rank").cast("bigint").alias("position"),
        "_row_id",
        "job_id",
        "job_title",
        "date_posted",
    )


def last_position(searches: DataFrame) -> int:
    """The greatest position that a page of these searches reaches."""
    return searches.agg(F.max(F.col("page_offset") + F.col("page_limit"))).first()[0] or 0


def recent_posting_count(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Latest postings inside each search's window (text filters ignored)."""
    counts = in_window(postings, searches).groupBy("search_id").agg(
        F.count(F.lit(1)).alias("job_count")
    )
    return (
        searches.select("search_id")
        .join(counts, "search_id", "left")
        .select("search_id", F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count"))
    )


def recent_hiring_companies(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Companies with postings inside each search's window, with counts."""
    return (
        in_window(postings, searches)
        .filter(F.col("company_name").isNotNull())
        .groupBy("search_id", "company_name")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def search_skill_demand(matches: DataFrame, joined_skills: DataFrame) -> DataFrame:
    """Skills asked for by the postings each search finds (all pages)."""
    s = joined_skills.filter(F.col("skill").isNotNull()).select("_row_id", "skill")
    return (
        matches.select("search_id", "_row_id")
        .join(s, "_row_id")
        .groupBy("search_id", "skill")
        .agg(F.count_distinct("_row_id").alias("postings"))
    )
