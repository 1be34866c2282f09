"""What the latest week's loads changed in the stored marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.plans.relations import Relations

# Each mart's group key and the figure compared.
FIGURES = {
    "industry_summary": ("company_industry", "total_job_postings"),
    "monthly_trends": ("month_start", "monthly_job_count"),
    "skill_demand": ("skill", "jobs"),
}


def mart_figures(relations: Relations) -> DataFrame:
    """``mart_name, group_key, figure`` of every group of the three marts."""
    marts = relations.marts()
    rows = [
        marts[name].select(F.lit(name).alias("mart_name"), F.col(key).cast("string").alias("group_key"), F.col(figure).alias("figure"))
        for name, (key, figure) in FIGURES.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def mart_changes(before: Relations, after: Relations) -> DataFrame:
    """Groups whose figure differs between two states of the history, or which only one has.

    Both states are stacked and grouped, which treats a NULL key as a group like
    any other; a join would lose it.
    """
    none = F.lit(None).cast("bigint")
    old = mart_figures(before).select("mart_name", "group_key", F.col("figure").alias("before"), none.alias("after"))
    new = mart_figures(after).select("mart_name", "group_key", none.alias("before"), F.col("figure").alias("after"))
    both = old.unionByName(new).groupBy("mart_name", "group_key").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return both.filter(~F.col("before").eqNullSafe(F.col("after")))


def weekly_mart_changes(raw_postings: DataFrame, raw_skills: DataFrame) -> DataFrame:
    """``mart_changes`` since the Monday, in UTC, of the week of the latest load."""
    monday = raw_postings.agg(F.date_trunc("week", F.max("extraction_timestamp"))).first()[0]
    earlier = raw_postings.filter(F.col("extraction_timestamp") < F.lit(monday))
    return mart_changes(Relations(earlier, raw_skills), Relations(raw_postings, raw_skills))
