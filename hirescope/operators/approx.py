"""Approximate and sampled views, for when exact answers cost a second shuffle.

* Distinct companies per day with HyperLogLog++ (one aggregation, no
  distinct expansion).
* Follower quantiles per industry with Spark's Greenwald-Khanna summaries.
* Skills above a demand threshold: the skill key has a small vocabulary, so
  exact partial aggregation is already a single cheap pass and gives the
  counts with zero error.
* A reproducible Bernoulli sample decided by a hash of the row key, so the
  same rows come back whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.marts import skill_demand


def approx_daily_companies(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact postings and estimated distinct companies per UTC day."""
    return postings.groupBy(F.to_date("date_posted").alias("posting_date")).agg(
        F.count(F.lit(1)).alias("daily_job_count"),
        F.approx_count_distinct("company_name", rsd).alias("distinct_companies_est"),
    )


def approx_follower_quantiles(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of followers per industry.

    The rank error is at most ``rows / accuracy``.
    """
    q = F.percentile_approx("company_followers", [0.5, 0.9], accuracy)
    return (
        profiles.filter(F.col("company_followers").isNotNull())
        .groupBy("company_industry")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "company_industry",
            "rows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def frequent_skills(skill_sets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Skills asked for by at least ``min_share`` of posting skill sets.

    The total number of skill sets is a one-row aggregate, broadcast to the
    tasks that hold the per-skill counts, so the threshold is applied where
    the counts already are; no task ever holds the whole skill vocabulary.
    """
    demand = skill_demand(skill_sets)
    total = skill_sets.agg(F.count(F.lit(1)).alias("_total"))
    return (
        demand.join(F.broadcast(total), how="cross")
        .filter(F.col("jobs") >= F.lit(min_share) * F.col("_total"))
        .select("skill", F.col("jobs").alias("jobs_est"))
    )


def hash_sample(df: DataFrame, fraction: float, seed: int, key: str = "_row_id") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of ``key``.

    Rows with equal keys are kept or dropped together; the decision does not
    depend on partitioning or on run order.
    """
    u = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30))).cast("double") / float(1 << 30)
    return df.filter(u < F.lit(fraction))
