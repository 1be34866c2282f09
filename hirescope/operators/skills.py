"""Skill demand broken down by month, level, language, industry and search.

All breakdowns start from the skill rows of latest posting versions and count a
skill once per posting. Demand by a posting's attribute takes rows without
repeats (``distinct_skills`` before ``join_skills``), so it merely counts them:
the hot skill (about a tenth of all rows) leaves each task as one partial count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.casts import month_start
from hirescope.operators.marts import add_previous_change
from hirescope.session import checkpointed


def _skill_rows(joined: DataFrame) -> DataFrame:
    return joined.filter(F.col("skill").isNotNull())


def skill_demand_by(asked: DataFrame, key: Column | str) -> DataFrame:
    """Postings per (key, skill), from rows that name a skill once per posting; a NULL key is a group."""
    return asked.groupBy(key, "skill").agg(F.count(F.lit(1)).alias("postings"))


def skill_demand_by_month(asked: DataFrame) -> DataFrame:
    """Postings per UTC posting month and skill (``asked`` carries date_posted)."""
    return skill_demand_by(asked, month_start("date_posted").alias("month_start"))


def skill_monthly_trends(by_month: DataFrame) -> DataFrame:
    """Per skill, postings against its previous month with data, and the change."""
    return add_previous_change(
        by_month.filter(F.col("month_start").isNotNull()),
        "month_start",
        "postings",
        "prev_postings",
        "pct_change",
        partition_cols=["skill"],
    ).select("skill", "month_start", "postings", "prev_postings", "pct_change")


def posting_skill_lists(joined: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL skills per posting version ``(_row_id, skills)``."""
    return _skill_rows(joined).groupBy("_row_id").agg(
        F.sort_array(F.collect_set("skill")).alias("skills")
    )


def skill_cooccurrence(joined: DataFrame) -> DataFrame:
    """Postings that ask for each unordered pair of distinct skills.

    Pairs are made inside each posting's own skill list (a handful of skills),
    never by joining rows of a group with each other. Each posting lists a
    pair once, so counting rows counts postings.
    """
    pairs = posting_skill_lists(joined).select(
        F.explode(
            F.expr(
                "flatten(transform(skills, (a, i) -> "
                "transform(filter(skills, (b, j) -> j > i), b -> named_struct('skill_a', a, 'skill_b', b))))"
            )
        ).alias("pair")
    )
    return pairs.groupBy("pair.skill_a", "pair.skill_b").agg(F.count(F.lit(1)).alias("postings"))


def skill_pair_lift(joined: DataFrame) -> DataFrame:
    """How much more often two skills are asked for together than chance predicts.

    Over postings that list at least one skill (``total``), a pair's lift is
    ``postings * total / (postings_a * postings_b)``: 1 when the skills are
    independent, above 1 when they go together. Lift separates real pairings
    from pairs that merely include the most common skill; ``support`` is the
    pair's share of postings. Per-skill counts and pair counts are both
    aggregated before they meet; the one-row total is broadcast.
    """
    lists = posting_skill_lists(joined)
    total = lists.agg(F.count(F.lit(1)).alias("total"))
    single = lists.select(F.explode("skills").alias("skill")).groupBy("skill").agg(
        F.count(F.lit(1)).alias("postings")
    )
    a = single.select(F.col("skill").alias("skill_a"), F.col("postings").alias("postings_a"))
    b = single.select(F.col("skill").alias("skill_b"), F.col("postings").alias("postings_b"))
    pairs = skill_cooccurrence(joined).join(a, "skill_a").join(b, "skill_b")
    return pairs.join(F.broadcast(total), how="cross").select(
        "skill_a",
        "skill_b",
        "postings",
        "postings_a",
        "postings_b",
        (F.col("postings").cast("double") / F.col("total").cast("double")).alias("support"),
        (
            (F.col("postings") * F.col("total")).cast("double")
            / (F.col("postings_a") * F.col("postings_b")).cast("double")
        ).alias("lift"),
    )


def fold_skill(skill: Column) -> Column:
    """Skill with outer white space removed and Unicode lower case applied."""
    return F.lower(F.regexp_replace(skill, r"(?U)^\s+|\s+$", ""))


def skill_variant_groups(joined: DataFrame) -> DataFrame:
    """Spellings that differ only in case or outer blanks, and their postings."""
    return (
        _skill_rows(joined)
        .withColumn("folded", fold_skill(F.col("skill")))
        .groupBy("folded")
        .agg(
            F.sort_array(F.collect_set("skill")).alias("variants"),
            F.count_distinct("_row_id").alias("postings"),
        )
    )


def tech_stacks(joined: DataFrame, share: int = 100, smallest: int = 3) -> DataFrame:
    """Sets of skills that at least one in ``share`` postings ask for together, largest sets included.

    Frequent sets are grown from a tree of each group of postings (FP-growth),
    so no posting's subsets are ever listed. Postings count by their distinct
    non-NULL skills; those without any are left out of the total.
    """
    sets = joined.filter(F.col("skill").isNotNull()).groupBy("_row_id").agg(F.collect_set("skill").alias("items"))
    sets = sets.select("items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = sets.count()
        least = max(1, -(-total // share))
        # Half a posting less, so that rounding the share can't ask for one more.
        model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, total))).fit(sets)
        found = checkpointed(model.freqItemsets.filter(F.size("items") >= smallest))
    finally:
        sets.unpersist()
    return found.select(
        F.sort_array("items").alias("skills"),
        F.col("freq").alias("postings"),
        (F.col("freq") / F.lit(max(1, total))).alias("share"),
    )
