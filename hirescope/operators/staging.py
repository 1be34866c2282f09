"""Staging: the latest version of every posting, typed; skill rows renamed.

The raw history is append-only, so one posting id has one row per load that
fetched it. Staging keeps, per raw id text, the version that orders latest:
newest parsed ``date_posted``, then newest ``extraction_timestamp``, then
greatest ``_row_id``, NULLs last. Deduplication happens on the raw text, before
the casts, so ``'7'`` and ``'007'`` stay two postings and every NULL id is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.casts import parse_timestamp, parse_typed
from hirescope.schemas import STAGED_POSTING_FIELDS

# Skill rows that one task sorts, on average. Much fewer would make so many
# partitions that tasks buffer and sort all they read before the shuffle, too.
SKILLS_PER_SORT = 2_000_000


def latest_order(date_col: str = "date_posted") -> list[Column]:
    """Sort keys that put the latest version of a posting first."""
    return [
        parse_timestamp(date_col).desc_nulls_last(),
        F.col("extraction_timestamp").desc_nulls_last(),
        F.col("_row_id").desc_nulls_last(),
    ]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    ``row_number() == 1`` lets Catalyst insert a group limit on both sides of
    the shuffle, so a huge group (for example every NULL id) is cut to one row
    per input partition before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_id(raw_postings: DataFrame, key: str = "id") -> DataFrame:
    """One raw row per distinct id text: the version that orders latest.

    Copies of one ``_row_id`` are equal in every column, so they count as one
    version. Applying it twice changes nothing.
    """
    return first_per_key(raw_postings, [key], latest_order())


def type_postings(latest_raw: DataFrame) -> DataFrame:
    """Rename and cast raw text columns to the 17 staged columns."""
    return latest_raw.select(
        *[parse_typed(raw, typ).alias(name) for name, raw, typ in STAGED_POSTING_FIELDS]
    )


def stage_postings(raw_postings: DataFrame) -> DataFrame:
    """Latest version of each posting id, typed with null-on-failure casts."""
    return type_postings(latest_per_id(raw_postings))


def stage_skills(raw_skills: DataFrame) -> DataFrame:
    """Skill rows with a parent key, ``value`` renamed to ``skill``.

    Skills are kept verbatim (no trimming or case folding); NULL skills and
    repeats stay, as do rows whose parent is no stored version.
    """
    return raw_skills.filter(F.col("_parent_row_id").isNotNull()).select(
        F.col("value").cast("string").alias("skill"), "_parent_row_id"
    )


def distinct_skills(skills: DataFrame, rows: int) -> DataFrame:
    """Each non-NULL staged skill once per parent; ``rows`` is about how many rows come in.

    Rows are compared with the one before them in the order that a join by
    parent needs anyway, so no task holds its distinct rows in memory. Skill
    rows compress so well that adaptive execution would merge many partitions
    into one large sort; a given number of partitions is left as it is. More
    rows make more sorts, not larger ones.
    """
    parts = max(int(skills.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // SKILLS_PER_SORT))
    before = F.lag("skill").over(Window.partitionBy("_parent_row_id").orderBy("skill"))
    named = skills.filter(F.col("skill").isNotNull()).repartition(parts, "_parent_row_id").withColumn("_before", before)
    return named.filter(F.col("_before").isNull() | (F.col("_before") != F.col("skill"))).drop("_before")
