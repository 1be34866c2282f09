"""Rewriting the raw history in fewer files, without the copies of retried writes.

Each rewrite is a new version of both tables in a folder of its own. It counts
only once ``versions`` lists it, which happens after both are complete, so
readers keep the version before while it runs and when it fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.sources import sinks

#: Rows of a load that go to one file, about.
FILE_ROWS = 1_000_000


def _newest(spark: SparkSession, root: str) -> int:
    spark.createDataFrame([], "version int").write.mode("ignore").parquet(f"{root}/versions")
    return spark.read.schema("version int").parquet(f"{root}/versions").agg(F.max("version")).first()[0] or 0


def read_compacted(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both raw tables in their newest complete version."""
    return sinks.read_history(spark, f"{root}/history-{_newest(spark, root)}")


def without_copies(table: DataFrame, file_rows: int = FILE_ROWS) -> DataFrame:
    """The distinct rows, those of a load together in as few tasks as ``file_rows`` allows.

    Equal rows share their load and the hash that picks the task, so a single
    shuffle serves to find them and to write each load in few files.
    """
    parts = table.groupBy("_load_id").agg(F.ceil(F.count("*") / file_rows).alias("parts"))
    parts = F.broadcast(parts.withColumnRenamed("_load_id", "load"))
    placed = table.join(parts, F.col("_load_id") == F.col("load"), "left")
    placed = placed.select(*table.columns, F.xxhash64(*table.columns).alias("_hash"), F.coalesce("parts", F.lit(1)).alias("_parts"))
    placed = placed.withColumn("_part", F.pmod("_hash", "_parts")).repartition("_load_id", "_part")
    # Ordered by load and hash, so that one sort serves here and for writing by load.
    equal = Window.partitionBy("_load_id", "_part", "_hash", *table.columns).orderBy(F.lit(1))
    return placed.withColumn("_copy", F.row_number().over(equal)).filter("_copy = 1").select(*table.columns)


def compact_history(postings: DataFrame, skills: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store both raw tables as a new version below ``root`` and return it.

    Rows equal in every column are stored once; all others stay. Loads keep
    their own partitions, each in files of about ``FILE_ROWS`` rows.
    """
    spark = postings.sparkSession
    version = _newest(spark, root) + 1
    sinks.append_raw(without_copies(postings), without_copies(skills), f"{root}/history-{version}", gathered=True)
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{root}/versions")
    return read_compacted(spark, root)


def rows_by_load(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """``_load_id, posting_rows, skill_rows`` of every load that either table has."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = postings.select("_load_id", one.alias("p"), none.alias("s")).unionByName(
        skills.select("_load_id", none.alias("p"), one.alias("s"))
    )
    return both.groupBy("_load_id").agg(F.sum("p").alias("posting_rows"), F.sum("s").alias("skill_rows"))
