"""Sinks: the partitioned raw history, published marts and exported folders.

The raw history is two Parquet tables partitioned by ``_load_id``. A load is
written with dynamic partition overwrite, so writing the same load again
replaces only that load's partition and never duplicates rows. Files that
arrive later for a stored load come in another run, which has a partition of
its own inside the load's. Skill rows are written before posting rows: if a
load stops half-way, its stray skill rows have no parent and no staged posting
can pick them up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.schemas import RAW_POSTINGS_SCHEMA, RAW_SKILLS_SCHEMA

#: Partition column of the run that wrote a load's rows.
RUN = "_run"


def raw_paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "raw_postings"), os.path.join(root, "raw_skills")


def write_partitions(df: DataFrame, path: str, *partition_cols: str, gathered: bool = False) -> None:
    """Overwrite only the partitions present in ``df``; others stay.

    Rows are brought together by partition first, in tasks of the advisory
    size, so a partition gets a few whole files and not one from every task.
    ``gathered`` rows lie together already and are written as they are.
    """
    (
        (df if gathered else df.hint("rebalance", *partition_cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_raw(postings: DataFrame, skills: DataFrame, root: str, run: int = 0, gathered: bool = False) -> None:
    """Append one or more loads to the raw history (skills first, then postings).

    Rows that the same run stored for these loads are replaced, those of other runs stay.
    """
    postings_path, skills_path = raw_paths(root)
    write_partitions(skills.withColumn(RUN, F.lit(run)), skills_path, "_load_id", RUN, gathered=gathered)
    write_partitions(postings.withColumn(RUN, F.lit(run)), postings_path, "_load_id", RUN, gathered=gathered)


def _read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    cols = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(path).select(*cols)


def read_history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both raw tables of a history folder, under their explicit schemas."""
    postings_path, skills_path = raw_paths(root)
    return (
        _read_partitioned(spark, postings_path, RAW_POSTINGS_SCHEMA),
        _read_partitioned(spark, skills_path, RAW_SKILLS_SCHEMA),
    )


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` (replacing it) and return it read back."""
    path = os.path.join(root, name)
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def publish_marts(marts: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Store each mart as a table, replacing earlier contents."""
    return {name: publish_table(df, root, name) for name, df in marts.items()}


def publish_views(relations: dict[str, DataFrame]) -> None:
    """Expose relations to SQL by name without storing them."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)


def export_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write a folder partitioned by ``partition_col`` (overwrite) and read it back."""
    df.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
