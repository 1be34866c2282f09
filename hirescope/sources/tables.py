"""Readers of the stored tables, always under an explicit schema.

An explicit schema avoids an inference pass over the data and keeps text
columns text: a load id such as ``01`` or a posting id such as ``007`` would
otherwise be inferred as a number and lose its leading zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import schemas


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """A table is either ``<root>/<name>.parquet`` or a folder ``<root>/<name>``.

    The test goes through Spark's own file system for ``root``, so it sees what
    the readers will see: HDFS and object stores as well as local disks.
    """
    single = f"{root.rstrip('/')}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(single)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return single if files.exists(path) else single.removesuffix(".parquet")


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a stored table, under ``schema`` if given, else under the one its files carry."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(spark, root, name))


def read_raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """The raw postings history: one row per fetched version, all text."""
    return read_table(spark, root, "raw_postings", schemas.RAW_POSTINGS_SCHEMA)


def read_raw_skills(spark: SparkSession, root: str) -> DataFrame:
    """Raw skill rows: one per element of a version's skill list."""
    return read_table(spark, root, "raw_skills", schemas.RAW_SKILLS_SCHEMA)


def read_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed response files not yet loaded, one row per file with its body."""
    return read_table(spark, root, "landed_responses", schemas.LANDED_RESPONSES_SCHEMA)


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Backfill export in JSON Lines, one row per line of a file."""
    return read_table(spark, root, "feed_lines", schemas.FEED_LINES_SCHEMA)


def read_search_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Saved searches: text filters, trailing window and paging."""
    return read_table(spark, root, "search_profiles", schemas.SEARCH_PROFILES_SCHEMA)


def read_text_files(spark: SparkSession, folder: str, ending: str, whole: bool, names_only: bool = False) -> DataFrame:
    """The text files below ``folder`` whose name has the ending: ``file_name, path, value``.

    ``file_name`` is the path below the folder. A row is a line, or a ``whole``
    file: a JSON array cannot be split, so that suits many small responses, and
    bulk exports belong in JSON Lines. With ``names_only`` no file is opened.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", f"*{ending}")
    files = reader.format("binaryFile").load(folder) if names_only else reader.text(folder, wholetext=whole)
    top = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getRawPath().rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    below = F.substring(path, F.instr(path, top) + len(top), F.length(path))
    name = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))
    return files.select(name.alias("file_name"), path.alias("path"), *([] if names_only else ["value"]))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before heavy per-row work.

    A few large files of JSON text (one response body can hold a hundred
    postings) may arrive as very few input splits, leaving the parsing to a
    few tasks. Only such inputs are redistributed (round robin); inputs that
    already have enough splits are returned as they are.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
