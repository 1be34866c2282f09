"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, is written as
Parquet in the shared work folder, and is read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.llm.decontamination import remove_leaks
from hirescope.llm.language_id import keep_identified
from hirescope.llm.line_dedup import remove_repeated_lines
from hirescope.llm.packing import packed_corpus
from hirescope.llm.simhash import keep_one_of_each
from hirescope.llm.text import read_documents
from hirescope.session import run_folder
from hirescope.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat a line of an earlier document."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that carry passages of the benchmark."""
    return remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return packed_corpus(docs)


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
