"""Text helpers shared by the corpus operators, all built-in column functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.session import prepare_session
from hirescope.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: White space in the ASCII range; words are what stands between.
BLANKS = r"[\x20\x09-\x0D]+"
#: What separates words made of ASCII letters, ASCII digits and all characters beyond ASCII.
MARKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "documents")


def small_batches(docs: DataFrame) -> None:
    """Send texts to Python workers a few hundred at a time.

    The default of 10,000 rows suits numbers; that many texts, with what is
    made of them, take hundreds of megabytes in each worker.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so results do not depend on a locale or a Unicode version."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column, separators: str = BLANKS) -> Column:
    """The words of a text in order; NULL counts as empty, and an empty text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")
