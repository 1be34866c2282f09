"""Quality rules: repetition inside a document, and lines a host repeats on many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.text import read_documents, words

#: Fewest words of a document, and most of them, in percent, that may lie in repeated windows.
MIN_WORDS, MAX_REPEATED = 20, 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: A line is boilerplate when it is on more documents of its host, however large the host is.
LINE_DOCUMENTS = 20
#: Documents left with a smaller share of their words are rejected.
MIN_LEFT = 0.5


def _pairs(hashes: Column, apart: int) -> Column:
    """Hashes of each element with the one ``apart`` places after it."""
    n = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(
        F.slice(hashes, 1, n), F.slice(hashes, apart + 1, n), lambda a, b: F.xxhash64(a, b)
    )


def repeated_words(df: DataFrame, words_column: str, out: str) -> DataFrame:
    """``df`` with the number of words that lie in an 8-word window found twice or more.

    Equal windows are neighbours once sorted by hash, so the work grows with
    the text (times its logarithm), however repetitive it is.
    """
    df = df.withColumn("_w", F.transform(words_column, lambda w: F.xxhash64(w)))
    for apart in (1, 2, 4):
        df = df.withColumn("_w", _pairs(F.col("_w"), apart))
    places = F.transform("_w", lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    unique = F.size(F.array_distinct("_w")) == F.size("_w")
    df = df.withColumn("_s", F.when(~unique, F.sort_array(places)))

    def again(x: Column, i: Column) -> Column:
        before, after = F.get("_s", i - 1)["h"], F.get("_s", i + 1)["h"]
        return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

    df = df.withColumn("_s", F.sort_array(F.transform(F.filter("_s", again), lambda x: x["at"])))
    steps = F.zip_with("_s", F.slice("_s", 2, F.size("_s")), lambda a, b: F.coalesce(b - a, F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(0), lambda n, step: n + F.least(step, F.lit(WINDOW)))
    return df.withColumn(out, F.coalesce(covered, F.lit(0)).cast("long")).drop("_w", "_s")


def measure(docs: DataFrame) -> DataFrame:
    """Per document: its counts of words, characters, symbols and repetitions."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\n\x0b\x0c\r", "") != "")
    df = docs.select(
        "doc_id",
        words(text).alias("words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    return repeated_words(df, "words", "n_repeat_words").select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )


def boilerplate_words(docs: DataFrame, host: str, line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``doc_id, n_boilerplate``: words in lines that many documents of the host share.

    Lines are compared by hash, in lower case and with single spaces. Each
    document counts once for a line, whatever its repeats. A NULL host is a
    host of its own.
    """
    line = F.trim(F.regexp_replace(F.lower(F.col("line")), r"\s+", " "))
    lines = (
        docs.select("doc_id", F.col(host).alias("host"), F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", F.coalesce("host", F.lit("")).alias("host"), line.alias("line"))
        .filter("line != ''")
        .select("doc_id", F.xxhash64("host", "line").alias("line"), F.size(F.split("line", " ")).alias("n"))
        .groupBy("doc_id", "line")
        .agg(F.sum("n").alias("n"))
    )
    common = lines.groupBy("line").agg(F.count("*").alias("documents")).filter(F.col("documents") > line_documents)
    return lines.join(common, "line", "left_semi").groupBy("doc_id").agg(F.sum("n").alias("n_boilerplate"))


def judge_documents(docs: DataFrame, host: str = "source", min_left: float = MIN_LEFT) -> DataFrame:
    """Counts and verdict per document.

    ``base_failed`` if it is too short or too repetitive; ``kept`` if it is not
    and, without the lines its host repeats everywhere, at least ``min_left``
    of its words remain. A NULL text has no words and fails. Rows repeated
    under one ``doc_id`` are each judged alike.
    """
    boilerplate = boilerplate_words(docs, host)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    )
    left = F.col("n_words") - F.coalesce("n_boilerplate", F.lit(0))
    return (
        measure(docs)
        .join(boilerplate, "doc_id", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_left * F.col("n_words")))
        .withColumn("n_boilerplate", F.coalesce("n_boilerplate", F.lit(0)).cast("long"))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "n_boilerplate",
        )
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like text worth training on, by counts anyone can check."""
    return judge_documents(read_documents(spark, tables_dir))
