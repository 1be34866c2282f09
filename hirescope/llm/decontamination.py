"""Benchmark decontamination by spaced-seed hashing.

A seed is a run of words hashed through a fixed mask that ignores some of its
positions, so a passage with a word replaced still shares seeds with its
source. Seeds of the benchmark are joined with seeds of the documents; around
each hit the two texts are laid side by side and must agree in most words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.text import read_documents, words
from hirescope.sources.tables import read_table

#: 1: the word counts, 0: it may differ. All masks are equally long.
MASKS = ("11011011", "11101101", "10110111")
#: Words in the window that must agree, and the share of them that must.
WINDOW, AGREE = 13, 0.8
#: Benchmark words searched for in one pass over the documents (their seeds are broadcast).
PASS_WORDS = 200_000
#: Items and documents are cut into pieces of so many words; pieces overlap, so no window is lost.
PIECE = 256


def _word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, case ignored."""
    return F.transform(words(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def _seeds(t: Column, at: Column, masks: tuple[str, ...]) -> Column:
    """One hash per mask for the words that start at ``at``."""
    return F.array(
        *(
            F.xxhash64(F.lit(n), *(F.get(t, at + i) for i, bit in enumerate(mask) if bit == "1"))
            for n, mask in enumerate(masks)
        )
    )


def _starts(t: Column, span: int) -> Column:
    return F.when(F.size(t) >= span, F.sequence(F.lit(0), F.size(t) - span)).otherwise(F.array())


def _seeded(df: DataFrame, t: str, masks: tuple[str, ...], at: str) -> DataFrame:
    """``df`` with a row for each word position ``at`` and mask, and its ``seed``."""
    spread = df.withColumn(at, F.explode(_starts(F.col(t), len(masks[0]))))
    return spread.withColumn("seed", F.explode(_seeds(F.col(t), F.col(at), masks)))


def _pieces(words: Column, window: int) -> Column:
    """Structs of a piece and the number ``from`` of its first word; each window lies in one piece."""
    step = PIECE - window + 1
    return F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(words) - 1, F.lit(0)) / step).cast("int")),
        lambda k: F.struct((k * step).alias("from"), F.slice(words, k * step + 1, PIECE).alias("words")),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: tuple[str, ...] = MASKS,
    window: int = WINDOW,
    agree: float = AGREE,
    pass_words: int = PASS_WORDS,
) -> DataFrame:
    """Benchmark passages found in documents, tolerating replaced words.

    A leak is a window of ``window`` words (or a whole item, where shorter) of
    which at least the share ``agree`` stand at the same places in a document.
    Returns one row per document and item: ``doc_id, item_id, first_word,
    last_word`` (the range of document words that such windows cover, from 0).

    Only the benchmark is broadcast, ``pass_words`` words at a time, so memory
    is bounded at any benchmark size and the documents' words are never
    shuffled. NULL texts, and items shorter than a mask, match nothing; rows
    that repeat a document or an item add nothing.
    """
    span = len(masks[0])
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("item"))
    items = items.filter(F.size("item") >= span).withColumn("n", F.least(F.size("item"), F.lit(window)))
    pieces = items.select("item_id", "n", F.explode(_pieces(F.col("item"), window)["words"]).alias("piece"))
    pieces = pieces.filter(F.size("piece") >= F.col("n"))
    pieces = pieces.distinct().withColumn("piece_key", F.xxhash64("item_id", "piece"))
    passes = math.ceil((pieces.agg(F.sum(F.size("piece"))).first()[0] or 0) / pass_words)

    # Every seed's row carries the words around it: those of a piece, however long the document.
    texts = docs.select("doc_id", _word_hashes(F.col("text")).alias("t")).filter(F.size("t") >= span)
    texts = texts.select("doc_id", F.explode(_pieces(F.col("t"), window)).alias("part"))
    texts = _seeded(texts.select("doc_id", "part.from", F.col("part.words").alias("t")), "t", masks, "at")
    found = None
    for k in range(max(1, passes)):
        part = pieces.filter(F.pmod("piece_key", F.lit(max(1, passes))) == k)
        seeds = _seeded(part, "piece", masks, "item_at").select("seed", "piece_key", "item_at").distinct()
        hits = texts.join(F.broadcast(seeds), "seed").join(F.broadcast(part), "piece_key")
        hits = hits.withColumn("agreeing", _agreeing_windows(span, agree)).filter(F.size("agreeing") > 0)
        rows = hits.select(
            "doc_id",
            "item_id",
            (F.array_min("agreeing") + F.col("from") + F.col("at") - F.col("item_at")).alias("first_word"),
            (F.array_max("agreeing") + F.col("from") + F.col("at") - F.col("item_at") + F.col("n") - 1).alias("last_word"),
        )
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    )


def _agreeing_windows(span: int, agree: float) -> Column:
    """Starts, in the piece, of the windows around a hit that agree with the document."""
    shift = F.col("at") - F.col("item_at")

    def agrees(s: Column) -> Column:
        same = F.zip_with(
            F.slice("piece", s + 1, F.col("n")),
            F.slice("t", s + shift + 1, F.col("n")),
            lambda a, b: F.when(a == b, 1).otherwise(0),
        )
        return F.aggregate(same, F.lit(0), lambda total, x: total + x) >= F.ceil(F.col("n") * agree)

    first = F.greatest(F.lit(0), -shift, F.col("item_at") + span - F.col("n"))
    last = F.least(F.col("item_at"), F.size("piece") - F.col("n"), F.size("t") - shift - F.col("n"))
    windows = F.when(first <= last, F.sequence(first, last)).otherwise(F.array())
    return F.filter(windows, agrees)


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, all columns kept.

    Rows without a ``doc_id`` can't be told apart and are kept.
    """
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that carry passages of the benchmark, with the words concerned."""
    docs = read_documents(spark, tables_dir)
    return find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
