"""SimHash near-duplicates with pivot distance tables.

Two fingerprints within d bits of each other lie, for any reference
fingerprint, at distances that differ by d at most. Distances to a set of
references (pivots) are computed once per fingerprint; pairs whose distances
differ more anywhere are dropped, and only the rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirescope.llm.text import lower_ascii, read_documents, small_batches
from hirescope.operators.graph import components_of_links
from hirescope.session import checkpointed

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE, MAX_BITS = 3, 3
#: References per table row; their distances (0 to 64) are packed into one long, 7 bits each.
PIVOTS = 9

_BLANKS = bytes([0x20, *range(0x09, 0x0E)])
_SPACES = bytes.maketrans(_BLANKS, b" " * len(_BLANKS))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a lower-cased text, as a signed integer; 0 if it has no word.

    A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_SPACES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())]
    )
    counts = np.zeros(64, np.int64)
    bytes_of = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for at in range(0, n, 65536):  # bounds the memory that a very long text takes
        counts += np.unpackbits(bytes_of[at : at + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every document."""

    @pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprints(lower_ascii(F.col("text"))).alias("fingerprint"))


def _distances(print_: Column) -> Column:
    """Bits between a fingerprint and each pivot, packed."""
    table = (
        F.shiftleft(F.bit_count(print_.bitwiseXOR(F.xxhash64(F.lit(k)))).cast("long"), 7 * k)
        for k in range(PIVOTS)
    )
    return reduce(lambda a, b: a.bitwiseOR(b), table)


def _farthest(a: Column, b: Column) -> Column:
    """Largest difference between two packed rows of distances."""
    at = lambda row, k: F.shiftright(row, 7 * k).bitwiseAND(F.lit(127))
    return F.greatest(*(F.abs(at(a, k) - at(b, k)) for k in range(PIVOTS)))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints that differ in ``max_bits`` bits or fewer.

    The 64 bits are cut into ``max_bits + 2`` blocks. Linked fingerprints agree
    in at least two of them, so pairs meet under a key of two blocks; the pivot
    table drops most of them before their bits are compared.
    """
    distinct = prints.select("fingerprint").distinct()
    distinct = distinct.withColumn("distances", _distances(F.col("fingerprint")))
    bounds = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(bounds, bounds[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(
        *(F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m))) for n, m in enumerate(signed))
    )
    keyed = distinct.withColumn("key", F.explode(keys))
    a, b = keyed.alias("a"), keyed.alias("b")
    close = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (_farthest(F.col("a.distances"), F.col("b.distances")) <= max_bits)
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
    )
    return a.join(b, close).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the least ``doc_id`` each document is linked to.

    Documents of one fingerprint are one node of the graph, so copies are never
    paired with each other. A text without words has fingerprint 0 and is
    linked like any other. Rows that repeat a document come back repeated; a
    NULL ``doc_id`` is never the least of a group unless it is alone. Fingerprints
    are stored once, as several steps read them.
    """
    small_batches(docs)
    prints = checkpointed(with_fingerprint(docs, shingle))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    nodes = components_of_links(link_fingerprints(prints, max_bits), "a", "b")
    grouped = least.join(nodes, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that are near copies of one with a smaller ``doc_id``.

    Rows without a ``doc_id`` can't be told apart and are kept.
    """
    copies = near_duplicates(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical documents, each named by its least ``doc_id``."""
    found = near_duplicates(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
