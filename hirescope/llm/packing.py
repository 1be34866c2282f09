"""Packing of tokenised documents along a space-filling curve.

Documents become fixed-length training sequences without padding to speak of.
Each document's hashed token vector is projected to a few dimensions; sorted
by their place on a Hilbert curve through that space, similar documents stand
next to each other and end up in the same sequences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirescope.llm.text import read_documents, small_batches
from hirescope.session import run_folder

SEQUENCE = 2048
#: Id that ends each document.
END = 1
#: Dimensions of the projection, and bits of each coordinate on the curve.
DIMENSIONS, BITS = 3, 10
#: Buckets of the hashed token vectors.
BUCKETS = 4096


END_OF_TEXT = "<|endoftext|>"
#: How the byte-level vocabulary splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str):
    """The byte-level BPE of a file with a base64 token and its rank on each line.

    The marker of a text's end has the id after the last rank.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points, one row each, below ``2 ** bits``."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of each level, from the coarsest
        low = q - 1
        for i in range(len(x)):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> bit) & 1)
    return index


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given as token ids."""
    directions = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))
    vectors = np.zeros((len(documents), DIMENSIONS))
    for row, ids in enumerate(documents):
        counts = np.bincount((ids * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)
        weights = np.sqrt(counts)
        vectors[row] = weights @ directions / np.linalg.norm(weights)
    cells = (np.tanh(vectors) + 1) / 2 * ((1 << BITS) - 1)
    return hilbert_index(cells, BITS)


def tokenize(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, ids, curve``: each text's ids with the end id, as 32-bit integers, and its key."""

    @pandas_udf("ids binary, curve long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # A marker in a text is one token, as other users of the vocabulary read it.
        encode_text = partial(tokenizer(ranks_file).encode_to_numpy, allowed_special="all")
        for texts in batches:
            ids = [np.append(encode_text(text or ""), END).astype("<u4") for text in texts]
            yield pd.DataFrame({"ids": [x.tobytes() for x in ids], "curve": curve_keys(ids)})

    return docs.withColumn("_found", encode("text")).select("doc_id", "_found.*")


def _fill(batches: Iterator[pd.DataFrame], length: int, first_id: int) -> Iterator[list[tuple]]:
    """Cut documents, in the order they come, into pieces that fill sequences.

    Full sequences are given out as they fill up. What is left at the end is
    cut into sequences whose lengths are powers of two.
    """
    open_pieces: list[tuple] = []
    filled, sequence = 0, first_id
    for batch in batches:
        done = []
        for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
            total, at = len(ids) // 4, 0
            while at < total:
                n = min(total - at, length - filled)
                open_pieces.append((doc_id, at, n, ids[4 * at : 4 * (at + n)], total, sequence, filled))
                at, filled = at + n, filled + n
                if filled == length:
                    done += open_pieces
                    open_pieces, filled, sequence = [], 0, sequence + 1
        yield done
    rest, start = [], 0
    for size in (1 << b for b in range(length.bit_length(), -1, -1) if filled >> b & 1):
        for doc_id, at, _, ids, total, _, offset in open_pieces:
            a, b = max(offset, start), min(offset + len(ids) // 4, start + size)
            if a < b:
                part = ids[4 * (a - offset) : 4 * (b - offset)]
                rest.append((doc_id, at + a - offset, b - a, part, total, sequence, a - start))
        start, sequence = start + size, sequence + 1
    yield rest


def pack(docs: DataFrame, ranks_file: str, length: int = SEQUENCE) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``length`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``:
    where the piece begins in its document and in its sequence, and its ids as
    little-endian 32-bit integers. Sequences are full, but for a few per task
    that are powers of two. A NULL text is empty and yields its end id alone.
    Rows that repeat a document are packed again.

    The tokens are stored once in the shared folder, since a range sort reads
    its input twice. The sort breaks ties by ``doc_id``, so many equal
    documents spread over tasks.
    """
    small_batches(docs)
    spark = docs.sparkSession
    table = f"{run_folder(spark, 'tokens')}/tokens"
    tokenize(docs, ranks_file).write.option("compression", "zstd").parquet(table)
    tokens = spark.read.parquet(table)
    ordered = tokens.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_id = TaskContext.get().partitionId() << 40
        for pieces in _fill(batches, length, first_id):
            yield pd.DataFrame(pieces, columns=columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return ordered.select("doc_id", "ids").mapInPandas(
        place,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_corpus(docs: DataFrame) -> DataFrame:
    """``pack`` with the byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the packed training sequences, with a checksum of its ids."""
    pieces = packed_corpus(read_documents(spark, tables_dir))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
