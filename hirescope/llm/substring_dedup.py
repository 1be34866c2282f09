"""Substring deduplication with suffix automata.

Every run of 20 words that also starts earlier in the corpus is removed. The
corpus is cut into shards that share an anchor (the least hash of the 8-word
runs inside a 20-word window): equal windows have equal anchors, so a shard
holds all text that its windows can match. In a shard, passages are streamed in
corpus order through a suffix automaton of the text before them, which gives
the longest earlier match at each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirescope.llm.text import read_documents, small_batches
from hirescope.llm.tokens import BETWEEN_BLANKS, run_hashes, token_hashes

#: Words in a window, and in the runs that anchors are taken from.
WINDOW, RUN = 20, 8

_BLANKS = bytes([0x20, *range(0x09, 0x0E)])
_SPACES = bytes.maketrans(_BLANKS, b" " * len(_BLANKS))


class SuffixAutomaton:
    """All substrings of the words added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        self.last = 0

    def add(self, word) -> None:
        nxt, link, length = self.next, self.link, self.length
        new, p = len(nxt), self.last
        nxt.append({})
        length.append(length[p] + 1)
        link.append(0)
        while p >= 0 and word not in nxt[p]:
            nxt[p][word] = new
            p = link[p]
        if p >= 0:
            q = nxt[p][word]
            if length[q] > length[p] + 1:  # only some of q's substrings end here: split it
                half = len(nxt)
                nxt.append(dict(nxt[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = half
                while p >= 0 and nxt[p].get(word) == q:
                    nxt[p][word] = half
                    p = link[p]
                q = half
            link[new] = q
        self.last = new

    def step(self, state: int, matched: int, word) -> tuple[int, int]:
        """State and length of the longest match that ends with ``word``."""
        nxt, link, length = self.next, self.link, self.length
        while state and length[link[state]] >= matched:  # the state was split since
            state = link[state]
        while state and word not in nxt[state]:
            state = link[state]
            matched = length[state]
        if word in nxt[state]:
            return nxt[state][word], matched + 1
        return 0, 0


def repeated_spans(passages: Iterator[np.ndarray], window: int = WINDOW) -> Iterator[list[tuple[int, int]]]:
    """For each passage, the spans of words covered by windows that start earlier.

    Earlier means in a passage before it, or further left in the same one.
    """
    automaton, seen = SuffixAutomaton(), set()
    separator = 0
    for words in passages:
        key = words.tobytes()
        if key in seen:
            yield [(0, len(words))]
            continue
        seen.add(key)
        separator -= 1  # no match runs from one passage into the next
        automaton.add(separator)
        spans: list[tuple[int, int]] = []
        state = matched = 0
        for end, word in enumerate(words.tolist(), 1):
            state, matched = automaton.step(state, matched, word)
            automaton.add(word)
            if matched >= window:
                start = end - matched
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        yield spans


def anchors(runs: np.ndarray, window: int = WINDOW, run: int = RUN) -> np.ndarray:
    """The anchor of each window: the least hash of the runs inside it."""
    inside = window - run + 1
    if len(runs) < inside:
        return runs[:0]
    return np.lib.stride_tricks.sliding_window_view(runs, inside).min(axis=1)


def _anchored(docs: DataFrame) -> DataFrame:
    """``doc_id, anchor, uses``: the anchors of each document and how often their runs occur."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                runs = run_hashes(token_hashes(text or "", BETWEEN_BLANKS), RUN)
                found.append(np.unique(runs[np.isin(runs, anchors(runs))], return_counts=True))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].repeat([len(values) for values, _ in found]),
                    "anchor": np.concatenate([values for values, _ in found]),
                    "uses": np.concatenate([uses for _, uses in found]),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(find, f"doc_id {id_type}, anchor long, uses long")


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: spans of words that 20-word windows seen earlier cover.

    Documents are ordered by ``doc_id``. Anchors used only once are dropped
    first, so only text that may repeat is sent to the shards. Rows without an
    id are not compared. All documents go into the join, as they do when spans
    are cut out of them, so that both joins read one shuffle of the texts.
    """
    small_batches(docs)
    texts = docs.select("doc_id", "text")
    used = _anchored(texts).filter("doc_id IS NOT NULL")
    shared = used.groupBy("anchor").agg(F.sum("uses").alias("n")).filter("n > 1")
    own = used.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["anchors"]):
                if wanted is None or text is None:
                    continue
                words = token_hashes(text, BETWEEN_BLANKS)
                short = (words >> np.uint64(32)).astype("<u4")
                at = anchors(run_hashes(words, RUN))
                if not len(at):
                    continue
                cuts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1, [len(at)]])
                for k in np.flatnonzero(np.isin(at[cuts[:-1]], wanted)).tolist():
                    a, b = int(cuts[k]), int(cuts[k + 1]) + WINDOW - 1
                    rows.append((int(at[a]), doc_id, a, short[a:b].tobytes()))
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "words"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    cut = texts.join(own, "doc_id", "left").mapInPandas(
        passages, f"anchor long, doc_id {id_type}, start int, words binary"
    )
    shards = cut.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, matcher, waiting = None, None, []

        def feed() -> Iterator[np.ndarray]:
            while True:
                yield waiting.pop()

        for batch in batches:
            rows = []
            for own, doc_id, start, words in zip(*(batch[c] for c in batch.columns)):
                if own != anchor:
                    anchor, matcher = own, repeated_spans(feed())
                waiting.append(np.frombuffer(words, "<u4"))
                rows += [(doc_id, start + a, start + b) for a, b in next(matcher)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end"])

    return shards.mapInPandas(spans, f"doc_id {id_type}, start int, end int")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of each document, its kept words joined by one space.

    A word goes if a window of 20 words that covers it also starts earlier: in
    a document with a smaller ``doc_id``, or further left in the same one. A
    NULL text has no words. Rows should have ids of their own: one without an
    id is left as it is, and rows that share one each lose the same places.
    """
    gone = find_repeats(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    @pandas_udf("n_words long, n_removed long, text string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            rows = []
            for text, own in zip(texts, spans):
                words = (text or "").encode("utf-8", "surrogatepass").translate(_SPACES).split()
                n = len(words)
                if own is not None:
                    keep = np.ones(n, bool)
                    for span in own:
                        keep[span["start"] : span["end"]] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                rows.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    joined = docs.select("doc_id", "text").join(gone, "doc_id", "left")
    return joined.select("doc_id", cut("text", "spans").alias("_cut")).select("doc_id", "_cut.*")


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is new, with a checksum of what stays."""
    kept = remove_repeats(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
