"""Language identification with word-first backoff.

A known word votes with its log frequency in each language. An unseen word
falls back to its longest character n-grams that are known, then to shorter
ones. The model is learned from a bounded, even sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirescope.llm.text import read_documents, small_batches

#: Documents per language that the model learns from.
SAMPLE = 400
#: Longest n-gram tried for an unseen word.
LONGEST = 5
UNKNOWN = "und"
#: Documents whose language is less certain than this are rejected by ``keep_identified``.
MIN_SCORE = 0.5

_WORD = re.compile(r"[^\W\d_]+")


def _grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    padded = f"<{word}>"
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Log frequencies of words and character n-grams, one row of ``votes`` for each."""

    def __init__(self, texts: list[tuple[str, str]]):
        """``texts`` holds (language, text)."""
        self.languages = sorted({lang for lang, _ in texts})
        place = {lang: i for i, lang in enumerate(self.languages)}
        words = defaultdict(lambda: [0] * len(place))
        for lang, text in texts:
            for word, n in Counter(_WORD.findall(text.lower())).items():
                words[word][place[lang]] += n
        levels = [words]
        for n in range(1, LONGEST + 1):
            levels.append(defaultdict(lambda: [0] * len(place)))
            for i in range(len(place)):
                own = (word for word, by_lang in words.items() if by_lang[i])
                for gram, count in Counter(g for word in own for g in _grams(word, n)).items():
                    levels[n][gram][i] = count
        self.votes = np.concatenate([self._log_shares(x, len(place)) for x in levels])
        starts = np.cumsum([0, *map(len, levels)]).tolist()
        self.words, *grams = (dict(zip(x, range(at, at + len(x)))) for x, at in zip(levels, starts))
        self.grams = {gram: row for level in grams for gram, row in level.items()}

    @staticmethod
    def _log_shares(counts: dict[str, list[int]], languages: int) -> np.ndarray:
        """Smoothed log frequency within each language, relative to the mean over languages."""
        table = np.array(list(counts.values()), float).reshape(len(counts), languages) + 0.5
        logs = np.log(table / table.sum(axis=0))
        return (logs - logs.mean(axis=1, keepdims=True)).astype("float32")

    def back_off(self, word: str) -> list[int]:
        """Rows of the longest n-grams of an unseen word that are known."""
        padded, grams = f"<{word}>", self.grams
        for n in range(min(LONGEST, len(padded)), 0, -1):
            found = [grams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in grams]
            if found:
                return found
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        words = _WORD.findall((text or "").lower())
        # Signs such as ½ can stand in words, but alone they are no text.
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        known = [row for w in words if (row := self.words.get(w)) is not None]
        total = self.votes[known].sum(axis=0, dtype=float)
        if len(known) < len(words):
            rows, weights = [], []
            for word, count in Counter(w for w in words if w not in self.words).items():
                found = self.back_off(word)
                rows += found
                weights += [count / max(1, len(found))] * len(found)
            total += np.array(weights) @ self.votes[rows]
        # Words of a text are not independent: its evidence grows with the root of its length.
        odds = np.exp((total - total.max()) / np.sqrt(len(words)))
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on at most ``sample`` documents of each ``lang``, those whose ids have the least hashes.

    Hashes are spread evenly, so the least ones of a language lie in a part of
    the range that its size gives. Only ids in that part are ranked, and a
    frequent language has no more of them than a rare one.
    """
    labelled = docs.filter("text IS NOT NULL AND lang IS NOT NULL")
    # One row per language, like the columns of the model itself.
    sizes = F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("documents")))
    hashed = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("place"))
    share = F.col("place") / 2.0**64 + 0.5
    near = hashed.join(sizes, "lang").filter(share * F.col("documents") < 4 * sample)
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= sample).select("doc_id")
    rows = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text").collect()
    return LanguageModel([(r.lang, r.text) for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    A NULL text, or one without a letter, is ``und`` with score 0.
    """
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.predict(text) for text in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return docs.withColumn("_found", predict("text")).select(*docs.columns, "_found.*")


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is recognised, their columns unchanged."""
    bare = docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text")
    found = identify(bare, learn_languages(docs))
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("_row.*")


def held_out(parts: int, part: int) -> Column:
    """True for a fixed share of the documents, which models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with a quarter held out of the learning."""
    docs = read_documents(spark, tables_dir)
    apart = held_out(4, 2)
    found = identify(docs.select("doc_id", "text"), learn_languages(docs.filter(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
