"""Quality classifier: a linear hinge-loss model on naive Bayes features.

A document is the set of its word and word-pair indicators. Each is scaled by
the log ratio of its frequency in good and bad documents; a linear model with
hinge loss is then fitted by dual coordinate descent, and its margin turned
into a probability on documents that the fit did not see.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirescope.llm.language_id import held_out
from hirescope.llm.text import read_documents, small_batches
from hirescope.llm.tokens import WORDS_AND_MARKS, mixed, token_hashes
from hirescope.sources.tables import read_table

#: Labelled documents that the model learns from, and the number of hashed features.
SAMPLE, FEATURES = 4000, 1 << 18
#: Passes over the sample, and the weight of an error.
PASSES, COST = 8, 1.0
#: Documents that score at least this are predicted to be good.
THRESHOLD = 0.3

#: Stand-ins for a pair, and a triple, of equal neighbours, whatever they are.
_TWICE, _THRICE = np.uint64(1), np.uint64(2)


def ngram_features(text: str | None) -> np.ndarray:
    """Distinct hashed features: each token, each pair of neighbours, and repetition itself."""
    tokens = token_hashes(text or "", WORDS_AND_MARKS)
    same = tokens[:-1] == tokens[1:]
    pairs = tokens[:-1] * np.uint64(0x9E3779B1) + tokens[1:]
    hashes = [tokens, pairs, np.repeat(_TWICE, same.any()), np.repeat(_THRICE, (same[:-1] & same[1:]).any())]
    seen = np.zeros(FEATURES, bool)
    seen[mixed(np.concatenate(hashes)) >> np.uint64(64 - FEATURES.bit_length() + 1)] = True
    return np.flatnonzero(seen)


class QualityModel:
    """Weights per feature, an offset, and the slope and shift from margin to probability."""

    def __init__(self, docs: list[np.ndarray], good: np.ndarray):
        """``docs`` holds feature sets, ``good`` a boolean for each."""
        fit = np.arange(len(docs)) % 4 != 3
        self.weights, self.offset = self._fit([d for d, f in zip(docs, fit) if f], good[fit])
        rest = np.array([self.margin(d) for d, f in zip(docs, fit) if not f])
        self.slope, self.shift = self._calibrate(rest, good[~fit])

    @staticmethod
    def _fit(docs: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float]:
        seen = {True: np.ones(FEATURES), False: np.ones(FEATURES)}
        for features, label in zip(docs, good):
            seen[bool(label)][features] += 1
        ratio = np.log(seen[True] / seen[True].sum()) - np.log(seen[False] / seen[False].sum())
        # Dual coordinate descent: one multiplier per document, its weights kept up to date.
        weights, offset, multipliers = np.zeros(FEATURES), 0.0, np.zeros(len(docs))
        values = [ratio[f] / max(1.0, np.sqrt(len(f))) for f in docs]
        squares = [1.0 + v @ v for v in values]
        rng = np.random.default_rng(0)
        for _ in range(PASSES):
            for i in rng.permutation(len(docs)):
                sign = 1.0 if good[i] else -1.0
                slack = 1.0 - sign * (weights[docs[i]] @ values[i] + offset)
                new = min(COST, max(0.0, multipliers[i] + slack / squares[i]))
                step = (new - multipliers[i]) * sign
                multipliers[i] = new
                weights[docs[i]] += step * values[i]
                offset += step
        return (weights * ratio).astype("float32"), offset

    @staticmethod
    def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
        """Logistic fit of the labels on the margins, by Newton's method, lightly held to slope 1."""
        x, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
            pull = 0.1 * (theta - [1.0, 0.0])
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
            theta = theta - np.linalg.solve(curve, x.T @ (p - good) + pull)
        return float(theta[0]), float(theta[1])

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / max(1.0, np.sqrt(len(features))) + self.offset)

    def score(self, text: str | None) -> float:
        z = self.slope * self.margin(ngram_features(text)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a NULL are ignored.
    """
    chosen = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    chosen = chosen.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.quality))
    good = np.array([r.quality == 1 for r in rows], bool)
    return QualityModel([ngram_features(r.text) for r in rows], good)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``: how likely the text is good, 0 to 1. A NULL text scores as empty."""
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(text) for text in texts], dtype="float64")

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, with a fifth held out of the learning."""
    docs = read_documents(spark, tables_dir)
    apart = held_out(5, 0)
    model = learn_quality(docs, read_table(spark, tables_dir, "labels").filter(~apart))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        apart.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
