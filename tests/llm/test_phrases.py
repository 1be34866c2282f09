"""Mined phrases against a plain count of all phrases. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from hirescope.llm import phrases

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            inside = any(
                f >= a and any(other[i : i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))
                for other, f in candidates.items()
                if len(other) > len(phrase)
            )
            if not inside:
                cut = min(
                    (1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))
                )
                l, r = found[phrase[: cut[1]]], found[phrase[cut[1] :]]
                scored.append((-cut[0], -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(12)] + ["Äb", "ÄB", "x y", "New", "YORK"]
    sentence = lambda: " ".join(rng.choice(vocabulary[: rng.randrange(2, 17)]) for _ in range(rng.randrange(1, 12)))
    rows = [(rng.choice(["en", "de", None]), rng.choice([". ", "\n", ", "]).join(sentence() for _ in range(5))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " .,"), ("fr", "rare words only"), ("de", "a b c d e f " * 3000)]
    return rows + [("en", "one two\tthree  four five six")] * 12


@pytest.mark.parametrize("least, top, counters, pairs", [(5, 40, 1 << 40, 100), (5, 2000, 8, 100), (1, 10000, 1 << 40, 0)])
def test_equals_a_plain_count(spark, rows, monkeypatch, least, top, counters, pairs):
    # With few counters, rare pairs pass for frequent ones; with too many frequent pairs, windows stay whole.
    monkeypatch.setattr(phrases, "COUNTERS", counters)
    monkeypatch.setattr(phrases, "MOST_PAIRS", pairs)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, w1 int, phrase string")
    found = phrases.collocations(docs.repartition(3), "text", "lang", least, top)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, least, top)


def test_scores_are_exact_past_64_bits(spark):
    wide = spark.createDataFrame([(3 * 10**12, 9 * 10**13, 4 * 10**12, 7 * 10**12)], "a long, n long, l long, r long")
    assert wide.select(phrases.score()).first()[0] == 1000 * 3 * 10**12 * 9 * 10**13 // (4 * 7 * 10**24)


def test_empty_table(spark, rows):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs, "text", "lang").count() == 0
