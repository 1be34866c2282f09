"""Fingerprints against a plain version, word by word. All texts are made up."""

import hashlib
import random
import re
import struct

import pytest
import xxhash

from hirescope.llm import fingerprints

PLACE = (1 << 24) - 1


def hash_of(*values, seed=42):
    for value in values:
        data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (1 << 64) if seed >> 63 else seed


def anchors(text):
    words = [hash_of(w) for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    pairs = [hash_of(a, b) for a, b in zip(words, words[1:])]
    found = {}
    for i in range(len(pairs) - 2):
        if min(pairs[i], pairs[i + 2]) <= pairs[i + 1]:
            found.setdefault(hash_of(pairs[i], pairs[i + 2]) & ~PLACE, i)
    return sorted(h | i for h, i in found.items())[:64] or [hash_of(*words) & ~PLACE]


def likeness(a, b):
    reach = min([x[-1] & ~PLACE for x in (a, b) if len(x) == 64], default=1 << 63)
    own, other = ({x & ~PLACE: x & PLACE for x in side} for side in (a, b))
    shifts = sorted(other[h] - own[h] for h in own if h in other)
    both = sum(abs(s - shifts[len(shifts) // 2]) <= 50 for s in shifts)
    return both / (sum(h <= reach for h in own) + sum(h <= reach for h in other) - both)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(300)}" for _ in range(n))
    rows = {i * 7: words(rng.randrange(1, 200)) for i in range(40)}
    rows |= {1 << 60: None, -5: "", 3: " \n ", 5: words(20000), 11: rows[7], 12: rows[7], 13: "\U0001f600é 漢 字" * 9}
    return rows


def test_fingerprints_and_likeness_equal_a_plain_version(spark, texts):
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _words string, anchors int").repartition(5)
    found = {r.doc_id: r for r in fingerprints.edited_likeness(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(texts)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[after] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        row = found[i]
        assert (row.n_chars, row.edited) == (len(text), edited)
        assert row.anchors == anchors(text) and row.edited_anchors == anchors(edited)
        assert row.near_edited == pytest.approx(likeness(anchors(text), anchors(edited)))
        assert row.near_next == pytest.approx(likeness(anchors(text), anchors(other)))


def test_moved_passages_keep_their_anchors(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    text = words(400)
    rows = [(text, text), (text, f"{words(30)} {text}"), (text, words(400)), (None, "  ")]
    df = spark.createDataFrame(rows, "a string, b string")
    df = fingerprints.with_anchors(fingerprints.with_anchors(df, "a", "x"), "b", "y")
    same, moved, other, blank = [r.near for r in fingerprints.with_likeness(df, "x", "y", "near").collect()]
    assert same == blank == 1 and moved > 0.8 and other < 0.05


def test_few_and_odd_rows(spark):
    schema = "doc_id long, text string"
    run = lambda rows: fingerprints.edited_likeness(spark.createDataFrame(rows, schema)).collect()
    assert run([]) == []
    (only,) = run([(1, "abcdef")])
    assert only.edited == "abcdab" and only.near_next == 1
    # Rows that share an id, or have none, all come back.
    repeated = run([(2, "b c"), (2, "b c"), (2, "a"), (None, "zzz"), (None, None)])
    assert sorted((r.doc_id or 0, r.edited) for r in repeated) == [
        (0, ""), (0, "zza"), (2, "a"), (2, "b "), (2, "b b")
    ]


def test_job_returns_digests(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = fingerprints.document_fingerprints(spark, folder).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == len(docs)
    order = sorted(docs, reverse=True)
    after = dict(zip(order, [*order[1:], order[0]]))
    for row in rows:
        text = docs[row.doc_id] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + (docs[after[row.doc_id]] or "")[:cut]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == "".join(f"{x & (1 << 64) - 1:016x}" for x in anchors(text))
