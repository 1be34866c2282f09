"""Corpus operators against brute force, round trips and held-out accuracy. All texts are made up."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from hirescope.llm import (
    decontamination,
    language_id,
    license_scan,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    url_filter,
)

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Documents with copies, shared passages, repetition, and odd rows (NULL, empty, very long)."""
    rng = random.Random(3)
    passage = words(rng, 40)
    rows = {i: words(rng, rng.randrange(5, 120)) for i in range(60)}
    rows |= {60 + i: f"{words(rng, 15)}\n{passage}\n{words(rng, 15)}" for i in range(6)}
    rows |= {70: rows[3], 71: rows[3], 72: "a " * 70 + "b " * 30, 73: None, 74: "", 75: " \n\t ", 76: words(rng, 30000)}
    rows |= {77: rows[5] + " more", 78: "\U0001f600 é\u00a0x\n\n漢 字<|endoftext|> a", 79: "Ä" * 5000}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The same with columns whose names the operators also use inside."""
    rows = [(i, t, "en", 1.5, "x") for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, line string")
    return df.repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_leaks_in_a_very_long_document(spark):
    """Each of its words is a hit; with the whole text beside each, these took gigabytes."""
    item = words(random.Random(2), 300, 5000)
    docs = spark.createDataFrame([(1, " ".join([item] * 50)), (2, "too short")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 0, 300 * 50 - 1)]


def test_leaks_found_despite_replaced_words(spark):
    rng = random.Random(1)
    items = [(i, words(rng, n, 5000)) for i, n in enumerate([30, 14, 600, 5])] + [(9, None), (0, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[0][1].split()
    changed[10] = changed[20] = "other"
    rows = [
        (1, f"{words(rng, 50, 5000)} {' '.join(changed).upper()}. {words(rng, 9, 5000)}"),
        (2, items[1][1]),
        (3, " ".join(items[2][1].split()[400:420])),
        (4, words(rng, 3000, 5000)),
        (5, " ".join(items[0][1].split()[:9])),
        (6, items[3][1]),
        (7, None),
        (8, ""),
        (2, items[1][1]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for pass_words in (200_000, 100):  # one pass over the documents, and several
        found = decontamination.find_leaks(docs, benchmark, pass_words=pass_words)
        assert {tuple(r) for r in found.collect()} == {(1, 0, 50, 79), (2, 1, 0, 13), (3, 2, 0, 19)}
    assert {r.doc_id for r in decontamination.remove_leaks(docs, benchmark).collect()} == {4, 5, 6, 7, 8}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_language_on_held_out_documents(spark, data_dir):
    found = language_id.document_languages(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)


def test_unseen_words_back_off_and_odd_texts_are_undetermined(spark, docs, empty):
    model = language_id.LanguageModel([("de", "schiffe schule schnee"), ("fr", "eau beau bateau")])
    assert model.predict("schaufel")[0] == "de" and model.predict("gateau")[0] == "fr"
    assert [model.predict(t) for t in (None, "", "12 !?", "½ ²")] == [("und", 0.0)] * 4
    assert language_id.LanguageModel([]).predict("word") == ("und", 0.0)
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {73, 74, 75}.isdisjoint(r.doc_id for r in kept.collect())
    assert language_id.keep_identified(empty).count() == 0


def test_quality_on_held_out_documents(spark, data_dir):
    found = quality_classifier.document_quality(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "quality")
    rows = found.join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_of_odd_texts(spark, docs, empty):
    labels = spark.createDataFrame([(1, 1), (72, 0), (None, 1), (3, None), (1, 1)], "doc_id long, quality int")
    for table in (labels, labels.limit(0)):
        model = quality_classifier.learn_quality(docs, table)
        scores = quality_classifier.score_quality(docs.select("doc_id", "text"), model).collect()
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)


@pytest.fixture(scope="module")
def reference_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packed_pieces_rebuild_every_document(docs, texts, empty, reference_tokenizer):
    pieces = [r.asDict() for r in packing.packed_corpus(docs).collect()]
    ids, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert p["start"] == len(ids.setdefault(p["doc_id"], []))
        ids[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    for i, text in texts.items():
        assert ids[i] == reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.packed_corpus(empty).count() == 0


def test_ids_equal_those_of_the_same_vocabulary_in_another_library(reference_tokenizer):
    ranks = packing.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(1)
    texts = ["".join(rng.choice(" \n\t\u00a0 a'sllB1.,_é½²漢%-") for _ in range(rng.randrange(30))) for _ in range(5000)]
    for text in [*texts, "x<|endoftext|> y", "a" * 3000, "\u3000 \U0001f600\u200d"]:
        assert ranks.encode_to_numpy(text, allowed_special="all").tolist() == reference_tokenizer.encode(text, add_special_tokens=False).ids


def test_hilbert_curve_visits_neighbours():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    index = packing.hilbert_index(points, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(points[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_url_rules_and_spread_of_trust(spark, docs):
    link = '<a href="https://{}/p">'.format
    rows = [
        (1, "https://A.org/x?q", link("friend.net")),
        (2, "http://example.org/es/1", link("x.org") + link("foe.net")),
        (3, "http://www.example.org/en/12#a", None),
        (4, "https://friend.net/", ""),
        (5, "https://foe.net/", link("example.org")),
        (6, "http://a.com/de/", ""),
        (7, "http://com/fr/?x://y/de/", ""),
        (8, None, None),
        (9, "no scheme", "x"),
        (10, "http://org", ""),
        (11, "http://notorg/", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r[1:5] for r in url_filter.judge_urls(pages).collect()}
    assert found[1] == ("a.org", "/x", "org/", "allow")
    assert found[2][2:] == ("example.org/es/", "block") and found[3][2:] == ("example.org/en/1", "block")
    assert found[4][2:] == (None, "allow") and found[5][2:] == (None, "block")
    assert found[6][2:] == ("com/de/", "block") and found[7] == ("com", "/fr/", "com/fr/", "allow")
    assert found[8] == found[9] == ("", "", None, "allow")
    assert found[10] == ("org", "", None, "allow") and found[11][2] is None
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_lines_that_meet_no_other_are_left_out(spark):
    rng = random.Random(9)
    same, alone = words(rng, 30), [words(rng, 30) for _ in range(50)]
    rows = [(1, same), (2, same + "s"), (3, "Menu"), (4, "Menu")] + [(10 + i, line) for i, line in enumerate(alone)]
    met = line_dedup.meeting_lines(spark.createDataFrame(rows, "doc_id long, text string"), 1, 20)
    assert {(r.line, r.copies) for r in met.collect()} == {(same, 1), (same + "s", 1), (None, 2)}


def test_long_lines_of_other_lengths_or_words_are_not_compared(spark, monkeypatch):
    base, rows = words(random.Random(9), 90).split(), []
    for i in range(6):  # one passage in lines of very different lengths, and lines that repeat two words
        rows.append((i, " ".join(base + [f"own{i}x{j}" for j in range(90 * 2**i - 90)])))
        rows.append((20 + i, " ".join(["same"] * 100 + [f"other{i}"] * 300)))
    rows.append((40, rows[-1][1] + " more"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    met = line_dedup.meeting_lines(docs, 1, 20).filter("line IS NOT NULL")
    assert {r.place.doc_id for r in met.collect()} == {*range(20, 26), 40}
    # Every pair that is compared counts as close here, so the result shows which were.
    monkeypatch.setattr(line_dedup, "few_words_differ", lambda a, b: True)
    found = line_dedup.repeated_lines(docs)
    assert {r.doc_id for r in found.collect()} == {40}


def test_lines_against_brute_force(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("ab ") for _ in range(rng.randrange(5, 12))) for _ in range(25)]

    def change(line):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(line) + 1)
            line = line[:at] + rng.choice(["", "a", "b"]) + line[at + rng.randrange(2) :]
        return line

    rows = [(i, "\n".join(change(rng.choice(base)) for _ in range(4))) for i in range(40)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for most in (1, 2, 3):
        seen, expected = [], {}
        for i, text in rows:
            for n, line in enumerate((text or "").split("\n")):
                if line.strip():
                    if any(line == s or min(len(line), len(s)) >= 5 and edits(line, s) <= most for s in seen):
                        expected.setdefault(i, []).append(n)
                    seen.append(line)
        found = line_dedup.repeated_lines(docs, most, 5)
        assert {r.doc_id: r.removed for r in found.collect()} == expected
        kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs, most, 5).collect()}
        for i, text in rows:
            left = text and "\n".join(x for n, x in enumerate(text.split("\n")) if n not in expected.get(i, []))
            assert kept[i] == left


def test_lines_with_replaced_words(spark):
    rng = random.Random(6)
    base = [words(rng, n).split() for n in (8, 10, 12, 19, 20, 29, 31, 50, 70, 99, 101, 160) for _ in range(2)]
    base.append(list("漢字仮名交文章例東京都大阪府京都山川海空森林田村町"))
    rows = []
    for i in range(100):
        line = list(base[i % len(base)])
        for _ in range(rng.randrange(1 + len(line) // 12)):
            at = rng.randrange(len(line))
            line[at : at + rng.randrange(2)] = rng.choice([[], ["new"], ["other"]])
        rows.append((i, ("" if i % len(base) == 24 else " ").join(line)))
    seen, expected = [], set()
    for i, line in rows:
        own = line_dedup.line_words(line)
        for other, text in seen:
            few = (min(len(own), len(other)) + 10) // 20
            if line == text or abs(len(own) - len(other)) <= few and edits(own, other) <= few:
                expected.add(i)
                break
        seen.append((own, line))
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == expected and 30 < len(expected) < 90


def test_a_blank_put_into_a_long_line(spark):
    line = words(random.Random(8), 40)
    rows = [(1, line, "a", 1), (2, line.replace("w", " w", 9).replace("  ", " ").strip(), "b", 2), (3, line[:100] + " " + line[100:], "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, id int")
    kept = line_dedup.remove_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], (2, "", "b", 2), (3, "", "c", 3)]


def test_short_lines_repeat_only_if_equal(spark):
    rows = [(1, "Menu\n\nHome"), (2, "Menu\n\nHomes"), (3, " \nHome\n ")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.removed for r in found.collect()} == {2: [0], 3: [1]}


def test_lines_of_odd_documents(docs, empty):
    assert line_dedup.remove_repeated_lines(docs).columns == docs.columns
    assert line_dedup.remove_repeated_lines(docs).count() == docs.count()
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def slow_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = BLANK_WORDS.findall(lower)
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, texts, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == group
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(group.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_links_are_complete_for_crowded_fingerprints(spark):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    prints = {centre}
    for _ in range(300):
        x = rng.choice(sorted(prints))
        for _ in range(rng.randrange(1, 5)):
            x ^= 1 << rng.randrange(64)
        prints.add(x)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    close = {(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == close


def test_licences(spark):
    notice = license_scan.NOTICES[3][0].split()
    rows = [
        (1, "The MIT License, an MIT-license. GNU General Public License"),
        (2, "x " + " ".join(notice[:12] + ["really"] + notice[12:])),
        (3, "mit licenses; general public; 'mit' 'license'é"),
        (4, None),
        (5, ""),
        (1, "The MIT License, an MIT-license. GNU General Public License"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in license_scan.document_licenses(docs).collect()}
    assert found[1] == (10, 3, 1, 7, "gpl,mit", "gpl,mit", 1.0)
    assert found[2][1:6] == (0, None, None, "", "mit") and 0.6 <= found[2][6] < 1
    assert found[3] == (7, 1, 4, 4, "mit", "mit", 1.0)
    assert found[4] == found[5] == (0, 0, None, None, "", "", 0.0)


def test_quality_counts_against_brute_force(docs, texts, empty):
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs, host="lang").collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        own, text = BLANK_WORDS.findall(text or ""), text or ""
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)] if len(own) < 5000 else []
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if BLANK_WORDS.search(x)]
        failed = len(own) < 20 or 100 * len(again) > 30 * len(own)
        counts = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert tuple(found[i])[1:7] == (*counts, len(again), failed)
    assert quality_rules.judge_documents(empty, host="lang").count() == 0


def test_boilerplate_depletes_documents(spark):
    rng = random.Random(2)
    common = words(rng, 30)
    rows = [(i, f"{common}\n{words(rng, 8 if i == 0 else 60)}", "a") for i in range(30)]
    rows += [(100 + i, words(rng, 60), None) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert found[1].n_boilerplate == 30 and found[100].n_boilerplate == 0
    assert [i for i, r in found.items() if not r.kept] == [0]


def test_boilerplate_of_a_large_host(spark):
    rng = random.Random(4)
    common = words(rng, 30)
    rows = [(i, f"{common}\n{words(rng, 8)}" if i < 25 else words(rng, 30), "a") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality_rules.judge_documents(docs).filter("n_boilerplate > 0").collect()
    assert {(r.doc_id, r.n_boilerplate, r.kept) for r in found} == {(i, 30, False) for i in range(25)}


def test_repeats_against_brute_force(docs, texts, empty):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        own = BLANK_WORDS.findall(text or "")
        keep = [True] * len(own)
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            if window in seen:
                keep[k : k + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(own), keep.count(False), " ".join(w for w, k in zip(own, keep) if k))
    found = {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_distrust_follows_long_chains_but_not_public_suffixes(spark):
    chain = [f"h{i}.net" for i in range(15)]
    rows = [(i, f"http://{a}/", f'<a href="http://{b}/">') for i, (a, b) in enumerate(zip(chain, [*chain[1:], "bad.co.uk"]))]
    rows += [(20, "http://bad.co.uk/", None), (21, "http://good.co.uk/", ""), (22, "http://www.bad.co.uk/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, (("block", "bad.co.uk", "/"),)).collect()}
    assert found == {i: "block" for i in [*range(15), 20, 22]} | {21: "allow"}


def test_trust_and_distrust_against_plain_page_rank(spark):
    rng = random.Random(4)
    edges = sorted({(f"h{rng.randrange(20)}", f"h{rng.randrange(20)}") for _ in range(45)})
    seeds = [("h1", "trust", 3), ("h2", "trust", 1), ("h3", "distrust", 2)]
    found = url_filter.spread_trust(
        spark.createDataFrame(edges, "src string, dst string"),
        spark.createDataFrame(seeds, "host string, kind string, weight long"), 0.5, 1e-6,
    )
    expected = {}
    for kind, ways in (("trust", edges), ("distrust", [(b, a) for a, b in edges])):
        own = {h: w for h, k, w in seeds if k == kind}
        start = {h: 0.5 * w / sum(own.values()) for h, w in own.items()}
        ranks = dict(start)
        for _ in range(60):
            new = dict(start)
            for a, b in ways:
                if a in ranks:
                    new[b] = new.get(b, 0) + 0.5 * ranks[a] / sum(x == a for x, _ in ways)
            ranks = new
        expected |= {(h, kind): pytest.approx(r, rel=1e-4) for h, r in ranks.items()}
    assert {(r.host, r.kind): r["rank"] for r in found.collect()} == expected
