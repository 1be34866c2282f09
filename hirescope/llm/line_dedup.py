"""Line deduplication with a segment-partition edit join.

A line within t edits of another keeps one of the t + 1 segments that the
shorter of the two is cut into, at nearly the same place. So lines meet under
their segments, cut alike for lines of similar length, and only lines that
meet have their edit distance computed. Lines of few words are cut by
characters; in longer ones whole words may differ, so they are cut by words.

The keys of a line grow with the square of t. Very long lines meet under the
least hashes of their runs of words instead: few changes leave a long stretch
as it was, and lines that share it also share the least hash inside it. These
too meet only lines of similar length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirescope.llm.text import read_documents, small_batches
from hirescope.llm.tokens import BETWEEN_BLANKS, mixed, run_hashes, running_sums, span_hashes, token_hashes
from hirescope.session import run_folder

#: Edits (characters put in, left out or changed) between lines that count as the same.
MAX_EDITS = 1
#: Shorter lines say too little to be changed copies of each other; only equal ones repeat.
MIN_CHARACTERS = 20
#: One word in so many may differ as well (rounded, so from half as many words on).
WORDS_AN_EDIT = 20
#: Lines of similar length are cut into segments of one size; bands start at these numbers of words.
BANDS = (10, 14, 20, 30, 40, 50, 70, 90)

#: Characters of scripts that put no blanks between words; each counts as a word.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff])")


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether ``a`` becomes ``b`` by ``most`` edits or fewer.

    One bit row per number of edits marks the prefixes of ``a`` that reach the
    prefix of ``b`` read so far. Only a band of ``2 * most + 1`` prefixes can
    matter, so each row fits in a small integer that moves along with ``b``.
    """
    if abs(len(a) - len(b)) > most:
        return False
    # Bit k of a row stands for the prefix of a with i - most + k characters, i those read of b.
    full = (1 << (2 * most + 1)) - 1
    rows = [(((1 << (d + 1)) - 1) << most) & full for d in range(most + 1)]
    for i, char in enumerate(b, 1):
        equal = valid = 0
        for k in range(2 * most + 1):
            j = i - most + k
            if 0 <= j <= len(a):
                valid |= 1 << k
                if j and a[j - 1] == char:
                    equal |= 1 << k
        new: list[int] = []
        for d, row in enumerate(rows):
            reached = row & equal
            if d:
                reached |= rows[d - 1] | (rows[d - 1] >> 1) | (new[d - 1] << 1)
            new.append(reached & valid)
        rows = new
        if not rows[-1]:
            return False
    return bool(rows[-1] >> (len(a) - len(b) + most) & 1)


def word_edits_allowed(n: int | np.ndarray) -> int | np.ndarray:
    """Words that may be put in, left out or changed if the shorter line has ``n``."""
    return (n + WORDS_AN_EDIT // 2) // WORDS_AN_EDIT


def line_words(line: str) -> list[bytes]:
    return _UNSPACED.sub(r" \1 ", line).encode("utf-8", "surrogatepass").split()


def few_words_differ(a: list, b: list) -> bool:
    """Whether the lines differ in no more words than the shorter one allows."""
    most = word_edits_allowed(min(len(a), len(b)))
    if not most:
        return False
    # Words that one line has and the other lacks are edits wherever they stand; most pairs end here.
    if abs(len(a) - len(b)) > most or (Counter(a) - Counter(b)).total() > most:
        return False
    return word_edits(a, b) <= most


def word_edits(a: list, b: list) -> int:
    """Edit distance of two lists; the bits of a number hold one column of the table."""
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    if not a or not b:
        return len(a) + len(b)
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, last, distance = (1 << len(a)) - 1, len(a) - 1, len(a)
    more, less = full, 0  # where the column grows and shrinks by one
    for word in b:
        equal = places.get(word, 0)
        across = (((equal & more) + more) ^ more) | equal
        up, down = less | ~(across | more) & full, more & across
        distance += (up >> last & 1) - (down >> last & 1)
        up, down = up << 1 | 1, down << 1
        equal |= less
        more, less = (down | ~(equal | up)) & full, up & equal & full
    return distance


def odd_classes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of 64 classes of hashes, whether a line has an odd number of them, as bits.

    A changed word or character changes two of these bits at most.
    """
    sums = np.bitwise_xor.accumulate(np.insert(np.uint64(1) << (hashes >> np.uint64(58)), 0, 0))
    return (sums[ends] ^ sums[starts]).view(np.int64)


def class_sizes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many hashes a line has, and how many of them have each of eight bits set.

    A word or character put in, left out or changed moves none of these numbers
    by more than one. They tell apart what :func:`odd_classes` can't: long
    lines, and lines that repeat a few words many times.
    """
    sums = np.zeros((len(hashes) + 1, 8), np.int32)
    np.cumsum(np.unpackbits(hashes.astype(np.uint8)[:, None], axis=1), axis=0, out=sums[1:])
    return np.column_stack([ends - starts, sums[ends] - sums[starts]]).astype(np.int32)


def segment_keys(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, bands: Iterable[tuple[int, int, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Line numbers and keys, of which two lines share one if few of their elements differ.

    ``hashes`` holds the elements of all lines; ``bands`` the shortest length,
    the length that is too long, and the edits allowed. With t edits, one of t + 1
    segments is unchanged and has as many edits before it as segments, so it has
    moved by no more. Counted from the end of the line the same holds for the
    segments after it; the nearer end is used.
    """
    sums = running_sums(hashes)
    for low, high, most in bands:
        lines = np.flatnonzero((ends - starts >= low) & (ends - starts < high + most))
        size = low // (most + 1)
        for k in range(most + 1 if len(lines) else 0):
            after = most - k
            first = starts[lines] + k * size if k <= after else ends[lines] - (after + 1) * size
            for shift in range(-min(k, after), min(k, after) + 1):
                yield lines, span_hashes(sums, first + shift, size, low << 8 | k)


def stretch_keys(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, low: int, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """The same for lines of ``low`` words or more: least hashes of the runs in each stretch.

    With t of n words changed, one of the t + 1 stretches between them has at
    least (n - t) / (t + 1) words; it is shortest where one more edit has just
    been allowed. Lines only meet within a band of lengths; those that are just
    too long for a band, but close to lines in it, have its keys as well.
    """
    stretch = min(-((t := word_edits_allowed(n)) - n) // (t + 1) for n in range(low, low + 2 * WORDS_AN_EDIT))
    lines = np.flatnonzero(ends - starts >= low)
    if not len(lines):
        return lines, np.zeros(0, np.int64)
    run = stretch // 2
    least, size = run_hashes(hashes, run), 1
    while size < stretch - run + 1:
        step = min(size, stretch - run + 1 - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    sizes = (ends - starts)[lines] - stretch + 1
    own = np.repeat(lines, sizes)
    least = least[np.arange(len(own)) + np.repeat(starts[lines] - np.cumsum(sizes) + sizes, sizes)]
    new = np.insert((own[1:] != own[:-1]) | (least[1:] != least[:-1]), 0, True)
    own, least = own[new], least[new]

    lows = [low]
    while lows[-1] <= (ends - starts).max():
        lows.append(lows[-1] * 5 // 4)
    words, lows = (ends - starts)[own], np.array(lows)
    band = np.searchsorted(lows, words, "right") - 1
    # A changed character may join two words and one between them, so two words fewer.
    near = (band > 0) & (words < lows[band] + np.maximum(word_edits_allowed(lows[band]), 2 * most))
    own, least, band = (np.concatenate(x) for x in [(own, own[near]), (least, least[near]), (band, band[near] - 1)])
    keys = mixed(least.view(np.uint64) + band.astype(np.uint64)).view(np.int64)
    # A line that repeats itself has some keys several times.
    order = np.lexsort((keys, own))
    own, keys = own[order], keys[order]
    new = np.insert((own[1:] != own[:-1]) | (keys[1:] != keys[:-1]), 0, True)
    return own[new], keys[new]


def line_keys(lines: list[str], most: int, shortest: int, sketched: bool = False) -> tuple[np.ndarray, ...]:
    """Line numbers and keys, one entry per key.

    If ``sketched``, parities and sizes of the line's classes follow, each with how far it may differ.
    """
    text = _UNSPACED.sub(r" \1 ", "\n".join(["", *lines, ""])).encode("utf-8", "surrogatepass")
    codes = np.frombuffer(text, np.uint8)
    blank = (codes == 32) | (codes >= 9) & (codes <= 13)
    edges = np.searchsorted(np.flatnonzero(~blank[1:] & blank[:-1]), np.flatnonzero(codes == 10))
    starts, ends = edges[:-1], edges[1:]
    hashes = token_hashes(text.decode("utf-8", "surrogatepass"), BETWEEN_BLANKS)
    bands = [(low, high, int(word_edits_allowed(low))) for low, high in zip(BANDS, BANDS[1:])]
    found = [*segment_keys(hashes, starts, ends, bands), stretch_keys(hashes, starts, ends, BANDS[-1], most)]
    own, keys = (np.concatenate(x) for x in zip(*found))
    sketches = []
    if sketched:
        words = word_edits_allowed(ends - starts)
        # A changed character may be a blank, which makes two words of one: three bits.
        odd = odd_classes(hashes, starts, ends), np.maximum(2 * words, 3 * most)
        sizes = class_sizes(hashes, starts, ends), np.maximum(words, 3 * most)
        sketches = [x[own] for x in (*odd, *sizes)]

    # From so many words on, a line may differ in as many words as characters.
    by_words = WORDS_AN_EDIT * most - WORDS_AN_EDIT // 2 + most
    few = np.flatnonzero(ends - starts <= by_words)
    short = [lines[i] for i in few]
    lengths = np.array([len(x) for x in short], int)
    characters = mixed(np.frombuffer("".join(short).encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint64(1))
    starts, ends = np.cumsum(lengths) - lengths, np.cumsum(lengths)
    lows = [shortest]
    while lows[-1] <= lengths.max(initial=0):
        lows.append(lows[-1] * 5 // 4 + 1)
    found = [*segment_keys(characters, starts, ends, [(a, b, most) for a, b in zip(lows, lows[1:])])]
    if found:
        at, more = (np.concatenate(x) for x in zip(*found))
        own, keys = np.concatenate([own, few[at]]), np.concatenate([keys, ~more])
        if sketched:
            odd = odd_classes(characters, starts, ends)[at], np.full(len(at), 2 * most)
            sizes = class_sizes(characters, starts, ends)[at], np.full(len(at), most)
            sketches = [np.concatenate(x) for x in zip(sketches, (*odd, *sizes))]
    return own, keys, *sketches


def _lines(docs: DataFrame) -> DataFrame:
    """``line_id, place, line`` of each line that is not blank; its place is document and number."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.filter(F.col("doc_id").isNotNull() & (F.translate("line", " \t\x0b\x0c\r", "") != ""))
    return lines.select(F.xxhash64("line").alias("line_id"), F.struct("doc_id", "line_no").alias("place"), "line")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """``line_id, line, place, copies``: each line that is not blank, where it first stands."""
    return (
        _lines(docs)
        .groupBy("line_id")
        .agg(F.min("line").alias("line"), F.min("place").alias("place"), F.count("*").alias("copies"))
        # Uses every column, so that all reads below share one shuffle of the lines.
        .filter("place IS NOT NULL AND line IS NOT NULL AND copies > 0")
    )


def meeting_lines(docs: DataFrame, most: int, shortest: int) -> DataFrame:
    """``line_id, line, place, copies`` of each distinct line that has copies or shares a key.

    Most lines meet no other. So keys are first dealt out with nothing but the
    line's id, and only lines that meet keep their text; it is NULL for those
    that merely have copies. Stored, as several steps read these few lines.
    """
    small_batches(docs)
    distinct = _distinct_lines(docs)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, keys = line_keys(batch.column("line").to_pylist(), most, shortest)
            yield pa.RecordBatch.from_arrays([batch.column("line_id").take(pa.array(own)), pa.array(keys)], ["id", "key"])

    keys = distinct.filter(F.length("line") >= shortest).select("line_id", "line").mapInArrow(keyed, "id long, key long")
    shared = keys.select("id", F.count("*").over(Window.partitionBy("key")).alias("n")).filter("n > 1")
    found = distinct.join(shared.select("id").distinct(), F.col("line_id") == F.col("id"), "left")
    text = F.when(F.col("id").isNotNull(), F.col("line")).alias("line")
    folder = run_folder(docs.sparkSession, "meeting-lines")
    found.filter("copies > 1 OR id IS NOT NULL").select("line_id", text, "place", "copies").write.parquet(f"{folder}/lines")
    return docs.sparkSession.read.parquet(f"{folder}/lines")


def near_lines(distinct: DataFrame, most: int, shortest: int) -> DataFrame:
    """``line_id`` of each of the distinct lines that is close to an earlier one.

    Lines that share a key are first compared with the one among them that has
    most copies, the earliest if several have. That settles most changed copies
    of a line, however many there are; only the others are compared with all.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, keys, odd, bits, sizes, apart = line_keys(batch.column("line").to_pylist(), most, shortest, sketched=True)
            rows = batch.select(["copies", "place", "line_id"]).take(pa.array(own))
            starts = np.arange(0, sizes.size + 1, sizes.shape[1], np.int32)
            new = [keys, odd, bits.astype(np.int32), apart.astype(np.int32)]
            new = [*map(pa.array, new), pa.ListArray.from_arrays(starts, sizes.ravel())]
            names = ["copies", "place", "line_id", "key", "odd", "bits", "apart", "sizes"]
            yield pa.RecordBatch.from_arrays([*rows.columns, *new], names)

    @pandas_udf("boolean")
    def close(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            few = (few_words_differ(line_words(a), line_words(b)) for a, b in zip(left, right))
            yield pd.Series([x or within_edits(a, b, most) for x, a, b in zip(few, left, right)], dtype=bool)

    def alike(a: str, b: str) -> Column:
        """Checked before texts are fetched: many lines share a segment and differ elsewhere."""
        odd = F.bit_count(F.col(f"{a}.odd").bitwiseXOR(F.col(f"{b}.odd"))) <= F.least(f"{a}.bits", f"{b}.bits")
        apart = F.array_max(F.zip_with(f"{a}.sizes", f"{b}.sizes", lambda x, y: F.abs(x - y)))
        return (F.col(f"{a}.place") < F.col(f"{b}.place")) & odd & (apart <= F.least(f"{a}.apart", f"{b}.apart"))

    def compared(pairs: DataFrame) -> DataFrame:
        one = distinct.select(F.col("line_id").alias("earlier"), F.col("line").alias("line_a"))
        two = distinct.select("line_id", F.col("line").alias("line_b"))
        found = pairs.distinct().join(one, "earlier").join(two, "line_id").filter(close("line_a", "line_b"))
        return found.select("line_id").distinct()

    place = distinct.schema["place"].dataType.simpleString()
    keys = distinct.select("copies", "place", "line_id", "line").mapInArrow(
        keyed, f"copies long, place {place}, line_id long, key long, odd long, bits int, apart int, sizes array<int>"
    )
    row = F.struct(F.negative("copies").alias("rank"), "place", "line_id", "odd", "bits", "apart", "sizes")
    same = Window.partitionBy("key")
    shared = keys.select(
        "key",
        row.alias("b"),
        F.min(row).over(same).alias("a"),
        F.min("place").over(same).alias("first"),
        F.count("*").over(same).alias("n"),
    )
    # Stored, as several steps read the few rows that share a key.
    folder = run_folder(distinct.sparkSession, "shared-lines")
    shared.filter("n > 1").write.parquet(f"{folder}/rows")
    shared = distinct.sparkSession.read.parquet(f"{folder}/rows")
    pair = [F.col("a.line_id").alias("earlier"), F.col("b.line_id")]
    compared(shared.filter(alike("a", "b")).select(pair)).write.parquet(f"{folder}/settled")
    settled = distinct.sparkSession.read.parquet(f"{folder}/settled")
    crowded = shared.filter("n > 2 OR a.place > first").select("key", "b")
    open_lines = crowded.join(settled, F.col("b.line_id") == F.col("line_id"), "left_anti")
    earlier = crowded.select(F.col("key").alias("other"), F.col("b").alias("a"))
    pairs = earlier.join(open_lines, (F.col("key") == F.col("other")) & alike("a", "b")).select(pair)
    return settled.unionByName(compared(pairs)).distinct()


def repeated_lines(docs: DataFrame, most: int = MAX_EDITS, shortest: int = MIN_CHARACTERS) -> DataFrame:
    """``doc_id, removed``: the numbers, from 0, of the lines that repeat an earlier one.

    A line repeats if an equal one comes earlier: in a document with a smaller
    ``doc_id``, or further up in the same one. From ``shortest`` characters on,
    an earlier line within ``most`` edits will do, or one in which no more than
    one word in ``WORDS_AN_EDIT`` differs. Blank lines stay.
    Documents that lose nothing are left out, and so are rows without an id.
    """
    lines = _lines(docs).select("line_id", "place")
    known = meeting_lines(docs, most, shortest)
    near = near_lines(known.filter("line IS NOT NULL"), most, shortest)
    near = near.select("line_id", F.lit(None).cast(known.schema["place"].dataType).alias("first"))
    rules = known.filter("copies > 1").select("line_id", F.col("place").alias("first")).unionByName(near)
    # Under a key of its own, so that both sides are shuffled for this join and adaptive
    # execution can split a line that very many documents have.
    rules = rules.select(F.bitwise_not("line_id").alias("key"), "first")
    gone = lines.join(rules, F.bitwise_not("line_id") == F.col("key")).filter("first IS NULL OR place != first")
    return gone.groupBy("place.doc_id").agg(F.sort_array(F.collect_set("place.line_no")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, most: int = MAX_EDITS, shortest: int = MIN_CHARACTERS) -> DataFrame:
    """The documents without lines that repeat an earlier one; all rows and columns stay.

    A document that loses all its lines keeps an empty text, a NULL text stays
    NULL, and rows that share an id each lose the same lines.
    """
    removed = repeated_lines(docs, most, shortest).withColumnRenamed("doc_id", "id")
    # Whole rows in one column, so that no name of theirs can clash.
    found = docs.select(F.struct(*docs.columns).alias("doc")).join(removed, F.col("doc.doc_id") == F.col("id"), "left")
    found = found.withColumn("lines", F.when(F.col("removed").isNotNull(), F.split("doc.text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(text)
    return found.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat earlier lines."""
    docs = read_documents(spark, tables_dir)
    n = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return (
        docs.select("doc_id", n.alias("n_lines"))
        .join(repeated_lines(docs), "doc_id", "left")
        .select("doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))
    )
