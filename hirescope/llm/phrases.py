"""Phrase mining from counts of the longest windows alone.

Every word starts one window of five words, padded where its sentence ends.
All occurrences of a shorter phrase are starts of such windows, so summing the
window counts over successively shorter prefixes (a ROLLUP) gives the counts of
all phrases; no other lengths are taken from the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.text import UPPER, read_documents
from hirescope.session import checkpointed

LONGEST = 5
#: Fewest occurrences of a phrase, and phrases listed per language.
MIN_COUNT, TOP = 100, 2000
#: Words on both sides of one of these are no phrase.
MARKS = ".,;:!?\n\x0b\x0c\r"
#: Counters that pairs of words share by hash.
COUNTERS = 1 << 40
#: Most frequent pairs that are broadcast, about 100 MB. With more, all windows are counted whole.
MOST_PAIRS = 1 << 22

WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]


def _counter(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(COUNTERS))


def windows(docs: DataFrame, text: str, group: str) -> DataFrame:
    """``group, w1 .. w5``: a row for each word with the four after it, ``''`` where the piece ends."""
    # Letters, marks and blanks are evened out in one pass, as texts are split fastest at a single character.
    even = F.translate(text, UPPER + MARKS + "\t", UPPER.lower() + "\n" * len(MARKS) + " ")
    piece = F.explode(F.split(even, "\n"))
    pieces = docs.select(F.coalesce(group, F.lit("und")).alias("group"), piece.alias("piece"))
    found = pieces.select("group", F.array_remove(F.split("piece", " "), "").alias("words"))
    after = [F.coalesce(F.get("words", F.col("at") + k), F.lit("")).alias(w) for k, w in enumerate(WORDS[1:], 1)]
    return found.select("group", "words", F.posexplode("words").alias("at", "w1")).select("group", "w1", *after)


def _cut_at_rare_pairs(rows: DataFrame, least: int) -> DataFrame:
    """``rows`` padded from the first pair of neighbours on that occurs less than ``least`` times.

    No phrase across such a pair can be frequent, and most windows have one, so
    far fewer different windows are left to count. The phrases found are the same
    without this step: pairs that share a counter can only look more frequent,
    and where too many are frequent to be broadcast, the rows stay as they are.
    """
    pairs = rows.filter("w2 != ''").groupBy(_counter("group", "w1", "w2").alias("pair")).count()
    frequent = checkpointed(pairs.filter(F.col("count") >= least).select("pair"))
    if frequent.count() > MOST_PAIRS:
        return rows
    for k in range(1, LONGEST):
        seen = F.broadcast(frequent.select(F.col("pair").alias(f"pair{k}")))
        rows = rows.join(seen, _counter("group", *WORDS[k - 1 : k + 1]) == F.col(f"pair{k}"), "left")
    whole, padded = F.lit(True), []
    for k in range(1, LONGEST):
        whole = whole & F.col(f"pair{k}").isNotNull()
        padded.append(F.when(whole, F.col(WORDS[k])).otherwise("").alias(WORDS[k]))
    return rows.select("group", "w1", *padded)


def phrase_counts(docs: DataFrame, text: str, group: str, least: int = MIN_COUNT) -> DataFrame:
    """``group, size, phrase, f``: phrases of one to five words that occur ``least`` times or more.

    Size 0 has the number of all words of the group. Occurrences may overlap.
    """
    counted = _cut_at_rare_pairs(windows(docs, text, group), least).groupBy("group", *WORDS).count()
    # One bit per column, from the group on; those summed over are 1.
    size = F.lit(LONGEST) - F.bit_count(F.grouping_id())
    sums = counted.rollup("group", *WORDS).agg(F.sum("count").alias("f"), size.cast("int").alias("size"))
    last = F.get(F.array(*WORDS), F.col("size") - 1)
    frequent = sums.filter((F.col("size") == 0) | ((F.col("size") > 0) & (F.col("f") >= least) & (last != "")))
    return frequent.select("group", "size", F.concat_ws(" ", *WORDS).alias("phrase"), "f")


def score() -> Column:
    """``1000 * a * n / (l * r)``, rounded down; exact, as decimals hold 38 digits where the products pass 64 bits."""
    wide = "CAST({} AS DECIMAL(19, 0))".format
    return F.expr(f"CAST(1000 * {wide('a')} AS DECIMAL(19, 0)) * {wide('n')} DIV ({wide('l')} * {wide('r')})")


def collocations(docs: DataFrame, text: str, group: str, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``group, rank, phrase, a, l, r, n, score``: the phrases that hold together most, per group.

    A phrase of two or more words is scored where it is weakest: at the cut into
    two parts whose counts ``l`` and ``r`` explain most of its own count ``a``
    among ``n`` words. Phrases that only occur inside one longer phrase are left
    out. A NULL group counts as ``und``, a NULL text as empty.
    """
    counts = checkpointed(phrase_counts(docs, text, group, least))
    totals = counts.filter("size = 0").select("group", F.col("f").alias("n"))
    phrases = counts.filter("size > 1").select("group", "size", "phrase", F.col("f").alias("a"))

    start = F.expr("substring_index(phrase, ' ', size - 1)")
    end = F.expr("substring_index(phrase, ' ', 1 - size)")
    # A phrase has the count of a longer one around it only if one word more will do.
    covered = phrases.filter("size > 2").select("group", F.explode(F.array(start, end)).alias("phrase"), "a").distinct()
    phrases = phrases.join(covered, ["group", "phrase", "a"], "left_anti")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    left = counts.filter("size > 0").select("group", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = left.select("group", F.col("left").alias("right"), F.col("l").alias("r"))
    scored = cuts.join(left, ["group", "left"]).join(right, ["group", "right"]).join(F.broadcast(totals), "group")
    weakest = scored.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct(score().alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        weakest.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language, to see what a corpus repeats and to merge into terms."""
    return collocations(read_documents(spark, tables_dir), "text", "lang").withColumnRenamed("group", "lang")
