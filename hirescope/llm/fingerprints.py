"""Document fingerprints made of closed syncmers, comparable by place.

A run of words is an anchor if the least of its inner runs, by hash, stands at
its start or its end. That depends on no other word, so a passage has the same
anchors in every text it stands in, wherever it was cut or pasted. A
fingerprint keeps the anchors of least hash with their places, and two texts
are alike by the anchors that both have at the same distance from each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.text import read_documents, words

#: Anchors that a fingerprint keeps; four words make an anchor, two an inner run.
ANCHORS = 64
#: An anchor's low bits hold its place, in words from the start of the text; the rest is its hash.
PLACE = (1 << 24) - 1
#: Words by which the distance of shared anchors may differ, for what was put in or taken out between.
SLACK = 50
#: Groups of neighbouring documents per square root of their number.
GROUPS = 8


def _anchor(hash_: Column, place: Column) -> Column:
    return hash_.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACE)))


def _hash(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(~PLACE))


def with_anchors(docs: DataFrame, text: str, out: str, most: int = ANCHORS) -> DataFrame:
    """``docs`` with the anchors of a text: up to ``most`` longs, ascending.

    An anchor found more than once keeps its first place. A text without any,
    such as one of three words or none, has one for all its words together, so
    equal texts always agree and NULL counts as empty.
    """
    pairs = F.zip_with(
        F.slice("_words", 1, F.greatest(F.size("_words") - 1, F.lit(0))),
        F.slice("_words", 2, F.size("_words")),
        lambda a, b: F.xxhash64(a, b),
    )

    def closed(first: Column, i: Column) -> Column:
        inner, last = F.get("_pairs", i + 1), F.get("_pairs", i + 2)
        return F.when(F.least(first, last) <= inner, _anchor(F.xxhash64(first, last), i))

    runs = F.slice("_pairs", 1, F.greatest(F.size("_pairs") - 2, F.lit(0)))
    new = lambda x, i: F.coalesce(_hash(x) != _hash(F.get("_found", i - 1)), F.lit(True))
    whole = F.array(_anchor(F.xxhash64("_words"), F.lit(0)))
    return (
        docs.withColumn("_words", F.transform(words(F.col(text)), lambda w: F.xxhash64(w)))
        .withColumn("_pairs", pairs)
        .withColumn("_found", F.sort_array(F.array_compact(F.transform(runs, closed))))
        .withColumn(out, F.when(F.size("_found") == 0, whole).otherwise(F.slice(F.filter("_found", new), 1, most)))
        .drop("_words", "_pairs", "_found")
    )


def as_text(anchors: str) -> Column:
    """A fingerprint as hexadecimal text, 16 digits an anchor."""
    return F.array_join(F.transform(anchors, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_likeness(df: DataFrame, a: str, b: str, out: str, most: int = ANCHORS) -> DataFrame:
    """``df`` with how alike two fingerprints are: 0 (nothing shared) to 1.

    Of the anchors that either text has below the greatest hash that both
    fingerprints reach, the share that both have, at distances that agree.
    """
    reach = lambda x: F.when(F.size(x) >= most, _hash(F.element_at(x, -1)))
    within = lambda x: F.size(F.filter(x, lambda y: F.coalesce(_hash(y) <= F.col("_reach"), F.lit(True))))
    place = lambda x: x.bitwiseAND(F.lit(PLACE))
    places = F.map_from_arrays(F.transform(b, _hash), F.transform(b, place))
    shifts = F.transform(a, lambda x: F.try_element_at("_places", _hash(x)) - place(x))
    middle = F.get("_shifts", F.floor(F.size("_shifts") / 2).cast("int"))
    both = F.size(F.filter("_shifts", lambda x: F.abs(x - F.col("_middle")) <= SLACK))
    return (
        df.withColumn("_reach", F.least(reach(a), reach(b)))
        .withColumn("_places", places)
        .withColumn("_shifts", F.sort_array(F.array_compact(shifts)))
        .withColumn("_middle", middle)
        .withColumn("_both", both)
        .withColumn(out, F.col("_both") / (within(a) + within(b) - F.col("_both")))
        .drop("_reach", "_places", "_shifts", "_middle", "_both")
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``doc_id``, the columns, and ``next``: those columns of the document with the next smaller id.

    The last document is followed by the first. Ids picked by hash bound groups
    of neighbours; there are about as many groups as documents in each, times a
    constant, so both grow with the square root of the corpus. The first of each
    group also goes to the end of the one before it. Rows that share an id follow
    each other in the order of the columns; rows without one come last.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ids = docs.select(key.alias("key"))
    n = ids.count()
    apart = max(1, int(n**0.5 / GROUPS))
    greatest = ids.agg(F.max("key").alias("key")).filter("key IS NOT NULL")
    picked = ids.filter(F.pmod(F.xxhash64("key"), F.lit(apart)) == 0).unionByName(greatest).distinct()
    bounds = sorted(row.key for row in picked.collect())
    listed = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
    # Binary search: how many bounds are smaller than the id.
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    group = F.aggregate(
        steps, F.lit(0), lambda at, step: at + F.when(F.get(listed, at + step - 1) < F.col("key"), step).otherwise(0)
    )
    own = F.struct(F.col("group"), F.lit(False).alias("guest"))
    guest = F.struct(((F.col("group") + 1) % max(1, len(bounds))).alias("group"), F.lit(True).alias("guest"))
    first = F.get(listed, F.col("group")) == F.col("key")
    order = Window.partitionBy("at.group").orderBy("at.guest", F.desc("key"), *columns)
    return (
        docs.select(key.alias("key"), "doc_id", *columns)
        .withColumn("group", group)
        .withColumn("at", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
        .withColumn("next", F.lead(F.struct(*columns)).over(order))
        .filter("NOT at.guest")
        .select("doc_id", *columns, "next")
    )


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    Each text is compared with the next document and with an edited version of
    itself, whose last third is replaced by the start of that document.
    """
    prints = with_anchors(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "anchors")
    n, cut = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring(F.col("next.text"), F.lit(1), cut))
    rows = with_next(prints, ["text", "anchors"]).select(
        "doc_id", "anchors", n.cast("long").alias("n_chars"), edited.alias("edited"), F.col("next.anchors").alias("after")
    )
    rows = with_anchors(rows, "edited", "edited_anchors")
    rows = with_likeness(rows, "anchors", "edited_anchors", "near_edited")
    return with_likeness(rows, "anchors", "after", "near_next")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, with how alike they are."""
    return edited_likeness(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("anchors").alias("fingerprint"),
        as_text("edited_anchors").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
