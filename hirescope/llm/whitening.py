"""Embedding whitening over distinct vectors.

Embeddings are rounded to whole steps, so that sums are exact and equal vectors
fall together. Each distinct vector then takes part once, weighted by its
copies: in the means, in the covariance and in the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.text import small_batches
from hirescope.session import checkpointed, prepare_session
from hirescope.sources.tables import read_table

#: Steps in one unit of an embedding's entries, and what is added to their number.
STEPS, OFFSET = 64, 1_000_000
#: Entries beyond this many steps either way count as this many.
FARTHEST = float(1 << 40)
COMPONENTS = 32
#: A vector is common if more than one row in so many has it, so there are fewer common ones than that.
COMMON = 1000

RESULTS = ["n", "deviation", "whitened", "explained", "identity_error"]


def in_steps(embeddings: DataFrame, vector: str) -> DataFrame:
    """``embeddings`` with the vector as whole steps in ``x``, an array of longs.

    Rows are left out if their vector is NULL, empty, or holds a NULL, NaN or infinite entry.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = lambda c: F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), c.cast("double") * STEPS))
    x = F.transform(vector, lambda c: F.floor(steps(c)) + OFFSET)
    return embeddings.filter((F.size(vector) > 0) & finite).withColumn("x", x)


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), -1)


def summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of a matrix that ``part`` makes of vectors and weights.

    Each task adds up its batches and gives one matrix; these are summed row by
    row. The size of the result depends on the dimensions alone.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                new = part(_matrix(batch, column), batch.column("weight").to_numpy())
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": list(total)})

    def total_row(parts: pa.Table) -> pa.Table:
        rows = _matrix(parts.combine_chunks().to_batches()[0], "row")
        return pa.table({"i": parts["i"][:1], "row": [rows.sum(axis=0)]})

    schema = f"i int, row array<{kind}>"
    parts = vectors.select(column, "weight").mapInArrow(partial, schema)
    return np.array([row.row for row in sorted(parts.groupBy("i").applyInArrow(total_row, schema).collect())])


def whiten(embeddings: DataFrame, vector: str, most: int = COMPONENTS, weights: str = "copies") -> DataFrame:
    """``embeddings`` with ``n, deviation, whitened, explained, identity_error``.

    ``whitened`` holds the vector's coordinates along the components of greatest
    variance, each with variance 1 over the fit; ``explained`` is their share of
    all variance. ``deviation`` is the squared distance of ``n`` times the vector
    from the sum of all ``n``, exact, or NULL where it passes 64 bits.
    ``identity_error`` is how far the covariance of the whitened vectors is from
    the identity.

    The fit counts each vector by its copies, or once if ``weights`` is ``one``.
    Vectors without a usable entry in every place are left out (see
    ``in_steps``), and so are those of another length than most. Directions
    without variance are no components, so a table of equal vectors has none.
    Repeated rows stay and count as copies; columns named like a result are replaced.
    """
    small_batches(embeddings)
    kept = F.struct(*(c for c in embeddings.columns if c not in RESULTS)).alias("row")
    rows = in_steps(embeddings.select(kept, F.col(vector).alias("vector")), "vector").select("row", "x")
    weight = F.count("*") if weights == "copies" else F.lit(1).cast("long")
    vectors = checkpointed(rows.groupBy("x").agg(F.count("*").alias("copies"), weight.alias("weight")))
    lengths = vectors.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"), F.sum("weight").alias("n"))
    usual = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    if usual is None:
        types = ["long", "long", "array<double>", "array<double>", "double"]
        return rows.select("row.*", *(F.lit(None).cast(t).alias(c) for c, t in zip(RESULTS, types)))
    n, vectors = usual.n, vectors.filter(F.size("x") == usual.length)

    sums = summed(vectors, "x", lambda x, w: (w @ x)[None, :], "long")[0]
    # n * x - sums, over n, without a product that could pass 64 bits.
    mean, rest = np.divmod(sums, n)
    centred = lambda x: (x - mean) - rest / n
    covariance = summed(vectors, "x", lambda x, w: (centred(x).T * w) @ centred(x), "double") / n
    variances, directions = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variances)[:most] if variances[i] > variances[-1] * 1e-12]
    scaled = directions[:, order] / np.sqrt(variances[order])
    explained = (variances[order] / np.trace(covariance)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch, "x")
            apart = (x - mean) * n - rest
            fits = ((centred(x) * n) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            whitened = pa.array(list(centred(x) @ scaled), pa.list_(pa.float64()))
            names = ["x", "copies", "weight", "deviation", "whitened"]
            yield pa.RecordBatch.from_arrays([*batch.columns, deviation, whitened], names)

    schema = "x array<long>, copies long, weight long, deviation long, whitened array<double>"
    projected = checkpointed(vectors.mapInArrow(project, schema))
    error = 0.0
    if order:
        middle = summed(projected, "whitened", lambda z, w: (w @ z)[None, :], "double")[0] / n
        spread = summed(projected, "whitened", lambda z, w: ((z - middle).T * w) @ (z - middle), "double") / n
        error = float(np.abs(spread - np.eye(len(order))).max())

    # Vectors that very many rows share are few, so they are sent to the rows; the others meet theirs in a shuffle.
    is_common = F.col("copies") * COMMON > usual.rows
    found = projected.select("x", "deviation", "whitened", is_common.alias("common"))
    common = found.filter("common").select("x", "deviation", "whitened", "common")
    marked = rows.join(F.broadcast(common), "x", "left")
    rare = marked.filter("common IS NULL").select("x", "row").join(found.filter("NOT common"), "x")
    return marked.filter("common").unionByName(rare).select(
        "row.*",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every embedding along the 32 strongest components, one row each."""
    prepare_session(spark)
    embeddings = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    at = F.posexplode("whitened").alias("place", "value")
    return (
        whiten(embeddings, "embedding")
        .select("vec_id", "n", "deviation", "explained", "identity_error", at)
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            "n",
            "deviation",
            F.col("value").alias("whitened"),
            F.get("explained", F.col("place")).alias("explained"),
            "identity_error",
        )
    )
