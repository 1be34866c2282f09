"""Whitening against numpy and Python's exact integers. All vectors are made up."""

import math

import numpy as np
import pytest

from hirescope.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "a", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def steps(vector):
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector]


@pytest.mark.parametrize("weights", ["copies", "one"])
def test_equals_a_plain_version(spark, weights):
    rng = np.random.default_rng(1)
    vectors = [list(v) for v in rng.normal(size=(150, 5)) * [5, 4, 3, 2, 1]]
    vectors += [vectors[0]] * 90 + [None, [], [1, 2], [1, 2, 3, None, 5], [float("nan")] * 5, [float("inf"), 0, 0, 0, 0]]
    found = whitening.whiten(table(spark, vectors), "embedding", most=3, weights=weights).collect()
    assert sorted(r.vec_id for r in found) == list(range(240))

    x = [steps(v) for v in vectors[:240]]
    fit = x if weights == "copies" else [list(v) for v in set(map(tuple, x))]
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array(fit) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    for row in found:
        mine = x[row.vec_id]
        assert row.n == n
        assert row.deviation == sum((n * a - s) ** 2 for a, s in zip(mine, sums))
        assert row.explained == pytest.approx(list(values[::-1][:3] / values.sum()))
        expected = (np.array(mine) - np.array(sums) / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
        assert np.abs(row.whitened) == pytest.approx(np.abs(expected), abs=1e-9)
        assert row.identity_error < 1e-9


def test_directions_without_variance_are_no_components(spark):
    rows = whitening.whiten(table(spark, [[1, 2, 0], [2, 4, 0], [3, 6, 0]]), "embedding").collect()
    assert {len(r.whitened) for r in rows} == {1} and all(r.explained == pytest.approx([1]) for r in rows)
    rows = whitening.whiten(table(spark, [[1, 2], [1, 2]]), "embedding").collect()
    assert [(r.whitened, r.deviation) for r in rows] == [([], 0)] * 2


def test_a_deviation_past_64_bits_is_null(spark):
    rows = whitening.whiten(table(spark, [[3e38, 0], [-3e38, 1], [0, 2]]), "embedding").collect()
    assert [r.deviation for r in rows if r.vec_id < 2] == [None, None]


def test_empty_tables(spark):
    for vectors in ([], [None, []]):
        found = whitening.whiten(table(spark, vectors), "embedding")
        assert found.columns == ["vec_id", "embedding", "x", *whitening.RESULTS] and found.count() == 0


def test_job_lists_32_components_a_vector(spark, data_dir):
    found = whitening.whitened_embeddings(spark, f"{data_dir}/sf0.001").collect()
    per_vector = {}
    for r in found:
        per_vector.setdefault(r.vec_id, []).append((r.component, r.explained))
    assert all([c for c, _ in sorted(v)] == list(range(1, 33)) for v in per_vector.values())
    first = sorted(next(iter(per_vector.values())))
    assert [e for _, e in first] == sorted((e for _, e in first), reverse=True)
