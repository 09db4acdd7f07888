"""Whitening against a dense eigendecomposition, and vectors that are missing or odd."""

import numpy as np
import pytest

from spraymap.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("dimensions, rank, most_basis", [(3, 3, None), (40, 40, None), (40, 5, None), (200, 200, 60)])
def test_eigenvectors_are_those_of_a_dense_solver(dimensions, rank, most_basis):
    rows = np.random.default_rng(3).standard_normal((rank, dimensions)) * np.linspace(1, 3, dimensions)
    matrix = rows.T @ rows
    values, vectors = leading_eigenvectors(lambda x: matrix @ x, dimensions, 8, most_basis=most_basis)
    dense, dense_vectors = np.linalg.eigh(matrix)
    size = min(8, rank)
    assert np.allclose(values[:size], dense[::-1][:size], rtol=1e-12, atol=1e-12 * dense[-1])
    assert np.allclose(np.abs((vectors * dense_vectors[:, ::-1][:, : min(8, dimensions)]).sum(axis=0))[:size], 1, atol=1e-9)


def test_whitened_vectors_match_a_dense_solver(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 24)) @ rng.standard_normal((24, 24)) / 4).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(100)]
    odd = [None, [], [None] * 24, [1.0] * 23 + [float("nan")], [float("inf")] + [0.0] * 23, [1.0] * 7]
    rows += [(2000 + i, v) for i, v in enumerate(odd)] + [(None, vectors[1].tolist())]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), count=16).collect()
    assert len(got) == 16 * 401 and {r.vec_id for r in got if r.vec_id and r.vec_id >= 2000} == set()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ (components / np.sqrt(values))[:, ::-1]
    by_row = {(r.vec_id, r.component): r for r in got}
    for k in range(16):
        mine = np.array([by_row[i, k + 1].whitened for i in range(n)])
        assert min(np.abs(mine - want[:, k]).max(), np.abs(mine + want[:, k]).max()) < 1e-9
        assert by_row[1000, k + 1].whitened == by_row[0, k + 1].whitened
        assert by_row[5, k + 1].explained == pytest.approx(values[::-1][k] / values.sum(), rel=1e-9)
    assert all(r.n == n and r.identity_error < 1e-10 for r in got)
    assert [by_row[i, 1].deviation for i in range(9)] == [int(((n * x[i] - sums) ** 2).sum()) for i in range(9)]


def test_empty_tables_and_vectors_that_vary_little(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None), (2, [])], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, SCHEMA)).collect() == []
    rows = spark.createDataFrame([(1, [1.0, 0.0], 5), (1, [0.0, 0.0], 6), (1, [0.0, 0.0], 6)], SCHEMA + ", x int")
    got = whiten(rows).collect()
    assert sorted((r.component, r.deviation, abs(round(r.whitened, 9)), round(r.explained, 9)) for r in got) == [(1, 64**2, 1.0, 1.0)] * 3
