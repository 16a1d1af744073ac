"""Whitened components against a full eigendecomposition. All vectors are made up."""

import numpy as np
import pytest

from payledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


@pytest.mark.parametrize("size, wanted", [(1, 8), (5, 8), (60, 8), (400, 3)])
def test_eigenpairs_reach_double_precision(size, wanted):
    rows = np.random.default_rng(size).standard_normal((500, size)) * np.linspace(1, 3, size)
    matrix = rows.T @ rows / len(rows)
    values, vectors = whitening.leading_eigenpairs(lambda v: matrix @ v, size, wanted)
    want = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    assert np.abs(values - want).max() < 1e-13 * want[0]
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-13 * want[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_equal_eigenvalues_give_a_full_set():
    values, vectors = whitening.leading_eigenpairs(lambda v: 2 * v, 30, 4)
    assert np.allclose(values, 2) and np.allclose(vectors.T @ vectors, np.eye(4))


def test_equals_a_full_decomposition(spark):
    x = np.random.default_rng(1).standard_normal((300, 12)).astype(np.float32)
    rows = [(i, v, "extra", 1) for i, v in enumerate(x.tolist())] + [(0, x[0].tolist(), "extra", 1)]  # one row twice
    odd = [(900, None, "", 1), (901, [], "", 1), (902, [None] * 12, "", 1), (903, [float("nan")] * 12, "", 1),
           (904, [float("inf")] * 12, "", 1), (905, [1.0, 2.0], "", 1)]
    got = whitening.whitened_components(spark.createDataFrame(rows + odd, SCHEMA), 4).toPandas()
    whole = np.floor(1024 * np.array([r[1] for r in rows], float)).astype(np.int64) + 100_000
    n, sums = len(whole), whole.sum(0)
    centred = whole - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(got) == 4 * n and set(got.n) == {n} and set(got.vec_id) == set(range(300))
    for component in range(1, 5):
        part = got[got.component == component].sort_values("vec_id")
        own = want[np.argsort([r[0] for r in rows], kind="stable"), component - 1]
        assert np.abs(part.whitened * np.sign(part.whitened.iloc[5] * own[5]) - own).max() < 1e-9
        assert np.allclose(part.explained, values[-component] / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-10
    deviation = dict(zip((r[0] for r in rows), ((n * whole - sums) ** 2).sum(1).tolist()))
    assert all(deviation[r.vec_id] == r.deviation for r in got.itertuples())


def test_tables_without_components(spark):
    assert whitening.whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(i, [1.0, 2.0], "", 1) for i in range(5)]
    assert whitening.whitened_components(spark.createDataFrame(same, SCHEMA)).count() == 0
    line = [(i, [float(i), 0.0, 1.0], "", 1) for i in range(5)]  # one direction only
    assert whitening.whitened_components(spark.createDataFrame(line, SCHEMA)).count() == 5


def test_deviation_beyond_64_bits_is_null(spark):
    far = [(i, [float(i * 2 ** 36), 1.0], "", 1) for i in range(4)]
    got = whitening.whitened_components(spark.createDataFrame(far, SCHEMA)).collect()
    assert {r.deviation for r in got} == {None} and len(got) == 4
