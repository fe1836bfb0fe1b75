"""Eigenvectors against a library's, and whitened vectors against a plain version."""

from fractions import Fraction

import numpy as np
import pytest

from plover.llm import whitening
from plover.llm.spectrum import eigen, polar


def matrices():
    rng = np.random.default_rng(6)
    turn = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    for values in (np.arange(30.0), 0.5 ** np.arange(30), np.repeat([1.0, 2, 2 + 1e-9], 10), np.r_[1e6, np.ones(29)], np.r_[np.zeros(20), np.ones(10)]):
        matrix = turn * values @ turn.T
        yield (matrix + matrix.T) / 2
    yield from (np.eye(5), np.zeros((4, 4)), np.diag([3.0, 1, 2]), np.array([[2.0]]), np.ones((6, 6)))


@pytest.mark.parametrize("matrix", list(matrices()), ids=lambda m: f"{len(m)}")
def test_eigenvectors(matrix):
    values, vectors = eigen(matrix)
    scale = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=1e-13 * scale * len(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-13 * scale * len(matrix))


def test_polar_factor():
    matrix = np.random.default_rng(1).standard_normal((12, 12))
    left, _, right = np.linalg.svd(matrix)
    assert np.allclose(polar(matrix), left @ right, atol=1e-13)


def test_whitened_vectors_equal_plain_version(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((150, 20)) * np.linspace(3, 0.2, 20) @ rng.standard_normal((20, 20))
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(500 + i, x[0].tolist()) for i in range(80)]
    odd = [(1000, None), (1001, [None] * 20), (1002, [float("nan")] * 20), (1003, [float("inf")] + [0.0] * 19), (1004, [1.0, 2.0]), (1005, []), (3, x[3].tolist())]
    table = spark.createDataFrame([(*r, "a") for r in rows + odd], "vec_id long, embedding array<double>, vector string")
    got = whitening.whiten(table.select("vec_id", whitening.fixed_point(table.embedding).alias("vector"))).toPandas()
    assert len(got) == 231 * 16 and got["identity_error"].max() < 1e-9 and got["identity_error"].nunique() == 1

    fixed = {i: [int(np.floor(64 * c)) + 1_000_000 for c in v] for i, v in rows}
    fit = sorted(set(map(tuple, fixed.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    away = lambda v: np.array([float(Fraction(n * a - s, n)) for a, s in zip(v, sums, strict=True)])
    centred = np.array([away(v) for v in fit])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    wide = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    plain = np.array([away(fixed[i]) for i in wide.index]) @ vectors[:, :16] / np.sqrt(values[:16])
    assert np.allclose(wide.to_numpy() * np.sign((wide.to_numpy() * plain).sum(axis=0)), plain, atol=1e-9)
    assert np.allclose(got.groupby("component")["explained"].first(), values[:16] / values.sum(), rtol=1e-9)
    assert set(got["n"]) == {n}
    for row in got[got["component"] == 1].itertuples():
        assert row.deviation == sum((n * a - s) ** 2 for a, s in zip(fixed[row.vec_id], sums, strict=True))


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [5, 6]), (2, [5, 6])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    rows = spark.createDataFrame([(1, [0, 0]), (2, [1 << 40, 7])], "vec_id long, vector array<long>")
    got = whitening.whiten(rows).collect()
    assert [(r.component, r.deviation) for r in got] == [(1, None), (1, None)]
    assert sorted(round(r.whitened, 9) for r in got) == [-1, 1]
