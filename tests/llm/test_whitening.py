"""Whitening against a dense eigenvalue solver, on small vectors that the tests make."""

from __future__ import annotations

import numpy as np
import pytest

from mirrorkit.llm import bidiagonal, whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def factor_of(x: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([x, np.zeros((x.shape[1], x.shape[1]))]), mode="r")


@pytest.mark.parametrize("kind", ["random", "graded", "equal", "nearly equal", "deficient", "tridiagonal", "one column", "zero"])
def test_directions_equal_those_of_a_dense_solver(kind):
    rng = np.random.default_rng(1)
    turned = np.linalg.qr(rng.standard_normal((20, 20)))[0]
    x = {"random": rng.standard_normal((200, 20)), "graded": rng.standard_normal((90, 12)) * np.logspace(0, -12, 12),
         "equal": np.diag([5.0] * 3 + [3.0] * 2 + [1.0] * 15) @ turned,
         "nearly equal": np.diag([5.0, 5 + 1e-9, 5 - 1e-13] + [3.0] * 17) @ turned,
         "deficient": rng.standard_normal((3, 9)), "one column": rng.standard_normal((30, 1)), "zero": np.zeros((4, 3)),
         "tridiagonal": np.diag(np.abs(np.arange(-10.0, 11)) + 1) + np.diag(np.full(20, 0.3), 1)}[kind]
    values, directions, total = bidiagonal.principal_directions(factor_of(x), x.shape[1])
    scatter = x.T @ x
    want = np.linalg.eigvalsh(scatter)[::-1]
    size = want[0] or 1.0
    assert np.allclose(values, want[:len(values)], rtol=0, atol=1e-13 * size) and abs(total - want.sum()) <= 1e-12 * size
    assert (want[len(values):] <= 1e-12 * size).all()
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-13)
    assert np.allclose(scatter @ directions, directions * values, atol=1e-13 * size)


def test_rows_are_whitened_by_distinct_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS", 1)
    rng = np.random.default_rng(2)
    made = [(i, (rng.standard_normal(6) * [3, 2, 1, 1, 0.5, 0.1]).astype("f4").tolist(), "c") for i in range(300)]
    made += [(5, made[0][1], None)] * 40
    odd = [(900, None, ""), (901, [], ""), (902, [float("nan")] * 6, ""), (903, [None] * 6, ""), (904, [float("inf")] * 6, ""),
           (905, [1.0], "")]
    got = whitening.whiten(spark.createDataFrame(made + odd, SCHEMA).repartition(7)).collect()
    x = np.array([np.floor(256 * np.array(v, float)) for _, v, _ in made]).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:4]
    white = (x - sums / n) @ directions[:, order] / np.sqrt(values[order])
    exact = ((n * x - sums) ** 2).sum(axis=1)
    assert len(got) == 4 * len(made) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-10
    for c in range(4):
        mine = sorted((r.vec_id, r.deviation, r.whitened) for r in got if r.component == c + 1)
        for sign in (1, -1):
            theirs = sorted((i, int(d), sign * w) for (i, *_), d, w in zip(made, exact, white[:, c], strict=True))
            if np.allclose([m[2] for m in mine], [t[2] for t in theirs], atol=1e-9):
                break
        else:
            raise AssertionError(f"component {c + 1} differs")
        assert [m[:2] for m in mine] == [t[:2] for t in theirs]
    shares = {r.component: r.explained for r in got}
    assert np.allclose([shares[c + 1] for c in range(4)], values[order] / values.sum(), rtol=1e-10)


def test_tables_without_directions(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert whitening.whiten(same).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [0.0, 0.0], ""), (2, [1.0, 1.0], "")], SCHEMA)).collect()
    assert sorted((r.component, round(abs(r.whitened), 12), r.explained) for r in line) == [(1, 1.0, 1.0)] * 2


def test_deviations_beyond_64_bits_are_null(spark):
    made = [(2 ** 60 + 1, [1e30, 0.0], ""), (None, [0.0, 1.0], ""), (3, [0.0, 3.0], "")]
    got = whitening.whiten(spark.createDataFrame(made, SCHEMA)).collect()
    assert {r.vec_id for r in got} == {2 ** 60 + 1, None, 3} and {r.deviation for r in got} == {None}
