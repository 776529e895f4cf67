"""Components against a dense eigendecomposition of exact integer sums."""

import numpy as np
import pytest

from starmart.llm import whitening as wh

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def expected(vectors, count=4):
    """n, deviation, whitened (up to sign) and explained by plain numpy."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    return n, [sum(int(v) ** 2 for v in row) for row in n * x - sums], (x - sums / n) @ axes / np.sqrt(values), values / (centred**2).sum() * n


@pytest.mark.parametrize("size, rows", [(24, 300), (5, 40), (3, 30)])
def test_matches_dense_solution(spark, size, rows):
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((rows, size)) * np.linspace(0.2, 1, size)).astype(np.float32).tolist()
    vectors += vectors[:7] + [vectors[0]] * 50
    found = wh.whiten(spark.createDataFrame([(i, v, "a", "b") for i, v in enumerate(vectors)], SCHEMA)).collect()
    n, deviation, whitened, explained = expected(vectors)
    k = min(4, size)
    assert len(found) == len(vectors) * k and {r.n for r in found} == {n}
    got = np.zeros((len(vectors), k))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert int(r.deviation) == deviation[r.vec_id] and r.explained == pytest.approx(explained[r.component - 1], rel=1e-10) and r.identity_error < 1e-10
    got *= np.sign((got * whitened).sum(axis=0))
    assert abs(got - whitened).max() < 1e-9


def test_sums_take_one_row_from_each_task(spark, monkeypatch):
    rows = spark.range(0, 60, 1, 3).selectExpr("array(id, 2 * id) x")
    sent, plain = [], type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow", lambda self, *a: sent.append(plain(self, *a)) or sent[-1])
    assert wh.summed(rows, lambda x: x.sum(axis=0), (2,), "long").tolist() == [1770, 3540]
    assert [df.count() for df in sent] == [3]


def test_close_eigenvalues():
    values = np.array([3.0, 3.0 - 1e-6, 2.0, 1.999, *np.linspace(1.5, 0, 60)])
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((64, 64)))[0]
    matrix = turn * values @ turn.T
    found, axes = wh.leading_components(lambda m: matrix @ m, 64, 4)
    assert abs(found - values[:4]).max() < 1e-13 and abs(matrix @ axes - axes * found).max() < 1e-13


def test_odd_rows(spark):
    rows = [(1, [0.5, 1.0]), (2, None), (3, [0.5, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [0.25, -0.0]), (1, [0.5, 1.0])]
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA)
    assert sorted((str(r.vec_id), r.component) for r in wh.whiten(docs).collect()) == [("1", 1), ("1", 1), ("None", 1)]
    assert wh.whiten(docs.where("vec_id = 1")).count() == 0 and wh.whiten(docs.where("false")).count() == 0
