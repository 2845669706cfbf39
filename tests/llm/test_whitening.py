"""Whitened vectors against a plain eigendecomposition."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from finplan.llm import whitening


def correlated(n: int, width: int) -> list[tuple]:
    pick = random.Random(2)
    rows = []
    for i in range(n):
        base = [pick.gauss(0, 1) for _ in range(4)]
        rows.append((i, [3.0 * base[j % 4] + 0.3 * j * pick.gauss(0, 1) + 100 for j in range(width)]))
    return rows


@pytest.mark.parametrize("options", [{}, {"block_rows": 7, "blocks_at_once": 5}])
def test_components_equal_a_plain_eigendecomposition(spark, options):
    good = correlated(150, 6)
    rows = good + [(1000 + i, good[0][1]) for i in range(80)] + [
        (2000, None), (2001, []), (2002, [1.0, None, 3.0, 4.0, 5.0, 6.0]), (2003, [math.nan] * 6), (2004, [math.inf] * 6), (2005, [1.0, 2.0]), (3, good[3][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS key", "0 AS whitened").repartition(3)
    got = whitening.whiten(vectors, components=4, **options).toPandas()

    steps = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in rows if i < 2000}
    fit = np.array(sorted({tuple(x) for x in steps.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    covariance = (fit - sums / n).T @ (fit - sums / n) / n
    value, direction = np.linalg.eigh(covariance)
    value, direction = value[::-1][:4], direction[:, ::-1][:, :4]
    assert len(got) == 4 * 231 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    want = {i: (np.array(x) - sums / n) @ direction / np.sqrt(value) for i, x in steps.items()}
    sign = {k + 1: np.sign(want[0][k] * got[(got.vec_id == 0) & (got.component == k + 1)].whitened.iloc[0]) for k in range(4)}
    for r in got.itertuples():
        assert r.whitened * sign[r.component] == pytest.approx(want[r.vec_id][r.component - 1], abs=1e-8)
        assert r.deviation == sum((n * x - int(s)) ** 2 for x, s in zip(steps[r.vec_id], sums))
        assert r.explained == pytest.approx(value[r.component - 1] / np.trace(covariance))


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [("a", [1.0, 2.0])] * 3):
        out = whitening.whiten(spark.createDataFrame(rows, "vec_id string, embedding array<double>"))
        assert out.count() == 0 and out.columns[:2] == ["vec_id", "component"]
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {r["component"] for r in whitening.whiten(flat).collect()} == {1}


def test_deviations_are_exact_at_any_size():
    x = np.array([[1_000_000, 1_000_003], [5, 2 ** 40]])
    for n, sums in ((10, [9_999_990, 10_000_001]), (3_000_000_000, [2 ** 51, 2 ** 51])):
        want = [sum((n * int(a) - s) ** 2 for a, s in zip(row, sums)) for row in x]
        assert whitening.deviations(x, n, sums) == [v if v < 2 ** 63 else None for v in want]
