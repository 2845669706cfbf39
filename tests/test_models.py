"""Per-series models against independent computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from finplan.operators import boosting, training
from finplan.settings import FEATURES

KEYS = ["department", "region"]


def _split_frame(spark, seed=7):
    """Two made-up series with a known linear signal, plus a constant feature."""
    rng = np.random.default_rng(seed)
    rows = []
    for dept, n in (("D1", 30), ("D2", 18)):
        x = rng.normal(size=(n, len(FEATURES)))
        x[:, 3] = 1.0  # constant within the series: its scale becomes 1
        y = 100 + x @ np.arange(1, len(FEATURES) + 1) + rng.normal(scale=0.1, size=n)
        n_train = int(n * 0.8)
        for i in range(n):
            rows.append((dept, "R", *[float(v) for v in x[i]], float(y[i]), "train" if i < n_train else "test", i))
    cols = KEYS + list(FEATURES) + ["actual_revenue", "split", "pos"]
    return spark.createDataFrame(pd.DataFrame(rows, columns=cols)), pd.DataFrame(rows, columns=cols)


def test_linear_matches_numpy_least_squares(spark):
    split, pdf = _split_frame(spark)
    models = {r["department"]: r for r in training.linear_train(split, KEYS).collect()}
    assert set(models) == {"D1", "D2"}
    for dept, g in pdf.groupby("department"):
        tr = g[g["split"] == "train"]
        x = tr[list(FEATURES)].to_numpy()
        mean, sd = x.mean(axis=0), x.std(axis=0)
        sd[sd == 0] = 1.0
        z = (x - mean) / sd
        y = tr["actual_revenue"].to_numpy()
        beta = np.linalg.lstsq(z - z.mean(axis=0), y - y.mean(), rcond=None)[0]
        m = models[dept]
        assert m["train_rows"] == len(tr)
        assert m["intercept"] == pytest.approx(y.mean(), rel=1e-12)
        np.testing.assert_allclose(m["coefficients"], beta, rtol=1e-6, atol=1e-6)
        assert m["coefficients"][3] == pytest.approx(0.0, abs=1e-9)


def test_nearly_collinear_features_keep_their_digits(spark):
    """The target follows the small difference of two features that otherwise agree."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, len(FEATURES)))
    apart = rng.normal(size=400)
    x[:, 1] = x[:, 0] + 1e-8 * apart
    y = 50 + 3 * apart + x[:, 4]
    frame = pd.DataFrame(x, columns=list(FEATURES)).assign(department="D", region="R", actual_revenue=y, split="train")
    for parts in (1, 5):
        m = training.linear_train(spark.createDataFrame(frame).repartition(parts), KEYS).first()
        fitted = m["intercept"] + (x - np.array(m["means"])) / np.array(m["scales"]) @ np.array(m["coefficients"])
        np.testing.assert_allclose(fitted, y, atol=1e-5)


def test_linear_metrics_score_test_rows(spark):
    split, pdf = _split_frame(spark)
    models = training.linear_train(split, KEYS)
    metrics = {r["department"]: r for r in training.linear_metrics(models, split, KEYS).collect()}
    for dept, m in metrics.items():
        assert m["test_rows"] == int((pdf[(pdf.department == dept)].split == "test").sum())
        assert m["mae"] < 1.0 and m["r2"] > 0.9


def test_stump_by_hand():
    x = np.array([[1.0], [2.0], [3.0], [4.0]])
    y = np.array([0.0, 0.0, 10.0, 10.0])
    base, trees, imp = boosting.fit_trees(x, y, n_trees=1, depth=1, rate=1.0, subsample=1.0,
                                          colsample=1.0, lam=0.0, min_child_weight=1.0)
    assert base == 5.0
    assert trees[0]["feature"] == [0]
    assert trees[0]["threshold"] == [2.5]
    assert trees[0]["leaf"] == [-5.0, 5.0]
    np.testing.assert_allclose(boosting.predict_trees(x, base, trees, depth=1), y)
    assert imp == [1.0]


def test_training_loss_falls_without_sampling():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(80, 5))
    y = 3 * x[:, 0] - 2 * (x[:, 1] > 0) + rng.normal(scale=0.1, size=80)
    losses = []
    for n in (1, 10, 50):
        base, trees, _ = boosting.fit_trees(x, y, n_trees=n, subsample=1.0, colsample=1.0)
        losses.append(float(np.mean((boosting.predict_trees(x, base, trees) - y) ** 2)))
    assert losses[0] > losses[1] > losses[2]


def test_importances_sum_to_one_and_fit_is_seeded():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, len(FEATURES)))
    y = x[:, 0] * 4 + x[:, 5] + rng.normal(scale=0.1, size=60)
    a = boosting.fit_trees(x, y)
    b = boosting.fit_trees(x, y)
    assert sum(a[2]) == pytest.approx(1.0)
    assert a[1] == b[1]


def test_spark_tree_scoring_matches_numpy_walk(spark):
    split, pdf = _split_frame(spark)
    models = boosting.boosted_train(split, KEYS, order=["pos"], n_trees=20)
    scored = (split.join(models, on=KEYS).withColumn("score", boosting.tree_score())
              .select(*KEYS, "pos", "score", "base_score", "trees", *FEATURES).collect())
    for r in scored:
        x = np.array([[r[f] for f in FEATURES]])
        trees = [t.asDict() for t in r["trees"]]
        expected = boosting.predict_trees(x, r["base_score"], trees)[0]
        assert r["score"] == pytest.approx(expected, rel=1e-12, abs=1e-9)


def test_boosted_fit_ignores_row_order(spark):
    split, _ = _split_frame(spark)
    a = boosting.boosted_train(split, KEYS, order=["pos"], n_trees=10).orderBy("department").collect()
    shuffled = split.repartition(7).orderBy(F.rand(11))
    b = boosting.boosted_train(shuffled, KEYS, order=["pos"], n_trees=10).orderBy("department").collect()
    assert [r["trees"] for r in a] == [r["trees"] for r in b]


@pytest.mark.parametrize("size", [1, 3, 17, 50, 1000])
def test_batch_boundaries_do_not_change_models(size):
    """Series cut across Arrow batches at any row fit as if whole."""
    rng = np.random.default_rng(1)
    rows = []
    for k, n in (("a", 40), ("b", 130), ("c", 7), ("d", 55)):
        for i in range(n):
            rows.append([k, "R", *rng.normal(size=len(FEATURES)), float(rng.normal()),
                         "train" if i < 0.8 * n else "test"])
    pdf = pd.DataFrame(rows, columns=KEYS + list(FEATURES) + ["actual_revenue", "split"])
    params = {"n_trees": 5}
    whole = boosting._fit_sorted(pdf, KEYS, list(FEATURES), "actual_revenue", params)
    parts = [pdf.iloc[i:i + size].reset_index(drop=True) for i in range(0, len(pdf), size)]
    got = pd.concat(list(boosting._fit_partition(iter(parts), KEYS, list(FEATURES), "actual_revenue", params)),
                    ignore_index=True)
    assert list(got.department) == list(whole.department)
    assert got.trees.tolist() == whole.trees.tolist()
    assert list(got.train_rows) == list(whole.train_rows)
    assert list(got.test_rows) == list(whole.test_rows)


def test_batched_fit_equals_single_fits():
    rng = np.random.default_rng(0)
    xs, ys = [], []
    for _ in range(6):
        n = int(rng.integers(20, 60))
        x = rng.normal(size=(n, 4))
        xs.append(x)
        ys.append(x[:, 0] * 3 + rng.normal(size=n) * 0.1)
    sid = np.repeat(np.arange(6), [len(y) for y in ys])
    base, trees, imp = boosting.fit_series_batch(np.vstack(xs), np.concatenate(ys), sid, 6, n_trees=15)
    for i in range(6):
        b, t, m = boosting.fit_trees(xs[i], ys[i], n_trees=15)
        assert (b, t, m) == (base[i], trees[i], imp[i])


def test_series_longer_than_a_pass_fit_as_if_whole(monkeypatch):
    """Rows are made up: series shorter and longer than the number of rows that are fitted together."""
    rng = np.random.default_rng(4)
    frame = pd.DataFrame(rng.normal(size=(400, len(FEATURES))).round(1), columns=list(FEATURES))
    frame = frame.assign(department=np.repeat(list("abcde"), [20, 9, 260, 31, 80]), region="R", actual_revenue=rng.normal(size=400),
                         split=np.where(rng.random(400) < 0.8, "train", "test"))
    whole = boosting._fit_sorted(frame, KEYS, list(FEATURES), "actual_revenue", {"n_trees": 6})
    monkeypatch.setattr(boosting, "ROWS_AT_ONCE", 25)
    parts = [frame.iloc[i:i + 10].reset_index(drop=True) for i in range(0, 400, 10)]
    fitted = list(boosting._fit_partition(iter(parts), KEYS, list(FEATURES), "actual_revenue", {"n_trees": 6}))
    assert len(fitted) > 2
    pd.testing.assert_frame_equal(pd.concat(fitted, ignore_index=True), whole.reset_index(drop=True))


def test_rows_are_sorted_once_per_fit(monkeypatch):
    """The number of sorts of all rows does not grow with the number of trees."""
    rng = np.random.default_rng(6)
    x, y = rng.normal(size=(3000, 3)), rng.normal(size=3000)
    sizes = []
    for name in ("argsort", "lexsort"):
        real = getattr(np, name)
        monkeypatch.setattr(np, name, lambda keys, *a, real=real, **k: sizes.append(np.shape(keys)[-1 if isinstance(keys, tuple) else 0]) or real(keys, *a, **k))
    boosting.fit_trees(x, y, n_trees=4)
    assert sum(n > 1000 for n in sizes) == 3


def test_a_series_looks_only_at_the_features_it_draws(monkeypatch):
    """Series of different lengths draw different features; none is summed for a series that may not use it."""
    rng = np.random.default_rng(8)
    x, y, sid = rng.normal(size=(90, 8)), rng.normal(size=90), np.repeat([0, 1, 2], [20, 30, 40])
    real, summed = boosting._running_sums, []
    monkeypatch.setattr(boosting, "_running_sums", lambda values, layout: summed.append(values.size) or real(values, layout))
    boosting.fit_series_batch(x, y, sid, 3, n_trees=5, depth=1, subsample=1.0, colsample=0.5)
    assert sum(summed) == 5 * 90 * 4


@pytest.mark.parametrize("long_node", [1, 10 ** 9])
def test_long_nodes_have_the_same_running_sums(monkeypatch, long_node):
    monkeypatch.setattr(boosting, "LONG_NODE", long_node)
    values, count = np.random.default_rng(9).normal(size=(3, 60)), np.array([0, 7, 40, 0, 13])
    start = np.cumsum(count) - count
    expected = np.concatenate([np.cumsum(values[:, a:a + n], axis=1) for a, n in zip(start, count)], axis=1)
    assert (boosting._running_sums(values.copy(), boosting._padded(start, count)) == expected).all()
