"""Gradient-boosted regression trees per series.

Series are hash-partitioned by key and sorted inside each partition, then
fitted with NumPy in a ``mapInPandas`` pass: squared loss, exact greedy
splits, ``lambda`` L2 regularisation, minimum child weight, per-tree row and
column sampling, and the training mean as base score, after Chen and
Guestrin, "XGBoost: A Scalable Tree Boosting System" (KDD 2016).  Many series
are grown together, level by level, in a few array operations; every series
has the draws of its own seeded sampler and its own running sums, so a model
depends only on its series' rows and not on which series are fitted with it.

Trees are stored in a complete binary layout of depth ``D``: internal node
``i`` has children ``2i+1`` and ``2i+2``; ``feature[i] = -1`` marks a node
that does not split (rows go left); leaf ``j`` is node ``2^D - 1 + j``.  That
layout lets Spark score rows with a built-in higher-order expression, with no
Python in the scoring path.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.workers import python_partitions, ship_package

from finplan.settings import (
    BOOST_COLSAMPLE,
    BOOST_DEPTH,
    BOOST_LAMBDA,
    BOOST_MIN_CHILD_WEIGHT,
    BOOST_RATE,
    BOOST_SEED,
    BOOST_SUBSAMPLE,
    BOOST_TREES,
    BOOSTED_MODEL,
    FEATURES,
    SERIES_KEYS,
    TARGET,
)

# Rows that are fitted together at least, if the partition has so many.
ROWS_AT_ONCE = 40_000

# Mean number of rows from which nodes are summed one by one.
LONG_NODE = 500

# List entries whose gains are worked out together at most, so that they stay in the processor's cache.
ENTRIES_AT_ONCE = 50_000

TREE_TYPE = T.StructType([
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("leaf", T.ArrayType(T.DoubleType())),
])


def _walk(x: np.ndarray, sid: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int) -> np.ndarray:
    """Leaf index of every row in its series' tree (same rule as the Spark scoring expression)."""
    node = np.zeros(x.shape[0], dtype=np.int64)
    rows = np.arange(x.shape[0])
    for _ in range(depth):
        f = feature[sid, node]
        go_right = (f >= 0) & (x[rows, np.maximum(f, 0)] >= threshold[sid, node])
        node = 2 * node + 1 + go_right
    return node - (2 ** depth - 1)


def _padded(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray | None, np.ndarray | None, list[tuple[int, int, int]]]:
    """A layout in which nodes of about equal size lie side by side, so that their sums run in step.

    Nodes of one power-of-two size class form a block with a row per place in the node and a column per node.  Returns
    which row every slot holds (a neighbour's where a node is shorter), every row's slot, and each block's first
    slot, length and number of nodes.  Long nodes stay where they are, each a block of its own, and no slots are given.
    """
    filled = np.flatnonzero(count)
    if count.sum() > LONG_NODE * len(filled):
        return None, None, [(start[k], count[k], 1) for k in filled]
    rows, blocks, first = [], [], 0
    slots = np.empty(count.sum(), dtype=np.int64)
    size_class = np.where(count > 0, np.ceil(np.log2(np.maximum(count, 1))), -1).astype(np.int64)
    for c in np.unique(size_class[size_class >= 0]):
        nodes = np.flatnonzero(size_class == c)
        place = np.arange(count[nodes].max())[:, None]
        held = start[nodes] + place
        own = place < count[nodes]
        slots[held[own]] = first + np.flatnonzero(own)
        rows.append(np.minimum(held, len(slots) - 1).ravel())
        blocks.append((first, *held.shape))
        first += held.size
    return np.concatenate(rows), slots, blocks


def _running_sums(values: np.ndarray, layout: tuple) -> np.ndarray:
    """Running sums of every row of ``values`` down each node, from its own entries alone and in order; may overwrite them."""
    rows, slots, blocks = layout
    padded = values if slots is None else values.take(rows, axis=1)
    for first, length, nodes in blocks:
        block = padded[:, first:first + length * nodes].reshape(len(values), length, nodes)
        if length > 8 * nodes:
            np.cumsum(block, axis=1, out=block)
        else:
            for i in range(1, length):
                block[:, i] += block[:, i - 1]
    return padded if slots is None else padded.take(slots, axis=1)


def _grow_level_wise(x, order, rank, residual, sid, drawn, columns, depth, rate, lam, mcw):
    """Grow one tree per series, level by level, on the drawn rows.

    ``x`` has a row per feature.  ``order`` lists the rows by series and value
    for every feature, ``rank`` their values' ranks.  ``columns`` names the
    features each series may use, ascending; only their lists are looked at, the
    first ones of all series side by side, then the second ones and so on.  Each
    split parts these lists in two without changing their order, so rows are
    sorted once per fit and not once per node.  Running sums of the residual down
    each node's stretch give every candidate split's gain for all series at once.
    Rows of nodes that stay whole leave the lists.

    Also returns the leaf index of every row, drawn or not.
    """
    n_series, n_cols = columns.shape
    p, n = x.shape
    feature = np.full((n_series, 2 ** depth - 1), -1, dtype=np.int64)
    threshold = np.zeros(feature.shape)
    gain_sum = np.zeros((n_series, p))
    gain_cnt = np.zeros((n_series, p))
    sampled = np.flatnonzero(drawn)
    listed = columns.T.take(sid, axis=1) * n + np.arange(n)
    orders = order.take(listed)
    kept = np.flatnonzero(drawn.take(orders))
    orders = orders.take(kept).reshape(n_cols, len(sampled))
    ranks = rank.take(listed.take(kept)).reshape(orders.shape)
    live, node = sampled, sid
    leaf_of = np.zeros(n, dtype=np.int64)
    # Nodes are numbered by series, then by the turns taken, the last one counting most; ``place`` is their place in the level.
    place = np.zeros(1, dtype=np.int64)
    for level in range(depth):
        total_nodes = n_series * len(place)
        own = node[live]
        split_f = np.full(total_nodes, -1, dtype=np.int64)
        split_t = np.zeros(total_nodes)
        if len(live):
            cnt = np.bincount(own, minlength=total_nodes)
            tot = np.bincount(own, weights=residual[live], minlength=total_nodes)
            start = np.cumsum(cnt) - cnt
            seg = np.repeat(np.arange(total_nodes), cnt)
            hl = np.arange(1, len(live) + 1) - start[seg]
            hr = cnt[seg] - hl
            all_sum = tot[seg]
            whole = (tot * tot / np.maximum(cnt + lam, 1.0))[seg]
            left_size, right_size = hl + lam, np.where(hr > 0, hr + lam, 1.0)
            layout = _padded(start, cnt)
            scores = np.empty(orders.shape)
            at_once = max(1, ENTRIES_AT_ONCE // len(live))
            for first in range(0, n_cols, at_once):
                some = slice(first, first + at_once)
                gl = _running_sums(residual.take(orders[some]), layout)
                gr = all_sum - gl
                gl *= gl
                gl /= left_size
                gr *= gr
                gr /= right_size
                np.add(gl, gr, out=scores[some])
                # Equal values cannot be parted; a gain of 0 or less is never taken.
                scores[some, :-1] *= ranks[some, 1:] != ranks[some, :-1]
            # Best split per node: the first maximum in position-then-column order.
            row_best = scores.max(axis=0) - whole
            row_best *= (hl >= mcw) & (hr >= mcw) & (hr > 0)
            node_best = np.zeros(total_nodes)
            filled = np.flatnonzero(cnt)
            node_best[filled] = np.maximum.reduceat(row_best, start[filled])
            hits = np.flatnonzero((row_best == node_best[seg]) & (row_best > 1e-12))
            splits, at = np.unique(seg[hits], return_index=True)
            r = hits[at]
            best = (scores[:, r] - whole[r]).argmax(axis=0)
            s_of, k_of = splits % n_series, place[splits // n_series]
            c = columns[s_of, best]
            lo, hi = x[c, orders[best, r]], x[c, orders[best, np.minimum(r + 1, len(live) - 1)]]
            thr = lo + (hi - lo) / 2.0
            bad = ~((lo < thr) & (thr <= hi))
            thr[bad] = hi[bad]
            split_f[splits], split_t[splits] = c, thr
            feature[s_of, len(place) - 1 + k_of] = c
            threshold[s_of, len(place) - 1 + k_of] = thr
            in_order = np.lexsort((k_of, s_of))
            np.add.at(gain_sum, (s_of[in_order], c[in_order]), node_best[splits[in_order]])
            np.add.at(gain_cnt, (s_of, c), 1.0)
        f = split_f[node]
        go_right = (f >= 0) & (x.ravel()[np.maximum(f, 0) * n + np.arange(n)] >= split_t[node])
        leaf_of = 2 * leaf_of + go_right
        if level + 1 < depth and len(live):
            right = go_right.take(orders)
            left = (split_f >= 0)[seg] > right
            kept = np.concatenate([np.flatnonzero(side).reshape(n_cols, -1) for side in (left, right)], axis=1)
            orders, ranks = orders.take(kept), ranks.take(kept)
            live = live[split_f[own] >= 0]
        node = node + total_nodes * go_right
        place = np.concatenate([2 * place, 2 * place + 1])
    leaves = 2 ** depth
    gleaf = sid[sampled] * leaves + leaf_of[sampled]
    cnt = np.bincount(gleaf, minlength=n_series * leaves)
    tot = np.bincount(gleaf, weights=residual[sampled], minlength=n_series * leaves)
    leaf = (rate * tot / (cnt + lam)).reshape(n_series, leaves)
    return feature, threshold, leaf, gain_sum, gain_cnt, leaf_of


def fit_series_batch(x: np.ndarray, y: np.ndarray, sid: np.ndarray, n_series: int,
                     n_trees: int = BOOST_TREES, depth: int = BOOST_DEPTH, rate: float = BOOST_RATE,
                     subsample: float = BOOST_SUBSAMPLE, colsample: float = BOOST_COLSAMPLE,
                     lam: float = BOOST_LAMBDA, min_child_weight: float = BOOST_MIN_CHILD_WEIGHT,
                     seed: int = BOOST_SEED):
    """Fit boosted trees for several series at once.

    ``sid`` numbers each row's series (0 .. n_series - 1); rows of a series
    must be contiguous and in series order.  Every series draws its row and
    column samples from a generator seeded with ``seed``, so its model is the
    one it would get alone; series of equal length share their draws.  Returns
    per-series base scores, a list of per-series tree lists, and per-series
    importances (mean split gain per feature, normalised to sum to 1; all 0
    without a split).

    A node that does not split sends its rows to its leftmost leaf, so every
    row lands on the leaf that holds its node's value.
    """
    n, p = x.shape
    sizes = np.bincount(sid, minlength=n_series)
    base = np.bincount(sid, weights=y, minlength=n_series) / np.maximum(sizes, 1)
    pred = base[sid]
    n_cols = max(1, int(colsample * p))
    x = np.ascontiguousarray(x.T)
    # Dense rank of every value per feature: ties share a rank.
    rank = [np.unique(column, return_inverse=True)[1].astype(np.int32) for column in x]
    order = np.stack([np.lexsort((r, sid)) for r in rank])
    rank = np.stack([r[o] for r, o in zip(rank, order)])
    lengths, length_of = np.unique(sizes, return_inverse=True)
    rngs = [np.random.default_rng(seed) for _ in lengths]
    gain_sum = np.zeros((n_series, p))
    gain_cnt = np.zeros((n_series, p))
    trees: list[list[dict]] = [[] for _ in range(n_series)]
    for _ in range(n_trees):
        draws, columns = [], np.zeros((len(lengths), n_cols), dtype=np.int64)
        for i, rng in enumerate(rngs):
            draws.append(rng.random(lengths[i]) < subsample)
            columns[i] = np.sort(rng.choice(p, size=n_cols, replace=False))
        drawn = np.concatenate([draws[i] for i in length_of]) if n else np.zeros(0, dtype=bool)
        feature, threshold, leaf, gs, gc, leaf_of = _grow_level_wise(
            x, order, rank, y - pred, sid, drawn, columns[length_of], depth, rate, lam, min_child_weight)
        gain_sum += gs
        gain_cnt += gc
        pred = pred + leaf[sid, leaf_of]
        f_list, t_list, l_list = feature.tolist(), threshold.tolist(), leaf.tolist()
        for s in range(n_series):
            trees[s].append({"feature": f_list[s], "threshold": t_list[s], "leaf": l_list[s]})
    mean_gain = np.divide(gain_sum, gain_cnt, out=np.zeros_like(gain_sum), where=gain_cnt > 0)
    totals = mean_gain.sum(axis=1, keepdims=True)
    importances = np.divide(mean_gain, totals, out=np.zeros_like(mean_gain), where=totals > 0)
    return base.tolist(), trees, importances.tolist()


def fit_trees(x: np.ndarray, y: np.ndarray, **params):
    """Fit boosted trees to one series; returns (base, trees, importances)."""
    base, trees, imp = fit_series_batch(x, y, np.zeros(len(y), dtype=np.int64), 1, **params)
    return base[0], trees[0], imp[0]


def predict_trees(x: np.ndarray, base: float, trees: list[dict], depth: int = BOOST_DEPTH) -> np.ndarray:
    """Score rows with one series' trees (same result as :func:`tree_score`)."""
    pred = np.full(x.shape[0], float(base))
    sid = np.zeros(x.shape[0], dtype=np.int64)
    for t in trees:
        leaf = np.asarray(t["leaf"])[None, :]
        idx = _walk(x, sid, np.asarray(t["feature"])[None, :], np.asarray(t["threshold"])[None, :], depth)
        pred = pred + leaf[0, idx]
    return pred


def _series_ids(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Number consecutive runs of equal keys 0, 1, 2, ... (rows sorted by key)."""
    tuples = list(zip(*(pdf[k].tolist() for k in keys)))
    change = np.fromiter((i == 0 or tuples[i] != tuples[i - 1] for i in range(len(tuples))),
                         dtype=bool, count=len(tuples))
    return np.cumsum(change) - 1


def _fit_sorted(pdf: pd.DataFrame, keys, features, target, params) -> pd.DataFrame:
    """Fit every series of a key-sorted frame together; one model row per series."""
    sid_all = _series_ids(pdf, keys)
    is_train = (pdf["split"] == "train").to_numpy()
    firsts = np.flatnonzero(np.r_[True, sid_all[1:] != sid_all[:-1]])
    n_series = len(firsts)
    train_counts = np.bincount(sid_all[is_train], minlength=n_series)
    test_counts = np.bincount(sid_all[~is_train], minlength=n_series)
    x = pdf.loc[is_train, list(features)].to_numpy(dtype=float)
    y = pdf.loc[is_train, target].to_numpy(dtype=float)
    base, trees, imp = fit_series_batch(x, y, sid_all[is_train], n_series, **params)
    out = pdf.iloc[firsts][list(keys)].reset_index(drop=True)
    out["train_rows"] = train_counts
    out["test_rows"] = test_counts
    out["base_score"] = base
    out["importances"] = imp
    out["trees"] = trees
    out = out[out["train_rows"] > 0]
    if len(out):
        first = (np.cumsum(train_counts) - train_counts)[train_counts > 0]
        return out.assign(target_min=np.minimum.reduceat(y, first), target_max=np.maximum.reduceat(y, first))
    return out.assign(target_min=0.0, target_max=0.0)


def _fit_partition(batches, keys, features, target, params):
    """Fit the series of a partition whose rows arrive sorted by key.

    Arrow batches are small and cut series at arbitrary rows.  They are joined
    until they hold many rows, so that one pass fits many series, and the last
    series is held back until its key changes.  A series longer than that is
    joined anew only when the rows held have doubled.
    """
    pending: list[pd.DataFrame] = []
    held, due = 0, ROWS_AT_ONCE
    for pdf in batches:
        if pdf.empty:
            continue
        pending.append(pdf)
        held += len(pdf)
        if held >= due:
            joined = pd.concat(pending, ignore_index=True)
            sid = _series_ids(joined, keys)
            last = sid == sid[-1]
            if not last.all():
                yield _fit_sorted(joined[~last], keys, features, target, params)
            pending = [joined[last]]
            held = len(pending[0])
            due = max(ROWS_AT_ONCE, 2 * held)
    if pending:
        yield _fit_sorted(pd.concat(pending, ignore_index=True), keys, features, target, params)


def boosted_train(split: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: Sequence[str] = (),
                  features: Sequence[str] = FEATURES, target: str = TARGET, **params) -> DataFrame:
    """Fit boosted trees per series on its train rows; returns the model table.

    Rows are hash-partitioned by series and sorted by series, then ``order``,
    features and target, so each series' rows reach NumPy in one fixed order
    and a model depends only on its own rows.  Many series are fitted in one
    vectorised call (:func:`fit_series_batch`).  ``params`` override the tree
    parameters.  Series keys must be non-null.
    """
    keys = list(keys)
    features = list(features)
    order_cols = [c for c in order if c not in keys]
    cols = list(dict.fromkeys(keys + order_cols + features + [target, "split"]))
    rows = split.select(*cols)
    key_fields = [rows.schema[k] for k in keys]
    schema = T.StructType(key_fields + [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("base_score", T.DoubleType()),
        T.StructField("importances", T.ArrayType(T.DoubleType())),
        T.StructField("trees", T.ArrayType(TREE_TYPE)),
        T.StructField("target_min", T.DoubleType()),
        T.StructField("target_max", T.DoubleType()),
    ])
    sort_cols = [F.col(c).asc_nulls_last() for c in dict.fromkeys(keys + order_cols + features + [target])]
    ship_package()
    ordered = (rows.repartition(python_partitions(rows), *keys).sortWithinPartitions(*sort_cols)
               .select(*keys, *features, target, "split"))
    fitted = ordered.mapInPandas(lambda it: _fit_partition(it, keys, features, target, params), schema)
    return fitted.select(*keys, F.lit(BOOSTED_MODEL).alias("model"), "train_rows", "test_rows",
                         "base_score", "importances", "trees", "target_min", "target_max")


def tree_score(features: Sequence[str] = FEATURES, depth: int = BOOST_DEPTH) -> Column:
    """Spark expression: ``base_score`` plus every tree's leaf for the row's features.

    Walks each tree ``depth`` levels with a built-in ``aggregate``; reads the
    model columns ``base_score`` and ``trees`` of the same row.
    """
    x = "array(" + ", ".join(f"CAST(`{f}` AS DOUBLE)" for f in features) + ")"
    leaves = 2 ** depth - 1
    walk = (f"aggregate(sequence(1, {depth}), 0, (i, _) -> 2 * i + 1 + "
            f"IF(t.feature[i] < 0, 0, IF(xs[t.feature[i]] >= t.threshold[i], 1, 0)))")
    score = f"aggregate(trees, base_score, (acc, t) -> acc + t.leaf[{walk} - {leaves}])"
    # Bind the feature array once per row, then walk every tree over it.
    return F.expr(f"aggregate(array({x}), CAST(NULL AS DOUBLE), (_, xs) -> {score})")


def bounded_score(features: Sequence[str] = FEATURES) -> Column:
    """The trees' score held within the range of the targets the series was trained on.

    The sum of many shrunken trees can overshoot that range slightly.
    """
    return F.greatest(F.col("target_min"), F.least(F.col("target_max"), tree_score(features)))


def boosted_metrics(models: DataFrame, split: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                    features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Hold-out error of each series' boosted model on its test rows."""
    from finplan.operators.training import holdout_metrics

    keys = list(keys)
    test = split.where(F.col("split") == "test").join(models, on=keys, how="inner")
    scored = test.withColumn("_p", bounded_score(features))
    metrics = holdout_metrics(scored, keys, target)
    return models.select(*keys, "model", "train_rows", "test_rows").join(metrics, on=keys, how="inner").select(
        *keys, "model", "mae", "rmse", "r2", "train_rows", "test_rows")


def boosted_forecast(future: DataFrame, models: DataFrame, state: DataFrame,
                     keys: Sequence[str] = SERIES_KEYS, features: Sequence[str] = FEATURES) -> DataFrame:
    """Score future rows with each series' trees; one row per series month."""
    from finplan.operators.forecasting import banded

    keys = list(keys)
    scored = future.join(models, on=keys, how="inner").withColumn("_p", bounded_score(features))
    return banded(scored, keys, state, BOOSTED_MODEL)


def feature_importance(models: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean importance of each feature over all models, one row per feature."""
    names = F.array(*[F.lit(f) for f in features])
    pairs = models.select(F.inline(F.arrays_zip(names.alias("feature"), F.col("importances").alias("imp"))))
    return pairs.groupBy("feature").agg(F.avg("imp").alias("avg_importance"))
