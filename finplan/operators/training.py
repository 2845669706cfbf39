"""Training rows, the chronological split, feature scaling and linear models.

Linear least squares runs on QR factors: each task reduces the standardised rows
of a series to a small triangle, and the triangles of all tasks are stacked and
reduced again.  No series is ever gathered into one task, and nearly collinear
features keep all their digits, which sums of products would halve.

The models keep the planning rules' known behaviour: the rolling means include
the row being predicted, so hold-out metrics are optimistic; models are fitted
on the leading 80% of a series and are not refitted on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.workers import ship_package

from finplan.functions.rounding import round_even
from finplan.operators.reports import usable
from finplan.operators.sequence import add_positions, keys_present
from finplan.settings import (
    FEATURES,
    LINEAR_MODEL,
    MIN_TRAIN_ROWS,
    SERIES_KEYS,
    TARGET,
    TRAIN_FRACTION,
)


def with_row_counts(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the number of rows of each row's series; rows with a null key go."""
    return rows.join(rows.groupBy(*keys).agg(F.count("*").alias(name)), on=list(keys)).select(*rows.columns, name)


def usable_rows(clean: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows of a series whose eight features and target are non-null."""
    return clean.where(keys_present(keys) & usable())


def training_rows(clean: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                  min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Usable rows of series with at least ``min_rows`` of them.

    A row is usable when the eight features and the target are non-null.
    ``usable_rows`` is the series' count of such rows.
    """
    return with_row_counts(usable_rows(clean, keys), keys, "usable_rows").where(F.col("usable_rows") >= min_rows)


def chronological_split(rows: DataFrame, keys: Sequence[str], order: Sequence,
                        fraction: float = TRAIN_FRACTION, min_rows: int = 1, monthly: bool = False) -> DataFrame:
    """Mark the first ``floor(fraction * n)`` rows of each series ``train``, the rest ``test``.

    Series with fewer than ``min_rows`` rows and rows with a null key go.  Rows
    are counted and numbered in one shuffle.  ``monthly`` is that of
    :func:`finplan.operators.sequence.add_positions`.
    """
    cut = F.floor(F.col("_n") * fraction)
    return (add_positions(rows, keys, order, size="_n", monthly=monthly).where(F.col("_n") >= min_rows)
            .withColumn("split", F.when(F.col("_pos") <= cut, "train").otherwise("test"))
            .drop("_pos", "_n"))


def feature_scaling(split: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                    features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Per series, arrays of the train rows' feature means and scales.

    The scale is the population standard deviation, or 1 when that is 0.
    Also returns the train mean of the target and the train and test counts.
    """
    aggs = [F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows")]
    train = F.col("split") == "train"
    for i, f in enumerate(features):
        x = F.when(train, F.col(f).cast("double"))
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    aggs.append(F.avg(F.when(train, F.col(target))).alias("target_mean"))
    agg = split.groupBy(*keys).agg(*aggs).where(F.col("train_rows") > 0)
    scale = [F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}")) for i in range(len(features))]
    return agg.select(
        *keys, "train_rows", "test_rows", "target_mean",
        F.array(*[F.col(f"_m{i}") for i in range(len(features))]).alias("means"),
        F.array(*scale).alias("scales"),
    )


def scaling_long(scaling: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                 features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per (series, feature) with its mean and scale."""
    names = F.array(*[F.lit(f) for f in features])
    zipped = F.arrays_zip(names.alias("feature"), F.col("means").alias("mean"), F.col("scales").alias("scale"))
    return scaling.select(*keys, F.inline(zipped))


def standardised(features: Sequence[str] = FEATURES) -> list[Column]:
    """``(x - mean) / scale`` per feature, reading the ``means``/``scales`` arrays."""
    return [(F.col(f).cast("double") - F.col("means")[i]) / F.col("scales")[i] for i, f in enumerate(features)]


def linear_score(features: Sequence[str] = FEATURES) -> Column:
    """``intercept + sum(coefficient * standardised feature)``, unrounded."""
    total = F.col("intercept")
    for i, z in enumerate(standardised(features)):
        total = total + F.col("coefficients")[i] * z
    return total


# Series whose triangles a task holds at a time.
SERIES_AT_ONCE = 100_000

def _reduced(rows: np.ndarray) -> np.ndarray:
    """A triangle with the same products of columns as the rows, from their QR factorisation; few rows stay as they are."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def _factor_batches(batches: Iterator[pd.DataFrame], keys: Sequence[str], width: int) -> Iterator[pd.DataFrame]:
    """One triangle per series of the task's rows; those of many series are passed on when memory asks for it."""
    held: dict[tuple, np.ndarray] = {}

    def told() -> pd.DataFrame:
        out = pd.DataFrame(list(held), columns=list(keys))
        out["factor"] = [_reduced(rows).ravel().tolist() for rows in held.values()]
        return out

    for pdf in batches:
        values = np.column_stack([pdf[f"_v{i}"].to_numpy(dtype=float) for i in range(width)])
        for key, at in pdf.groupby(list(keys), sort=False).indices.items():
            key = key if isinstance(key, tuple) else (key,)
            rows = values[at]
            held[key] = _reduced(np.vstack([held[key], rows]) if key in held else rows)
        if len(held) > SERIES_AT_ONCE:
            yield told()
            held = {}
    if held:
        yield told()


def _solve_rows(batches: Iterator[pd.DataFrame], p: int) -> Iterator[pd.DataFrame]:
    """Minimum-norm least squares of each series from its stacked triangles."""
    for pdf in batches:
        coefs = []
        for factors, n in zip(pdf["_factors"], pdf["train_rows"]):
            rows = _reduced(np.concatenate([np.asarray(f, dtype=float) for f in factors]).reshape(-1, p + 1))
            coefs.append(np.linalg.lstsq(rows[:, :p], rows[:, p], rcond=np.finfo(float).eps * max(n, p))[0].tolist())
        out = pdf.drop(columns="_factors")
        out["coefficients"] = coefs
        yield out


def linear_train(split: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                 features: Sequence[str] = FEATURES, target: str = TARGET,
                 scaling: DataFrame | None = None) -> DataFrame:
    """Fit one least-squares model per series on its standardised train rows.

    Returns the model table: keys, ``model``, ``train_rows``, ``test_rows``,
    ``intercept`` (the train mean of the target), ``coefficients`` (the
    minimum-norm least-squares solution), ``means`` and ``scales``.
    """
    keys = list(keys)
    p = len(features)
    scaling = feature_scaling(split, keys, features, target) if scaling is None else scaling
    train = split.where(F.col("split") == "train").join(scaling, on=keys, how="inner")
    columns = [*standardised(features), F.col(target) - F.col("target_mean")]
    values = train.select(*keys, *[c.alias(f"_v{i}") for i, c in enumerate(columns)])
    key_fields = [split.schema[k] for k in keys]
    ship_package()
    factors = values.mapInPandas(lambda it: _factor_batches(it, keys, p + 1),
                                 T.StructType([*key_fields, T.StructField("factor", T.ArrayType(T.DoubleType()))]))
    # At most a few triangles of each task meet here, however many rows a series has.
    systems = factors.groupBy(*keys).agg(F.collect_list("factor").alias("_factors")).join(scaling, on=keys, how="inner")
    kept = ["train_rows", "test_rows", "target_mean", "means", "scales"]
    schema = T.StructType([*key_fields, *[systems.schema[c] for c in kept], T.StructField("coefficients", T.ArrayType(T.DoubleType()))])
    solved = systems.select(*keys, *kept, "_factors").mapInPandas(lambda it: _solve_rows(it, p), schema)
    return solved.select(
        *keys, F.lit(LINEAR_MODEL).alias("model"),
        F.col("train_rows").cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint").alias("test_rows"),
        F.col("target_mean").alias("intercept"), "coefficients", "means", "scales",
    )


def holdout_metrics(scored: DataFrame, keys: Sequence[str], target: str = TARGET,
                    prediction: str = "_p") -> DataFrame:
    """MAE, RMSE and R² per series over scored test rows.

    R² is ``1 - SSE / SST`` with SST about the test mean; with SST 0 it is 1
    for a perfect fit and 0 otherwise.
    """
    err = F.col(target) - F.col(prediction)
    agg = scored.groupBy(*keys).agg(
        F.avg(F.abs(err)).alias("_mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(target) * F.count(target)).alias("_sst"),
    )
    r2 = (F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
          .otherwise(1.0 - F.try_divide(F.col("_sse"), F.col("_sst"))))
    return agg.select(*keys, round_even("_mae").alias("mae"), round_even(F.sqrt("_mse")).alias("rmse"),
                      round_even(r2, 4).alias("r2"))


def linear_metrics(models: DataFrame, split: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                   features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Hold-out error of each series' linear model on its test rows."""
    keys = list(keys)
    test = split.where(F.col("split") == "test").join(models, on=keys, how="inner")
    scored = test.withColumn("_p", linear_score(features))
    metrics = holdout_metrics(scored, keys, target)
    return models.select(*keys, "model", "train_rows", "test_rows").join(metrics, on=keys, how="inner").select(
        *keys, "model", "mae", "rmse", "r2", "train_rows", "test_rows")


def top_series(metrics: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 10) -> DataFrame:
    """The ``n`` series with the highest R², ties by key ascending."""
    return metrics.orderBy(F.col("r2").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]).limit(n)
