"""Series features, splits, exact sums and ranks, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from finplan.operators.reports import budget_variance
from finplan.operators.sequence import add_lags_and_means
from finplan.operators.training import chronological_split

KEYS = ["department", "region"]
ORDER = ["period", "actual_revenue"]


@pytest.fixture(scope="module")
def series():
    """One long series with many rows a month and gaps between months, a short one, and rows of none."""
    rng = np.random.default_rng(5)
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(60) if m % 7]
    rows = [("Surgery", "North", months[i], float(v) / 100)
            for i, v in zip(rng.integers(0, len(months), 900), rng.integers(0, 10**6, 900))]
    rows += [("Surgery", "South", months[i], float(i)) for i in range(5)]
    rows += [(None, "North", months[i % 9], 1.0) for i in range(40)]
    return pd.DataFrame(rows, columns=[*KEYS, *ORDER])


@pytest.mark.parametrize("block_rows", [12, 50, 10_000])
def test_lags_and_means_equal_pandas_for_any_block_length(spark, series, block_rows):
    got = add_lags_and_means(spark.createDataFrame(series), KEYS, ORDER, block_rows=block_rows).toPandas()
    assert len(got) == len(series)
    assert got[got.department.isna()][["rolling_3m_avg", "rolling_12m_avg", "lag_1m", "lag_12m"]].isna().all(None)
    got = got.dropna(subset=["department"]).sort_values([*KEYS, *ORDER, "lag_1m"], na_position="first")
    want = series.dropna().sort_values([*KEYS, *ORDER])
    groups = want.groupby(KEYS).actual_revenue
    for k, name in ((3, "rolling_3m_avg"), (12, "rolling_12m_avg")):
        means = []
        for _, values in groups:
            numbers = values.tolist()
            trailing = [numbers[max(0, i + 1 - k):i + 1] for i in range(len(numbers))]
            means += [sum(t) / len(t) for t in trailing]
        np.testing.assert_allclose(got[name], means, atol=0.0051)
    for k in (1, 12):
        np.testing.assert_array_equal(got[f"lag_{k}m"].astype(float), groups.shift(k))


def test_split_puts_the_first_four_fifths_in_training(spark, series):
    rows = spark.createDataFrame(series.dropna())
    split = chronological_split(rows, KEYS, ORDER)
    counts = {(r.region, r.split): (r.n, r.first, r.last) for r in split.groupBy("region", "split").agg(
        F.count("*").alias("n"), F.min("period").alias("first"), F.max("period").alias("last")).collect()}
    assert {k: v[0] for k, v in counts.items()} == {
        ("North", "train"): 720, ("North", "test"): 180, ("South", "train"): 4, ("South", "test"): 1}
    assert counts["North", "train"][2] <= counts["North", "test"][1]


def test_large_cells_are_summed_exactly(spark):
    month = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(month, "Surgery", 1e20, 0.1)] * 3 + [(month, "Surgery", -3e20, 0.2)],
                                 "period date, department string, actual_revenue double, budget_revenue double")
    row = budget_variance(rows).first()
    assert (row.actual_revenue, row.budget_revenue) == (0.0, 0.5)


def test_row_features_are_not_shuffled(spark):
    """What a row gives by itself is worked out after the last shuffle."""
    from finplan.operators.features import clean_features

    upload = spark.createDataFrame([("2024-01", "D", "R", "1", "2")], "period string, department string, region string, actual_revenue string, budget_revenue string")
    plan = clean_features(upload).select("budget_flag", "lag_1m")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("AS budget_flag") < plan.index("Exchange")
