"""The budget outlook against plain sums of its stored forecasts and the budget lines."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from finplan.operators.features import add_series_features
from finplan.operators.training import chronological_split
from finplan.plans import outlook
from finplan.settings import SERIES_KEYS


def test_outlook_sums_forecasts_and_budgets(spark, scratch_dir):
    months = [f"{y}-{m:02d}" for y in (2022, 2023, 2024, 2025) for m in range(1, 13)]
    actuals = [(i, p, "D", r, None if i % 17 == 3 else 1000.0 + 10 * i + 50 * (i % 12), 1.0, 1, None)
               for r in ("R", "S") for i, p in enumerate(months[:-1] if r == "S" else months)]
    budget = [("2026-01", "D", "R", 900.0), ("2026-01", "D", "R", 100.5), ("2026-01", "D", "S", None),
              ("2026-02", "D", "R", float("nan")), ("2026-02", "D", "S", 10.0), ("2025-12", "D", "S", 7.0)]
    a = spark.createDataFrame(actuals, "entry_id long, period string, department string, region string, actual_revenue double, "
                                       "cost double, transactions long, loaded_at timestamp_ntz")
    b = spark.createDataFrame(budget, "period string, department string, region string, budget_revenue double")
    got = {r["period"]: r for r in outlook.budget_outlook(a, b, f"{scratch_dir}/run", dt.date(2025, 12, 31)).collect()}
    series = {(r["forecast_period"], r["region"]): r["forecast"] for r in spark.read.parquet(f"{scratch_dir}/run/forecasts").collect()}
    assert len(series) == 24 and min(series)[0] == "2025-12"
    want: dict = defaultdict(lambda: [0.0, 0.0])
    approved = {("2026-01", "R"): 1000.5, ("2026-02", "S"): 10.0}
    for key, forecast in series.items():
        if key[0] > "2025-12":
            want[dt.date.fromisoformat(f"{key[0]}-01")][0] += forecast
            want[dt.date.fromisoformat(f"{key[0]}-01")][1] += approved.get(key, forecast)
    assert got.keys() == want.keys()
    for period, (forecast, budgeted) in want.items():
        row = got[period]
        assert (row["forecast_revenue"], row["budget_revenue"]) == (pytest.approx(forecast), pytest.approx(budgeted))
        assert row["flag"] == ("OVER" if row["variance_pct"] > 10 else "UNDER" if row["variance_pct"] < -10 else "OK")


def test_monthly_series_are_numbered_in_one_window(spark):
    """Made-up rows with a gap and double months: the features equal those of the general numbering, with fewer shuffles."""
    rows = [(i, f"{2022 + m // 12}-{m % 12 + 1:02d}", "D", r, 100.0 * m + i, 1.0) for r in "QR" for m in range(30) if m != 7 for i in range(2)]
    actuals = spark.createDataFrame(rows, "entry_id long, period string, department string, region string, actual_revenue double, cost double")
    series = outlook.monthly_series(actuals, 2022)
    assert series._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    bare = series.drop("rolling_3m_avg", "rolling_12m_avg", "lag_1m", "lag_12m")
    general = add_series_features(bare, SERIES_KEYS, ["period"]).select(*series.columns)
    assert series.exceptAll(general).isEmpty() and series.count() == general.count() == 58

    def split(monthly):
        return chronological_split(series, SERIES_KEYS, ["period"], monthly=monthly)

    assert split(True).exceptAll(split(False)).isEmpty() and split(True).where("split = 'train'").count() == 46
