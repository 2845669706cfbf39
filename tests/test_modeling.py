"""The modelling chain's stored tables and the order of rows within a series."""

from __future__ import annotations

import datetime as dt

from finplan.operators import forecasting
from finplan.operators.sequence import add_positions
from finplan.plans.modeling import SeriesModels
from finplan.settings import FEATURES


def test_stored_tables_keep_only_what_models_need(spark, scratch_dir):
    rows = [("D", "R", dt.date(2020 + m // 12, m % 12 + 1, 1), float(m), *[float(m)] * len(FEATURES), "long text", m) for m in range(20)]
    clean = spark.createDataFrame(rows, ["department", "region", "period", "actual_revenue", *FEATURES, "memo", "other"])
    suite = SeriesModels(clean, ["department", "region"], ["period"], folder=f"{scratch_dir}/tables", extra=["other"])
    needed = {"department", "region", "period", "actual_revenue", *FEATURES, "other"}
    assert set(suite.clean.columns) == needed
    assert needed | {"split"} == set(suite.split.columns)
    assert suite.split.where("split = 'train'").count() == 16
    assert SeriesModels(clean, ["department", "region"], ["period"], min_rows=21).split.count() == 0


def test_place_sorts_rows_as_their_order_does(spark):
    month = dt.date(2024, 1, 1)
    rows = [("A", month, 2.0, "x"), ("A", month, 1.0, None), ("A", month, 1.0, "b"), ("A", month, 1.0, "b"),
            ("A", dt.date(2024, 2, 1), 0.5, "z"), (None, month, 3.0, "n"), (None, month, 2.0, "n")]
    df = spark.createDataFrame(rows, "k string, period date, v double, t string")
    got = add_positions(df, ["k"], ["period", "v", "t"], size="size", place="place").collect()
    assert sorted((r.period.month, r.v, r.t or "~", r._pos, r.place, r.size) for r in got if r.k) == [
        (1, 1.0, "b", 1, 1, 5), (1, 1.0, "b", 2, 1, 5), (1, 1.0, "~", 3, 3, 5), (1, 2.0, "x", 4, 4, 5), (2, 0.5, "z", 5, 1, 5)]
    assert sorted((r.v, r.place, r.size) for r in got if not r.k) == [(2.0, 1, None), (3.0, 2, None)]


def test_last_row_of_a_series_by_month_and_place(spark):
    rows = [("A", dt.date(2024, 1, 1), 9, 1.0), ("A", dt.date(2024, 2, 1), 1, 2.0), ("A", dt.date(2024, 2, 1), 2, 3.0), ("B", dt.date(1969, 1, 1), None, 4.0),
            ("B", dt.date(1969, 1, 1), 7, 5.0)]
    df = spark.createDataFrame(rows, "k string, period date, place int, actual_revenue double").selectExpr(
        "*", "place AS period_index", "actual_revenue AS rolling_3m_avg", "actual_revenue AS rolling_12m_avg")
    for order in (["period", "place"], ["period", "place", "actual_revenue"]):
        assert {r.k: r.last_actual for r in forecasting.series_state(df, ["k"], order).collect()} == {"A": 3.0, "B": 4.0}
