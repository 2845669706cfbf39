"""Revenue growth and forecast history on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from finplan.operators.history import forecast_run_history, warehouse_yoy_growth
from finplan.plans import queries


def test_growth_takes_the_month_a_year_earlier(spark):
    rows = [("2023-1", "D", "R", None, 100.0), ("2023-01", "D", "R", None, 50.1), ("2024-01", "D", "R", None, 300.2),
            ("2023-02", "D", "R", "P", 0.0), ("2024-02", "D", "R", "P", 5.0), ("2023-02", "D", "S", "P", float("nan")),
            ("2023-13", "D", "R", "P", 9.0), ("2023-03", "D", "R", "P", 7.0)]
    df = spark.createDataFrame(rows, "period string, department string, region string, product_line string, actual_revenue double")
    got = {(r[0], r[2], r[3]): tuple(r)[4:] for r in warehouse_yoy_growth(df).collect()}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got[jan, "R", None] == (300.2, 150.1, 150.1, 100.0)
    assert got[feb, "R", "P"] == (5.0, 0.0, 5.0, 0.0)
    assert got[feb, "S", "P"] == (0.0, 0.0, 0.0, 0.0)
    assert got[dt.date(2023, 1, 1), "R", None] == (150.1, None, None, None)
    assert max(k[0] for k in got) == feb and len(got) == 7


def test_history_orders_runs_by_time(spark):
    day = dt.datetime
    rows = [(9, "D", "R", "2024-05", "m", 100.0, day(2024, 1, 1)), (2, "D", "R", "2024-05", "m", 130.0, day(2024, 2, 1)),
            (3, "D", "R", "2024-05", "m", 110.0, day(2024, 2, 1)), (3, "D", "R", "2024-05", "m", 110.0, day(2024, 2, 1)),
            (4, "D", "R", "2024-05", "m", None, day(2024, 3, 1)), (5, "D", "R", "2024-05", "n", float("nan"), day(2024, 3, 1))]
    df = spark.createDataFrame(rows, "run_id long, department string, region string, forecast_period string, model string, "
                                     "forecast double, submitted_at timestamp_ntz")
    assert [tuple(r) for r in forecast_run_history(df).collect()] == [("D", "R", "2024-05", "m", 3, 100.0, 110.0, 30.0, 10.0)]


def test_both_run_over_the_tables(spark, data_root):
    assert queries.warehouse_yoy_growth(spark, f"{data_root}/sf0.001").count() > 0
    history = queries.forecast_run_history(spark, f"{data_root}/sf0.001")
    assert history.count() > 0 and history.where("abs(forecast_change) > spread").count() == 0
