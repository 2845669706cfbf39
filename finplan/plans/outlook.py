"""The coming year's expected revenue against the approved budget."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.functions.money import from_cents, sum_cents
from finplan.operators.cleaning import clean_actuals
from finplan.operators.features import add_calendar, add_period_index, add_series_features
from finplan.operators.reports import finish_budget_variance
from finplan.operators.sequence import keys_present
from finplan.plans.modeling import SeriesModels
from finplan.settings import SERIES_KEYS


def monthly_series(actuals: DataFrame, first_year: int | None = None) -> DataFrame:
    """Warehouse actuals summed to one row per series and month, with the forecasting features.

    Months are counted from ``first_year``, by default the first one that occurs.
    """
    rows = clean_actuals(actuals).where(keys_present(["period", *SERIES_KEYS]))
    monthly = rows.groupBy("period", *SERIES_KEYS).agg(from_cents(sum_cents("actual_revenue")).alias("actual_revenue"))
    return add_series_features(add_period_index(add_calendar(monthly), first_year), SERIES_KEYS, ["period"], monthly=True)


def budget_outlook(actuals: DataFrame, budget: DataFrame, folder: str, as_of: dt.date) -> DataFrame:
    """Per month after ``as_of`` and department, forecast revenue against budget, flagged outside ten percent.

    Every (department, region) is forecast twelve months ahead by its linear
    model.  A series month without a budget counts its forecast as budget.
    Forecasts and outlook are written under the new ``folder``.
    """
    spark = actuals.sparkSession
    suite = SeriesModels(monthly_series(actuals), SERIES_KEYS, ["period"], folder=f"{folder}/series", monthly=True)
    suite.linear_forecast().write.parquet(f"{folder}/forecasts")
    forecasts = spark.read.parquet(f"{folder}/forecasts").withColumnRenamed("forecast_period", "period")
    coming = forecasts.where(F.to_date(F.concat("period", F.lit("-01"))) > F.lit(as_of))
    approved = budget.groupBy("period", *SERIES_KEYS).agg(from_cents(sum_cents("budget_revenue")).alias("approved"))
    cells = (coming.join(approved, ["period", *SERIES_KEYS], "left")
             .groupBy(F.to_date(F.concat("period", F.lit("-01"))).alias("period"), "department")
             .agg(sum_cents("forecast").alias("_a"), sum_cents(F.coalesce("approved", "forecast")).alias("_b")))
    finish_budget_variance(cells).withColumnRenamed("actual_revenue", "forecast_revenue").write.parquet(f"{folder}/outlook")
    return spark.read.parquet(f"{folder}/outlook")
