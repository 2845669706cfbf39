"""Forecasts that follow late restatements: only the series they touch are trained again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.functions.periods import is_valid_period, parse_period
from finplan.functions.rounding import round_even
from finplan.operators.sequence import keys_present
from finplan.plans.modeling import SeriesModels
from finplan.plans.outlook import monthly_series
from finplan.settings import SERIES_KEYS
from finplan.sources.layers import read_groups, replace_groups


def series_forecasts(actuals: DataFrame, folder: str, first_year: int | None = None) -> DataFrame:
    """Twelve months ahead per (department, region) by its linear model, trained on monthly sums.

    ``first_year`` is the year that months are counted from, by default the first one of ``actuals``.
    """
    return SeriesModels(monthly_series(actuals, first_year), SERIES_KEYS, ["period"], folder=folder, monthly=True).linear_forecast()


def restated_series(late: DataFrame) -> DataFrame:
    """The series that at least one row with a valid period belongs to."""
    return late.where(is_valid_period("period") & keys_present(SERIES_KEYS)).select(*SERIES_KEYS).distinct()


def refresh_forecasts(actuals: DataFrame, touched: DataFrame, folder: str, table: str) -> None:
    """Train the ``touched`` series anew from all their rows and replace their forecasts in the stored ``table``.

    A touched series that can't be forecast any more loses its stored forecasts.
    """
    first_year = actuals.where(is_valid_period("period")).agg(F.min(F.year(parse_period("period")))).first()[0]
    rows = actuals.join(touched, list(SERIES_KEYS), "left_semi")
    replace_groups(series_forecasts(rows, folder, first_year), table, SERIES_KEYS, groups=touched)


def late_restatement_refresh(actuals: DataFrame, since: dt.datetime, folder: str) -> DataFrame:
    """How far the stored forecasts move when the rows loaded from ``since`` on arrive.

    First the forecasts of the earlier rows are stored, then those of the series
    that later rows belong to are replaced.  One row per such series and month
    that was forecast before or is now; a side without the month is null, and so
    is the change.  The table is under ``folder``/forecasts (:func:`read_groups`).
    """
    spark, table = actuals.sparkSession, f"{folder}/forecasts"
    early = F.coalesce(F.col("loaded_at") < F.lit(since).cast("timestamp_ntz"), F.lit(False))
    replace_groups(series_forecasts(actuals.where(early), f"{folder}/before"), table, SERIES_KEYS)
    before = read_groups(spark, table, SERIES_KEYS)

    restated_series(actuals.where(~early)).write.parquet(f"{folder}/touched")
    touched = spark.read.parquet(f"{folder}/touched")
    refresh_forecasts(actuals, touched, f"{folder}/after", table)

    def side(forecasts: DataFrame, name: str) -> DataFrame:
        return forecasts.join(touched, list(SERIES_KEYS), "left_semi").select(*SERIES_KEYS, "forecast_period", F.col("forecast").alias(name))

    both = side(before, "forecast_before").join(side(read_groups(spark, table, SERIES_KEYS), "forecast_after"),
                                                [*SERIES_KEYS, "forecast_period"], "full_outer")
    return both.withColumn("forecast_change", round_even(F.col("forecast_after") - F.col("forecast_before")))
