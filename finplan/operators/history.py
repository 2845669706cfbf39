"""How figures moved over time: revenue against the year before, forecasts from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.functions.money import CENTS_TYPE, from_cents, nan_to_null, sum_cents
from finplan.functions.periods import parse_period
from finplan.functions.rounding import round_even
from finplan.settings import PRODUCT_SERIES_KEYS
from finplan.sources.upload import valid_period_rows

FORECAST_KEYS = ("department", "region", "forecast_period", "model")


def warehouse_yoy_growth(actuals: DataFrame) -> DataFrame:
    """Monthly revenue per series beside that of twelve months earlier, from the same rows.

    A series that stopped still has a row, with revenue 0, in the months that
    follow its last year.  Each month's sum is counted once for its own month
    and once for the month a year later, so no join is needed.
    """
    keys = ["period", *PRODUCT_SERIES_KEYS]
    rows = valid_period_rows(actuals).withColumn("period", parse_period("period"))
    revenue = F.coalesce(nan_to_null("actual_revenue"), F.lit(0.0))
    monthly = rows.withColumn("_revenue", revenue).groupBy(*keys).agg(sum_cents("_revenue").alias("_now"))
    latest = rows.agg(F.max("period")).first()[0]
    earlier = monthly.withColumns({"period": F.add_months("period", 12), "_before": F.col("_now"), "_now": F.lit(None).cast(CENTS_TYPE)})
    both = monthly.withColumn("_before", F.lit(None).cast(CENTS_TYPE)).unionByName(earlier.where(F.col("period") <= F.lit(latest)))
    summed = both.groupBy(*keys).agg(F.coalesce(F.sum("_now"), F.lit(0)).alias("_now"), F.sum("_before").alias("_before"))
    told = summed.select(*keys, from_cents("_now").alias("actual_revenue"), from_cents("_before").alias("prior_year_revenue"))
    told = told.withColumn("variance_vs_prior_year", round_even(F.col("actual_revenue") - F.col("prior_year_revenue")))
    growth = round_even(F.try_divide(F.col("variance_vs_prior_year"), F.col("prior_year_revenue")) * 100)
    return told.withColumn("yoy_growth_pct", F.when(F.col("prior_year_revenue") == 0, F.lit(0.0)).otherwise(growth))


def forecast_run_history(archive: DataFrame) -> DataFrame:
    """First and latest stored forecast of every series month and model, with the spread over all runs.

    Repeated rows of a run count once; rows without a forecast do not count.
    """
    made = archive.where(F.col("forecast").isNotNull() & ~F.isnan("forecast"))
    runs = made.groupBy(*FORECAST_KEYS, "run_id").agg(F.min("forecast").alias("forecast"), F.min("submitted_at").alias("submitted_at"))
    order = F.struct("submitted_at", "run_id")
    moved = runs.groupBy(*FORECAST_KEYS).agg(
        F.count("*").alias("runs"), F.min_by("forecast", order).alias("first_forecast"), F.max_by("forecast", order).alias("latest_forecast"),
        round_even(F.max("forecast") - F.min("forecast")).alias("spread"))
    return moved.withColumn("forecast_change", round_even(F.col("latest_forecast") - F.col("first_forecast")))
