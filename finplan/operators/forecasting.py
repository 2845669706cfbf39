"""Series state, future feature rows and forecasts.

A forecast extends each modelled series ``horizon`` months past its own last
period.  Index and calendar features advance; both rolling means stay at their
last values, ``lag_1m`` is the last actual and ``lag_12m`` the series' mean for
that calendar month (its overall mean when the month never occurs).
Predictions are not fed back.  The band is ``1.96`` standard deviations of
the series' whole history on each side, which is not a prediction interval:
it does not widen with the horizon and may go below zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finplan.functions.money import sample_deviation, to_cents
from finplan.functions.periods import month_cos, month_sin, month_text, quarter_of
from finplan.functions.rounding import round_even
from finplan.operators.sequence import keys_present
from finplan.operators.training import linear_score
from finplan.settings import BAND_SIGMAS, FEATURES, HORIZON, LINEAR_MODEL, SERIES_KEYS


def _order_key(order: Sequence[str]) -> Column:
    """A struct whose ordering matches ascending, nulls-last ``order``."""
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*fields)


def _last_values(clean: DataFrame, order: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """Aggregates: the values of ``columns`` in the last row by ``order``.

    A date, or a date and a whole number, are compared as one number, which
    spares Spark from sorting all rows to aggregate them.
    """
    types = [clean.schema[c].dataType.simpleString() for c in order]
    if types in (["date"], ["date", "int"]):
        last = F.unix_date(order[0]).cast("long") * F.lit(2 ** 33)
        for c in order[1:]:
            last = last + F.coalesce(F.col(c).cast("long"), F.lit(2 ** 31))
    else:
        last = _order_key(order)
    return [F.max_by(c, last).alias(f"_last_{c}") for c in columns]


def series_state(clean: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per series: last period and last feature values, mean and spread of history.

    The last row is found with ``max_by`` over the series order, a partial
    aggregation; the mean is exact in cents and the spread is the sample
    standard deviation (null for one row).
    """
    last = ["period", "period_index", "rolling_3m_avg", "rolling_12m_avg", "actual_revenue"]
    agg = (clean.where(keys_present(keys))
           .groupBy(*keys)
           .agg(*_last_values(clean, order, last),
                F.sum(to_cents("actual_revenue")).alias("_c"),
                F.count("actual_revenue").alias("_n"),
                sample_deviation("actual_revenue").alias("std_actual")))
    return agg.select(
        *keys,
        F.col("_last_period").alias("last_period"),
        F.col("_last_period_index").alias("last_period_index"),
        F.col("_last_rolling_3m_avg").alias("last_rolling_3m_avg"),
        F.col("_last_rolling_12m_avg").alias("last_rolling_12m_avg"),
        F.col("_last_actual_revenue").alias("last_actual"),
        F.try_divide(F.col("_c").cast("double"), F.col("_n") * 100.0).alias("mean_actual"),
        "std_actual",
    )


def month_means(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean actual revenue per series and calendar month, exact in cents."""
    return (clean.where(keys_present(keys))
            .groupBy(*keys, F.month("period").alias("month"))
            .agg(F.try_divide(F.sum(to_cents("actual_revenue")).cast("double"),
                              F.count("actual_revenue") * 100.0).alias("_month_mean")))


def future_features(state: DataFrame, clean: DataFrame, modelled: DataFrame,
                    keys: Sequence[str] = SERIES_KEYS, horizon: int = HORIZON) -> DataFrame:
    """Feature rows of the ``horizon`` months after each modelled series' last period.

    ``modelled`` holds the keys of the modelled series (a model table will do).
    """
    keys = list(keys)
    modelled = state.join(modelled.select(*keys).distinct(), on=keys, how="inner")
    steps = modelled.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    month_start = F.add_months("last_period", F.col("step"))
    rows = steps.withColumns({
        "_date": month_start,
        "month": F.month(month_start),
    })
    rows = rows.join(month_means(clean, keys), on=[*keys, "month"], how="left")
    quarter = quarter_of(F.col("month"))
    return rows.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        month_text("_date").alias("forecast_period"),
        (F.col("last_period_index") + F.col("step")).cast("int").alias("period_index"),
        month_sin("month").alias("month_sin"),
        month_cos("month").alias("month_cos"),
        (quarter == 4).cast("int").alias("is_q4"),
        F.col("last_rolling_3m_avg").alias("rolling_3m_avg"),
        F.col("last_rolling_12m_avg").alias("rolling_12m_avg"),
        F.col("last_actual").alias("lag_1m"),
        F.coalesce(F.col("_month_mean"), F.col("mean_actual")).alias("lag_12m"),
    )


FORECAST_COLUMNS = ("forecast_period", "model", "forecast", "lower_bound", "upper_bound")


def banded(scored: DataFrame, keys: Sequence[str], state: DataFrame, model: str,
           prediction: str = "_p", sigmas: float = BAND_SIGMAS) -> DataFrame:
    """Rounded forecast and band from an unrounded prediction column."""
    keys = list(keys)
    rows = scored.join(state.select(*keys, "std_actual"), on=keys, how="inner")
    p = F.col(prediction)
    half = F.col("std_actual") * sigmas
    return rows.select(
        *keys, "forecast_period", F.lit(model).alias("model"),
        round_even(p).alias("forecast"),
        round_even(p - half).alias("lower_bound"),
        round_even(p + half).alias("upper_bound"),
    )


def linear_forecast(future: DataFrame, models: DataFrame, state: DataFrame,
                    keys: Sequence[str] = SERIES_KEYS, features: Sequence[str] = FEATURES) -> DataFrame:
    """Score future rows with each series' linear model; one row per series month."""
    keys = list(keys)
    scored = future.join(models, on=keys, how="inner").withColumn("_p", linear_score(features))
    return banded(scored, keys, state, LINEAR_MODEL)


def combined_forecasts(*forecasts: DataFrame) -> DataFrame:
    """Stack forecast tables by column name, keeping every row."""
    out = forecasts[0]
    for f in forecasts[1:]:
        out = out.unionByName(f)
    return out


