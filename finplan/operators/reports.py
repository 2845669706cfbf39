"""Variance reports over cleaned revenue rows.

Totals are exact sums in cents.  Groups with a null key are left out, as the
planning reports do; the KPI queries in :mod:`finplan.operators.kpi` keep them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.functions.money import from_cents, sample_deviation, sum_cents, to_cents
from finplan.functions.periods import month_text
from finplan.functions.rounding import pct_or_zero, round_even
from finplan.operators.sequence import keys_present
from finplan.settings import (
    ACCEPTABLE_PCT,
    ACCURATE_PCT,
    CELL_BUDGET_BAND,
    FEATURES,
    MIN_TRAIN_ROWS,
    SERIES_KEYS,
    TARGET,
    Z_THRESHOLD,
)

log = logging.getLogger(__name__)


def budget_cells(clean: DataFrame) -> DataFrame:
    """Exact actual and budget sums in cents (``_a``, ``_b``) per (period, department).

    Both keys must be non-null.  Sums in cents are exact whatever order rows
    arrive in, so a streaming aggregation of this shape ends at the same cells.
    """
    return (clean.where(keys_present(["period", "department"]))
            .groupBy("period", "department")
            .agg(sum_cents("actual_revenue").alias("_a"), sum_cents("budget_revenue").alias("_b")))


def finish_budget_variance(cells: DataFrame, band: float = CELL_BUDGET_BAND) -> DataFrame:
    """Money, variance, percentage and band flag of :func:`budget_cells` rows."""
    a = F.coalesce(F.col("_a"), F.lit(0))
    b = F.coalesce(F.col("_b"), F.lit(0))
    out = cells.select(
        "period", "department",
        from_cents(a).alias("actual_revenue"),
        from_cents(b).alias("budget_revenue"),
        from_cents(a - b).alias("variance_amt"),
    )
    out = out.withColumn("variance_pct", pct_or_zero("variance_amt", "budget_revenue"))
    flag = (F.when(F.col("variance_pct") > band, "OVER")
            .when(F.col("variance_pct") < -band, "UNDER")
            .otherwise("OK"))
    return out.withColumn("flag", flag)


def budget_variance(clean: DataFrame, band: float = CELL_BUDGET_BAND) -> DataFrame:
    """Monthly department revenue against budget with a ten-percent band.

    One row per (period, department), both non-null, pooling regions and payer
    lines.  ``variance_pct`` is taken from the rounded amount; ``flag`` is
    OVER above ``band``, UNDER below ``-band``, else OK.
    """
    return finish_budget_variance(budget_cells(clean), band)


def budget_exceptions(variance: DataFrame) -> DataFrame:
    """Budget-variance cells outside the band (flag OVER or UNDER)."""
    return variance.where(F.col("flag") != "OK")


def yoy_variance(clean: DataFrame) -> DataFrame:
    """Monthly department revenue against the supplied prior-year revenue.

    Prior-year nulls count as 0, so a month with no prior year gives prior 0,
    the whole actual as variance and growth 0.
    """
    cells = (clean.where(keys_present(["period", "department"]))
             .groupBy("period", "department")
             .agg(sum_cents("actual_revenue").alias("_a"), sum_cents("prior_year_revenue").alias("_p")))
    a = F.coalesce(F.col("_a"), F.lit(0))
    p = F.coalesce(F.col("_p"), F.lit(0))
    out = cells.select(
        "period", "department",
        from_cents(a).alias("actual_revenue"),
        from_cents(p).alias("prior_year_revenue"),
        from_cents(a - p).alias("yoy_variance_amt"),
    )
    return out.withColumn("yoy_growth_pct", pct_or_zero("yoy_variance_amt", "prior_year_revenue"))


def executive_summary(clean: DataFrame) -> DataFrame:
    """Per department totals, mean margin, budget variance and growth.

    Percentages whose divisor is 0 are null.
    """
    agg = (clean.where(F.col("department").isNotNull())
           .groupBy("department")
           .agg(
               sum_cents("actual_revenue").alias("_a"),
               sum_cents("budget_revenue").alias("_b"),
               sum_cents("prior_year_revenue").alias("_p"),
               sum_cents("gross_margin_pct").alias("_m"),
               F.count("gross_margin_pct").alias("_mn"),
           ))
    a = F.coalesce(F.col("_a"), F.lit(0))
    b = F.coalesce(F.col("_b"), F.lit(0))
    p = F.coalesce(F.col("_p"), F.lit(0))
    amt = from_cents(a - b)
    return agg.select(
        "department",
        from_cents(a).alias("total_actual"),
        from_cents(b).alias("total_budget"),
        from_cents(p).alias("total_prior_year"),
        F.try_divide(F.col("_m").cast("double"), F.col("_mn") * 100.0).alias("avg_margin_pct"),
        amt.alias("budget_variance_amt"),
        round_even(F.try_divide(amt, F.nullif(from_cents(b), F.lit(0.0))) * 100.0).alias("budget_variance_pct"),
        round_even(F.try_divide((a - p).cast("double"), F.nullif(p, F.lit(0)).cast("double")) * 100.0)
        .alias("yoy_growth_pct"),
    )


def department_zscores(rows: DataFrame, value: str = "actual_revenue") -> DataFrame:
    """Each row with its department's mean and sample deviation of ``value``.

    The statistics are a partial aggregation (one small row per department)
    joined back, so a large department is never one task.
    """
    rows = rows.where(F.col("department").isNotNull())
    stats = rows.groupBy("department").agg(
        F.try_divide(F.sum(to_cents(value)).cast("double"), F.count(value) * 100.0).alias("_mean"),
        sample_deviation(value).alias("_std"),
    )
    out = rows.join(stats, on="department", how="inner")
    z = F.try_divide(F.col(value) - F.col("_mean"), F.nullif(F.col("_std"), F.lit(0.0)))
    return out.withColumn("_z", z)


def zscore_anomalies(clean: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Rows whose department z-score, rounded to 3 places, exceeds ``threshold``."""
    scored = department_zscores(clean).withColumn("z_score", round_even("_z", 3))
    return (scored.where(F.abs("z_score") > threshold)
            .select("period", "department", "region", "actual_revenue", "z_score",
                    F.lit(True).alias("is_anomaly")))


def series_actuals(clean: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Exact actual revenue per (month text, series) for rows with full keys."""
    return (clean.where(keys_present(["period", *keys]))
            .groupBy(month_text("period").alias("period"), *keys)
            .agg(from_cents(sum_cents("actual_revenue")).alias("actual_revenue")))


def compare_forecasts(actuals: DataFrame, forecasts: DataFrame,
                      keys: Sequence[str] = SERIES_KEYS,
                      accurate: float = ACCURATE_PCT, acceptable: float = ACCEPTABLE_PCT) -> DataFrame:
    """Join forecast rows to monthly series actuals and score each one.

    ``actuals`` holds (period text, keys, actual_revenue); every matching
    forecast row gives one output row.
    """
    fc = forecasts.withColumnRenamed("forecast_period", "period")
    if "run_id" not in fc.columns:
        fc = fc.withColumn("run_id", F.lit(None).cast("bigint"))
    joined = actuals.join(fc, on=["period", *keys], how="inner")
    error = round_even(F.col("actual_revenue") - F.col("forecast"))
    out = joined.withColumn("forecast_error", error)
    out = out.withColumn("forecast_error_pct", pct_or_zero("forecast_error", "forecast"))
    pct = F.abs(F.col("forecast_error_pct"))
    flag = (F.when(pct <= accurate, "ACCURATE")
            .when(pct <= acceptable, "ACCEPTABLE")
            .otherwise("INACCURATE"))
    return out.select(
        "period", *keys, "actual_revenue", "run_id", "model", "forecast", "lower_bound",
        "upper_bound", "forecast_error", "forecast_error_pct", flag.alias("accuracy_flag"),
    )


def forecast_overlap_months(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Months present both in the actuals and among the forecast months."""
    months = actuals.select("period").distinct()
    fmonths = forecasts.select(F.col("forecast_period").alias("period")).distinct()
    return months.join(fmonths, on="period", how="inner")


def warn_without_overlap(actuals: DataFrame, forecasts: DataFrame) -> bool:
    """Log a warning and return False when no forecast month has actuals.

    Runs one small job over the distinct months of each side.
    """
    if forecast_overlap_months(actuals, forecasts).isEmpty():
        log.warning("No forecast month overlaps the actuals")
        return False
    return True


def forecast_variance(clean: DataFrame, forecasts: DataFrame,
                      keys: Sequence[str] = SERIES_KEYS, warn: bool = True) -> DataFrame:
    """Stored forecasts against actual revenue per month and series."""
    actuals = series_actuals(clean, keys)
    if warn:
        warn_without_overlap(actuals, forecasts)
    return compare_forecasts(actuals, forecasts, keys)


def flag_counts(budget: DataFrame, forecast: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Counts of over/under-budget cells, accurate/inaccurate forecasts and anomalies.

    Every listed (report, flag) gets a row, also when its count is 0.
    """
    def labelled(df: DataFrame, report: str, column: str | None, flags: Sequence[str]) -> DataFrame:
        counts = [
            (F.count_if(F.col(column) == f) if column else F.count(F.lit(1))).alias(f"c{i}")
            for i, f in enumerate(flags)
        ]
        agg = df.agg(*counts)
        rows = F.array(*[
            F.struct(F.lit(report).alias("report"), F.lit(f).alias("flag"),
                     F.col(f"c{i}").cast("bigint").alias("rows"))
            for i, f in enumerate(flags)
        ])
        return agg.select(F.inline(rows))

    return (labelled(budget, "budget_variance", "flag", ["OVER", "UNDER"])
            .unionByName(labelled(forecast, "forecast_variance", "accuracy_flag", ["ACCURATE", "INACCURATE"]))
            .unionByName(labelled(anomalies, "anomalies", None, ["anomaly"])))


def usable(features: Sequence[str] = FEATURES, target: str = TARGET):
    cond = F.col(target).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def series_coverage(clean: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                    min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Per series: rows, distinct months, span, missing months, usable rows."""
    agg = (clean.where(keys_present(keys))
           .groupBy(*keys)
           .agg(
               F.count(F.lit(1)).alias("rows"),
               F.count_distinct("period").alias("months"),
               F.min("period").alias("first_period"),
               F.max("period").alias("last_period"),
               F.count_if(usable()).alias("usable_rows"),
           ))
    span = F.months_between("last_period", "first_period").cast("bigint") + 1
    return agg.select(
        *keys, "rows", "months", "first_period", "last_period",
        (span - F.col("months")).alias("missing_months"),
        "usable_rows", (F.col("usable_rows") >= min_rows).alias("trainable"),
    )


def warn_short_series(coverage: DataFrame) -> int:
    """Log one warning per series too short to train; returns their number."""
    short = coverage.where(~F.col("trainable"))
    n = short.count()
    if n:
        log.warning("%d series have fewer usable rows than training needs", n)
    return n
