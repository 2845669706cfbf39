"""Row-level variance, margin and calendar features, and the cleaned table.

:func:`clean_features` chains the whole cleaning: required columns, valid
periods, typing, imputation, the row features and the series windows.  It keeps
every valid row, repeated rows included, and replaces values the sender
precomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finplan.functions.periods import month_cos, month_sin, quarter_of
from finplan.functions.rounding import pct_or_zero
from finplan.operators.cleaning import cast_types, clean_warehouse_rows, impute_nulls
from finplan.operators.sequence import add_lags_and_means
from finplan.settings import PRODUCT_SERIES_KEYS, ROW_BUDGET_BAND, SERIES_KEYS

# Tie-breaking order of rows within a series month for revenue files: payer
# line (nulls last), then revenue, then the remaining values so that equal
# sort keys only ever tie between interchangeable rows.
UPLOAD_ORDER: tuple[str, ...] = (
    "period", "product_line", "actual_revenue", "budget_revenue",
    "prior_year_revenue", "cost", "transactions", "memo",
)

# Warehouse rows: revenue, then load-line id, within a month.
WAREHOUSE_ORDER: tuple[str, ...] = ("period", "actual_revenue", "entry_id", "cost", "transactions", "loaded_at")


def add_budget_variance(df: DataFrame, band: float = ROW_BUDGET_BAND) -> DataFrame:
    """``variance_vs_budget``, ``variance_pct_budget`` and ``budget_flag``."""
    variance = F.col("actual_revenue") - F.col("budget_revenue")
    pct = F.col("variance_pct_budget")
    flag = (F.when(pct > band, "over_budget")
            .when(pct < -band, "under_budget")
            .otherwise("on_track"))
    out = df.withColumns({
        "variance_vs_budget": variance,
        "variance_pct_budget": pct_or_zero(variance, F.col("budget_revenue")),
    })
    return out.withColumn("budget_flag", flag)


def add_yoy_variance(df: DataFrame) -> DataFrame:
    """``variance_vs_prior_year`` and ``yoy_growth_pct`` from the supplied prior year."""
    variance = F.col("actual_revenue") - F.col("prior_year_revenue")
    return df.withColumns({
        "variance_vs_prior_year": variance,
        "yoy_growth_pct": pct_or_zero(variance, F.col("prior_year_revenue")),
    })


def add_margin(df: DataFrame) -> DataFrame:
    """``gross_margin`` = actual − cost and its percentage of actual."""
    margin = F.col("actual_revenue") - F.col("cost")
    return df.withColumns({
        "gross_margin": margin,
        "gross_margin_pct": pct_or_zero(margin, F.col("actual_revenue")),
    })


def add_calendar(df: DataFrame) -> DataFrame:
    """``quarter``, ``month_sin``, ``month_cos`` and ``is_q4`` from the month."""
    month = F.month("period")
    quarter = quarter_of(month)
    return df.withColumns({
        "quarter": quarter,
        "month_sin": month_sin(month),
        "month_cos": month_cos(month),
        "is_q4": (quarter == 4).cast("int"),
    })


def smallest_year(df: DataFrame) -> Column:
    """The smallest year in the whole table: a scalar subquery, evaluated once and broadcast as a value."""
    return df.select(F.min(F.year("period"))).scalar()


def add_period_index(df: DataFrame, first_year: int | Column | None = None) -> DataFrame:
    """Months counted from January of ``first_year``, by default the smallest year in the whole table."""
    y0 = smallest_year(df) if first_year is None else F.lit(first_year)
    index = (F.year("period") - y0) * 12 + F.month("period")
    return df.withColumn("period_index", index.cast("int"))


def add_series_features(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                        order: Sequence = UPLOAD_ORDER, place: str | None = None, monthly: bool = False) -> DataFrame:
    """Rolling 3- and 12-row means and 1- and 12-row lags of actual revenue."""
    return add_lags_and_means(df, keys, order, place=place, monthly=monthly)


def derive_row_features(df: DataFrame, first_year: int | Column | None = None) -> DataFrame:
    """The derived planning columns that need no other rows of the series, on imputed rows."""
    return add_period_index(add_calendar(add_margin(add_yoy_variance(add_budget_variance(df)))), first_year)


def derive_features(rows: DataFrame, keys: Sequence[str], order: Sequence[str], place: str | None = None) -> DataFrame:
    """All derived planning columns of imputed rows.

    The features of the series come first, so that the columns that each row
    gives by itself are not shuffled with it.
    """
    return derive_row_features(add_series_features(rows, keys, order, place), smallest_year(rows))


CLEAN_COLUMNS: tuple[str, ...] = (
    "period", "year", "month", "department", "region", "product_line",
    "actual_revenue", "budget_revenue", "prior_year_revenue", "cost", "transactions",
    "gross_margin", "variance_vs_budget", "variance_vs_prior_year", "variance_pct_budget",
    "memo", "budget_flag", "yoy_growth_pct", "gross_margin_pct", "quarter", "month_sin",
    "month_cos", "is_q4", "period_index", "rolling_3m_avg", "rolling_12m_avg",
    "lag_1m", "lag_12m",
)


def clean_rows(upload: DataFrame) -> DataFrame:
    """Clean a revenue file read as text and derive its row features.

    Fails naming absent required columns; leaves out rows with an invalid
    period; keeps every other row.  Reports start here, as they need no
    features of the series.
    """
    return derive_row_features(impute_nulls(cast_types(upload)))


def clean_features(upload: DataFrame, keys: Sequence[str] = SERIES_KEYS, place: str | None = None) -> DataFrame:
    """The rows of :func:`clean_rows` with every planning feature.

    ``place`` names a further column for each row's rank within its series month.
    """
    out = derive_features(impute_nulls(cast_types(upload)), keys, UPLOAD_ORDER, place)
    extra = [c for c in out.columns if c not in CLEAN_COLUMNS]
    return out.select(*CLEAN_COLUMNS, *extra)


WAREHOUSE_CLEAN_COLUMNS: tuple[str, ...] = tuple(c for c in CLEAN_COLUMNS if c != "memo") + ("entry_id", "loaded_at")


def _typed_warehouse_rows(fact: DataFrame) -> DataFrame:
    typed = clean_warehouse_rows(fact)
    if "transactions" not in typed.columns:
        typed = typed.withColumn("transactions", F.lit(None).cast("bigint"))
    return typed.withColumns({"gross_margin": F.lit(None).cast("double"),
                              "variance_vs_prior_year": F.lit(None).cast("double")})


def warehouse_clean_rows(fact: DataFrame) -> DataFrame:
    """Clean an assembled warehouse fact and derive its row features.

    Rows with an invalid period are left out; warehouse rows carry no
    prior-year revenue.
    """
    return derive_row_features(_typed_warehouse_rows(fact))


def warehouse_clean_features(fact: DataFrame, keys: Sequence[str] = PRODUCT_SERIES_KEYS, place: str | None = None) -> DataFrame:
    """The rows of :func:`warehouse_clean_rows` with every planning feature.

    Series are (department, region, product_line); rows of a month are
    ordered by revenue, then load-line id.  ``place`` names a further column for
    a row's rank in that order.
    """
    out = derive_features(_typed_warehouse_rows(fact), keys, WAREHOUSE_ORDER, place)
    return out.select(*WAREHOUSE_CLEAN_COLUMNS, *([place] if place else []))
