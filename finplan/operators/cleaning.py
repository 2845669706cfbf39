"""Typing, imputation and the null audit of revenue rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.functions.money import nan_to_null, parse_count, parse_money
from finplan.functions.periods import parse_period
from finplan.settings import COST_RATIO, MONEY_COLUMNS, REQUIRED_COLUMNS
from finplan.sources.upload import require_columns, valid_period_rows

log = logging.getLogger(__name__)

# Columns of a typed revenue file, in order, with their types.
TYPED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("period", "date"),
    ("year", "int"),
    ("month", "int"),
    ("department", "string"),
    ("region", "string"),
    ("product_line", "string"),
    ("actual_revenue", "double"),
    ("budget_revenue", "double"),
    ("prior_year_revenue", "double"),
    ("cost", "double"),
    ("transactions", "bigint"),
    ("gross_margin", "double"),
    ("variance_vs_budget", "double"),
    ("variance_vs_prior_year", "double"),
    ("variance_pct_budget", "string"),
    ("memo", "string"),
)


def _text(df: DataFrame, name: str):
    return F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")


def cast_types(upload: DataFrame) -> DataFrame:
    """Type a revenue file read as text.

    Rows with an invalid period are left out (see
    :func:`finplan.sources.upload.invalid_period_rows`).  ``period`` becomes
    the first day of its month and ``year``/``month`` are recomputed from it.
    Money cells become doubles when they are plain decimal numbers, else null;
    ``transactions`` is kept only when it is a whole number.  Absent optional
    columns come out as null, and extra columns pass through at the end.
    """
    require_columns(upload)
    rows = valid_period_rows(upload)
    period = parse_period("period")
    exprs = {
        "period": period,
        "year": F.year(period),
        "month": F.month(period),
    }
    for name in MONEY_COLUMNS:
        exprs[name] = parse_money(_text(rows, name))
    exprs["transactions"] = parse_count(_text(rows, "transactions"))
    out = []
    for name, dtype in TYPED_COLUMNS:
        expr = exprs.get(name, _text(rows, name))
        out.append(expr.cast(dtype).alias(name))
    known = {n for n, _ in TYPED_COLUMNS}
    extra = [F.col(c) for c in rows.columns if c not in known]
    return rows.select(*out, *extra)


def impute_nulls(df: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Fill missing money by the planning rules, in order.

    A null actual becomes 0; a null budget becomes the filled actual; a null
    cost becomes ``cost_ratio`` times the filled actual.  Prior-year revenue
    and all other columns are left as they are.
    """
    actual = F.coalesce(F.col("actual_revenue"), F.lit(0.0))
    budget = F.coalesce(F.col("budget_revenue"), actual) if "budget_revenue" in df.columns else actual
    cost = F.coalesce(F.col("cost"), actual * cost_ratio) if "cost" in df.columns else actual * cost_ratio
    return df.withColumns({"actual_revenue": actual, "budget_revenue": budget, "cost": cost})


def null_audit(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """One row counting nulls left in the required columns; rows are kept."""
    counts = [F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in required]
    total = sum((F.col(f"missing_{c}") for c in required), F.lit(0))
    return df.agg(*counts).withColumn("missing_total", total.cast("bigint"))


def warn_on_missing(audit_row) -> None:
    """Log how many values each required column still lacks, if any does."""
    counts = {} if audit_row is None else audit_row.asDict()
    lacking = [f"{c.removeprefix('missing_')} {n}" for c, n in counts.items() if n and c != "missing_total"]
    if lacking:
        log.warning("Values missing after imputation: %s", ", ".join(lacking))


def clean_warehouse_rows(fact: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Type assembled warehouse rows like a revenue file.

    The stored period text is parsed by the revenue-file rule (invalid rows
    are left out), ``year``/``month`` are recomputed, NaN money becomes null
    and the imputation rules are applied.  Warehouse rows carry no prior-year
    revenue, so it is null.
    """
    rows = valid_period_rows(fact)
    period = parse_period("period")
    cols = {
        "period": period,
        "year": F.year(period),
        "month": F.month(period),
        "actual_revenue": nan_to_null("actual_revenue"),
        "cost": nan_to_null("cost"),
        "budget_revenue": nan_to_null("budget_revenue"),
    }
    if "prior_year_revenue" not in rows.columns:
        cols["prior_year_revenue"] = F.lit(None).cast("double")
    return impute_nulls(rows.withColumns(cols), cost_ratio=cost_ratio)


def clean_actuals(actuals: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Warehouse actuals rows typed for the cleaned actuals table.

    Rows with an invalid period are left out; the period becomes the month's
    first day with ``year`` and ``month`` taken from it; NaN money becomes
    null, a null actual 0 and a null cost ``cost_ratio`` times the actual.
    Other columns stay as stored.  Row by row, so it runs unchanged on a
    stream.
    """
    rows = valid_period_rows(actuals)
    period = parse_period("period")
    actual = F.coalesce(nan_to_null("actual_revenue"), F.lit(0.0))
    cost = F.coalesce(nan_to_null("cost"), actual * cost_ratio)
    return rows.withColumns({
        "period": period,
        "year": F.year(period).cast("int"),
        "month": F.month(period).cast("int"),
        "actual_revenue": actual,
        "cost": cost,
    })
