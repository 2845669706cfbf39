"""Reports stored in the order people read them.

Each report is sorted while it is written, so its files, read by name, keep
the order.  A row's position follows from its place in its file and the rows
of the files before it, so no task has to number a whole report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.functions.periods import month_text
from finplan.operators import kpi
from finplan.plans.jobs import kpi_tables, variance_reports

# Leading sort columns of each report; a minus sign puts the largest first.
READING_ORDER: dict[str, tuple[str, ...]] = {
    "budget_variance": ("period", "variance_pct"),
    "budget_exceptions": ("period", "variance_pct"),
    "yoy_variance": ("period", "department"),
    "executive_summary": ("-total_actual",),
    "kpi_monthly_summary": ("period", "department"),
    "kpi_department_summary": ("-total_actual",),
    "kpi_region_ranking": ("-total_actual",),
    "kpi_budget_status": ("period", "department"),
    "kpi_rolling_trend": ("department", "period"),
    "kpi_forecast_vs_actual": ("-exact_size",),
    "kpi_top_anomalies": ("-exact_size",),
}
LABELS = ("period", "department", "region")


def write_in_order(report: DataFrame, order: tuple[str, ...], path: str) -> None:
    """Write a report sorted by ``order``, nulls last and ties by period, department and region."""
    ties = [c for c in LABELS if c in report.columns and c not in order]
    keys = [F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_last() for c in (*order, *ties)]
    report.orderBy(*keys).drop("exact_size").write.parquet(path)


def read_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a report written in order, with their ``position`` from 1."""
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.count("*").alias("_rows")).select(
        "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(files, "_file").withColumn("position", F.col("_before") + F.col("_row") + 1).drop("_file", "_row", "_before")


def ordered_reports(spark: SparkSession, clean: DataFrame, forecasts: DataFrame, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Write every report to the new ``folder`` and return where each row stands: report, position and the row's labels."""
    reports = variance_reports(clean) | kpi_tables(clean, forecasts, as_of) | {
        "kpi_forecast_vs_actual": kpi.forecast_vs_actual(clean, forecasts, exact_size="exact_size"),
        "kpi_top_anomalies": kpi.top_anomalies(clean, exact_size="exact_size"),
    }
    placed = None
    for name, order in READING_ORDER.items():
        write_in_order(reports[name], order, f"{folder}/{name}")
        rows = read_with_positions(spark, f"{folder}/{name}")
        types = {f.name: f.dataType for f in rows.schema}
        labels = [(month_text(c) if types.get(c) == T.DateType() else F.col(c) if c in types else F.lit(None).cast("string")).alias(c)
                  for c in LABELS]
        told = rows.select(F.lit(name).alias("report"), "position", *labels)
        placed = told if placed is None else placed.unionByName(told)
    return placed
