"""End-to-end planning jobs.

Each job takes DataFrames and an output location, runs its actions (writes)
and returns a small table describing what it wrote.  A written table is read
back before later stages use it, so the written file is the lineage cut: a
lost executor recomputes from that table, not from the raw upload.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.operators import reports
from finplan.operators.features import UPLOAD_ORDER, WAREHOUSE_ORDER, clean_features, warehouse_clean_features
from finplan.operators.assemble import assemble_fact
from finplan.operators import kpi
from finplan.plans.modeling import SeriesModels
from finplan.settings import PRODUCT_SERIES_KEYS, SERIES_KEYS
from finplan.sources import files, models as model_store, warehouse
from finplan.sources.upload import invalid_period_rows

log = logging.getLogger(__name__)

_COUNT_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("rows", T.LongType())])


def _counts(spark: SparkSession, pairs, name_col: str) -> DataFrame:
    return spark.createDataFrame(list(pairs), _COUNT_SCHEMA).withColumnRenamed("name", name_col)


def variance_reports(clean: DataFrame) -> dict[str, DataFrame]:
    """The five variance reports of a cleaned table, by report name."""
    bv = reports.budget_variance(clean)
    return {
        "budget_variance": bv,
        "yoy_variance": reports.yoy_variance(clean),
        "executive_summary": reports.executive_summary(clean),
        "budget_exceptions": reports.budget_exceptions(bv),
        "zscore_anomalies": reports.zscore_anomalies(clean),
    }


def write_quarantine(upload: DataFrame, path: str) -> DataFrame:
    """Write rows with an invalid period to ``path`` (Parquet); returns them."""
    bad = invalid_period_rows(upload)
    files.write_parquet(bad, path)
    return bad


def variance_report_run(spark: SparkSession, upload: DataFrame, output_dir: str) -> DataFrame:
    """Clean the revenue file and write the five variance reports as Parquet."""
    write_quarantine(upload, f"{output_dir}/quarantine")
    files.write_parquet(clean_features(upload), f"{output_dir}/revenue_cleaned")
    clean = spark.read.parquet(f"{output_dir}/revenue_cleaned")
    out = files.export_outputs(spark, variance_reports(clean), output_dir, fmt="parquet")
    return out.withColumnRenamed("output", "report")


def log_metrics(metrics: DataFrame) -> None:
    """Log each model family's number of scored series and mean hold-out errors."""
    means = metrics.groupBy("model").agg(F.count("*").alias("series"), *[F.avg(m).alias(m) for m in ("mae", "rmse", "r2")])
    for row in means.collect():
        log.info("Hold-out errors of %s", row.asDict())


def planning_run(spark: SparkSession, upload: DataFrame, output_dir: str, fmt: str = "csv",
                 write_models_to: str | None = None) -> DataFrame:
    """The full planning job.

    Cleans the revenue file (invalid periods quarantined), trains both model
    families per series, forecasts 12 months, builds the budget, growth,
    summary and anomaly reports and writes six outputs under ``output_dir``,
    each replacing earlier contents.  Both families' hold-out errors are
    computed and logged, not exported.  The cleaned table is staged once as
    Parquet and the models are stored, so neither is worked out twice.
    """
    write_quarantine(upload, f"{output_dir}/_quarantine")
    cleaned_path = f"{output_dir}/revenue_cleaned"
    staged = cleaned_path if fmt != "csv" else f"{output_dir}/_staged"
    files.write_parquet(clean_features(upload), staged)
    clean = spark.read.parquet(staged)
    if fmt == "csv":
        files.write_csv(clean, cleaned_path)
    suite = SeriesModels(clean, SERIES_KEYS, UPLOAD_ORDER, folder=f"{output_dir}/_series/{uuid.uuid4().hex}", stored=True)
    models = write_models_to or f"{output_dir}/_models"
    suite.store_models({"linear": f"{models}/linear", "boosted": f"{models}/boosted"})
    log_metrics(suite.combined_metrics())
    outputs = {
        "revenue_forecasts": suite.combined_forecasts(),
        "variance_vs_budget": reports.budget_variance(clean),
        "variance_yoy": reports.yoy_variance(clean),
        "executive_summary": reports.executive_summary(clean),
        "anomalies": reports.zscore_anomalies(clean),
    }
    written = files.export_outputs(spark, outputs, output_dir, fmt=fmt)
    back = files.read_csv(spark, cleaned_path, clean.schema) if fmt == "csv" else clean
    cleaned_rows = _counts(spark, [("revenue_cleaned", back.count())], "output")
    return cleaned_rows.unionByName(written)


def warehouse_planning_run(spark: SparkSession, actuals: DataFrame, budget: DataFrame, database: str,
                           location: str, as_of=None, years: int = 4) -> DataFrame:
    """The warehouse job: extract, assemble, clean, model and load three tables.

    Tables ``revenue_cleaned``, ``revenue_forecasts`` and ``model_metrics`` of
    ``database`` are replaced; series are (department, region, product_line).
    """
    extracted = warehouse.extract_actuals(actuals, as_of=as_of, years=years, extra=("entry_id", "loaded_at"),
                                         ordered=False)
    budgets = warehouse.extract_budget(budget, ordered=False)
    fact = assemble_fact(extracted, budgets)
    _create_database(spark, database, location)
    _load(warehouse_clean_features(fact), database, "revenue_cleaned", location)
    clean = spark.table(f"{database}.revenue_cleaned")
    suite = SeriesModels(clean, PRODUCT_SERIES_KEYS, WAREHOUSE_ORDER, folder=f"{location.rstrip('/')}/_series/{uuid.uuid4().hex}", stored=True)
    # Forecasts and metrics both need the models: train each family once.
    models_dir = f"{location.rstrip('/')}/_models"
    suite.store_models({"linear": f"{models_dir}/linear", "boosted": f"{models_dir}/boosted"})
    _load(suite.combined_forecasts(), database, "revenue_forecasts", location)
    _load(suite.combined_metrics(), database, "model_metrics", location)
    names = ["revenue_cleaned", "revenue_forecasts", "model_metrics"]
    return _counts(spark, [(n, spark.table(f"{database}.{n}").count()) for n in names], "table_name")


def kpi_refresh_run(spark: SparkSession, upload: DataFrame, forecasts: DataFrame, database: str,
                    location: str, as_of=None) -> DataFrame:
    """Load the cleaned revenue table and refresh the seven KPI tables from it."""
    _create_database(spark, database, location)
    _load(clean_features(upload), database, "revenue_cleaned", location)
    clean = spark.table(f"{database}.revenue_cleaned")
    tables = kpi_tables(clean, forecasts, as_of)
    for name, df in tables.items():
        _load(df, database, name, location)
    names = ["revenue_cleaned", *tables]
    return _counts(spark, [(n, spark.table(f"{database}.{n}").count()) for n in names], "table_name")


def kpi_tables(clean: DataFrame, forecasts: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The seven KPI results of a cleaned table, by query name."""
    return {
        "kpi_monthly_summary": kpi.monthly_summary(clean),
        "kpi_department_summary": kpi.department_summary(clean),
        "kpi_region_ranking": kpi.region_ranking(clean),
        "kpi_budget_status": kpi.budget_status(clean, as_of=as_of),
        "kpi_rolling_trend": kpi.rolling_trend(clean),
        "kpi_forecast_vs_actual": kpi.forecast_vs_actual(clean, forecasts),
        "kpi_top_anomalies": kpi.top_anomalies(clean),
    }


def _load(df: DataFrame, database: str, table: str, location: str, mode: str = "replace") -> None:
    """Load a table of ``database`` stored in its own folder under ``location``."""
    warehouse.load_table(df, f"{database}.{table}", mode=mode, path=f"{location.rstrip('/')}/{table}")


def _create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def model_run(spark: SparkSession, suite: SeriesModels, family: str, output_dir: str,
              n: int = 10) -> Mapping[str, DataFrame]:
    """Train one model family, save its models and all metrics, return the outputs."""
    from finplan.operators.training import top_series

    suite.store_models({family: f"{output_dir}/models"})
    metrics = suite.linear_metrics if family == "linear" else suite.boosted_metrics
    files.write_parquet(metrics, f"{output_dir}/metrics")
    saved = spark.read.parquet(f"{output_dir}/metrics")
    out = {"top": top_series(saved, suite.keys, n), "metrics": saved}
    if family != "linear":
        saved_models = model_store.load_models(spark, f"{output_dir}/models")
        from finplan.operators.boosting import feature_importance

        files.write_parquet(feature_importance(saved_models), f"{output_dir}/importance")
        out["importance"] = spark.read.parquet(f"{output_dir}/importance")
    return out
