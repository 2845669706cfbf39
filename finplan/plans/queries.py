"""Named queries over a folder of planning tables.

Every function takes a session and the folder holding ``revenue_upload``,
``revenue_actuals``, ``revenue_budget`` and ``forecast_submissions`` (one
Parquet file or folder each) and returns a DataFrame.  Queries that write
outputs put them under the session's shared folder (``spark.checkpoint.dir``)
and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finplan.operators import boosting, forecasting, history, reports, training
from finplan.operators.cleaning import cast_types as _cast, impute_nulls as _impute, null_audit as _audit
from finplan.operators.cleaning import warn_on_missing
from finplan.operators.features import (
    UPLOAD_ORDER,
    add_budget_variance,
    add_calendar,
    add_margin,
    add_period_index,
    add_yoy_variance,
    clean_features as _clean,
    clean_rows,
    warehouse_clean_features as _wclean,
    warehouse_clean_rows,
)
from finplan.operators.sequence import add_lags_and_means
from finplan.plans import jobs, ordered, outlook, restatement
from finplan.plans.modeling import SeriesModels
from finplan.session import shared_dir
from finplan.settings import FEATURES, PRODUCT_SERIES_KEYS, SERIES_KEYS
from finplan.sources import files, models as model_store
from finplan.sources.upload import invalid_period_rows, scan_upload

# Reporting date of the planning calendar the queries answer for.
AS_OF = dt.date(2025, 12, 31)
# Cut-off month of the back-tests: train before it, score after it.
BACKTEST_CUTOFF = dt.date(2025, 1, 1)
# Warehouse rows loaded from here on came after the year's close.
YEAR_CLOSED = dt.datetime(2026, 2, 1)

# Sorts the rows of a series once each has its place within the month.
PLACED = ["period", "_place"]

ROW_KEYS = ["period", "department", "region", "product_line", "actual_revenue"]


def _path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def upload(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_upload(spark, _path(base_dir, "revenue_upload"))


def actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(_path(base_dir, "revenue_actuals"))


def budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(_path(base_dir, "revenue_budget"))


def forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(_path(base_dir, "forecast_submissions"))


def _imputed(spark, base_dir) -> DataFrame:
    return _impute(_cast(upload(spark, base_dir)))


def _run_folder(spark) -> str:
    """A new shared folder for the tables of one run."""
    return shared_dir(spark, "series_models", uuid.uuid4().hex)


def _suite(spark, base_dir, *extra: str) -> SeriesModels:
    return SeriesModels(_clean(upload(spark, base_dir), place="_place"), SERIES_KEYS, PLACED, folder=_run_folder(spark), extra=extra)


# Revenue file: scan, quarantine, typing and imputation.

def upload_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The revenue file as sent: every row and cell as text."""
    return upload(spark, base_dir)


def upload_period_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with an invalid period, written to the quarantine folder and read back."""
    path = shared_dir(spark, "upload_period_check", uuid.uuid4().hex)
    files.write_parquet(invalid_period_rows(upload(spark, base_dir)), path)
    return spark.read.parquet(path)


def cast_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cast(upload(spark, base_dir))


def impute_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return _imputed(spark, base_dir)


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls left in the required columns; logs a warning when there are any."""
    audit = _audit(_imputed(spark, base_dir))
    warn_on_missing(audit.first())
    return audit


# Row features.

def row_budget_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_budget_variance(_imputed(spark, base_dir)).select(
        *ROW_KEYS, "budget_revenue", "variance_vs_budget", "variance_pct_budget", "budget_flag")


def row_yoy_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_yoy_variance(_imputed(spark, base_dir)).select(
        *ROW_KEYS, "prior_year_revenue", "variance_vs_prior_year", "yoy_growth_pct")


def gross_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_margin(_imputed(spark, base_dir)).select(*ROW_KEYS, "cost", "gross_margin", "gross_margin_pct")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_calendar(_imputed(spark, base_dir)).select(*ROW_KEYS, "quarter", "month_sin", "month_cos", "is_q4")


def period_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_period_index(_imputed(spark, base_dir)).select(*ROW_KEYS, "period_index")


def rolling_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    out = add_lags_and_means(_imputed(spark, base_dir), SERIES_KEYS, UPLOAD_ORDER, lags={})
    return out.select(*ROW_KEYS, "rolling_3m_avg", "rolling_12m_avg")


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    out = add_lags_and_means(_imputed(spark, base_dir), SERIES_KEYS, UPLOAD_ORDER, means={})
    return out.select(*ROW_KEYS, "lag_1m", "lag_12m")


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(upload(spark, base_dir))


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_rows(upload(spark, base_dir))


def clean_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of every row with a valid period; the other rows are written to a quarantine folder."""
    jobs.write_quarantine(upload(spark, base_dir), shared_dir(spark, "clean_features", "quarantine"))
    return _features(spark, base_dir)


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span and usable history per series; logs a warning about the series too short to train."""
    coverage = reports.series_coverage(_features(spark, base_dir))
    reports.warn_short_series(coverage)
    return coverage


# Variance reports.

def budget_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.budget_variance(_rows(spark, base_dir))


def budget_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.budget_exceptions(budget_variance(spark, base_dir))


def yoy_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.yoy_variance(_rows(spark, base_dir))


def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.executive_summary(_rows(spark, base_dir))


def zscore_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.zscore_anomalies(_rows(spark, base_dir))


def forecast_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.forecast_variance(_rows(spark, base_dir), forecasts(spark, base_dir))


def flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _rows(spark, base_dir)
    return reports.flag_counts(
        reports.budget_variance(clean),
        reports.forecast_variance(clean, forecasts(spark, base_dir), warn=False),
        reports.zscore_anomalies(clean),
    )


# KPI queries.


# Training and forecasting.

def _trained(spark: SparkSession, base_dir: str, *families: str) -> SeriesModels:
    """The modelling chain with the given families trained once and stored, each run in a folder of its own."""
    suite = _suite(spark, base_dir)
    run = uuid.uuid4().hex
    suite.store_models({f: shared_dir(spark, "models", run, f) for f in families})
    return suite


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suite(spark, base_dir, "product_line").training_rows.select(*ROW_KEYS, *FEATURES, "usable_rows")


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suite(spark, base_dir, "product_line").split.select(*ROW_KEYS, "split")


def feature_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.scaling_long(_suite(spark, base_dir).scaling)


def linear_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table as written and read back."""
    return _trained(spark, base_dir, "linear").linear_models


def linear_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trained(spark, base_dir, "linear").linear_metrics


def boosted_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table as written and read back."""
    return _trained(spark, base_dir, "boosted").boosted_models


def boosted_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trained(spark, base_dir, "boosted").boosted_metrics


def series_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suite(spark, base_dir).state


def future_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suite(spark, base_dir).future


def linear_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suite(spark, base_dir).linear_forecast()


def boosted_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suite(spark, base_dir).boosted_forecast()


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suite(spark, base_dir).importance()


def combined_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both families' forecasts, written as the revenue_forecasts output and read back."""
    path = shared_dir(spark, "combined_forecasts", uuid.uuid4().hex, "revenue_forecasts")
    df = _suite(spark, base_dir).combined_forecasts()
    files.write_csv(df, path)
    return files.read_csv(spark, path, df.schema)


def combined_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both families' hold-out metrics, written as the model_metrics output and read back."""
    path = shared_dir(spark, "combined_metrics", uuid.uuid4().hex, "model_metrics")
    df = _trained(spark, base_dir, "linear", "boosted").combined_metrics()
    files.write_csv(df, path)
    return files.read_csv(spark, path, df.schema)


def _backtest(spark: SparkSession, base_dir: str, family: str, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    raw = upload(spark, base_dir)
    full = clean_rows(raw)
    from finplan.functions.periods import parse_period

    before = raw.where(parse_period("period") < F.lit(cutoff))
    suite = SeriesModels(_clean(before, place="_place"), SERIES_KEYS, PLACED, folder=_run_folder(spark))
    fc = suite.linear_forecast() if family == "linear" else suite.boosted_forecast()
    return reports.compare_forecasts(reports.series_actuals(full), fc)


def linear_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear models trained before the cut-off, scored on the later actuals."""
    return _backtest(spark, base_dir, "linear")


def boosted_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted models trained before the cut-off, scored on the later actuals."""
    return _backtest(spark, base_dir, "boosted")


def department_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both families trained and forecast per department, pooling its regions."""
    clean = _clean(upload(spark, base_dir), place="_place")
    suite = SeriesModels(clean, ["department"], ["period", "region", "_place"], folder=_run_folder(spark))
    return suite.combined_forecasts()


# Warehouse.


def table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored forecasts loaded into a catalog table (replace) and read back."""
    database = "finplan_loads"
    location = shared_dir(spark, "warehouse", database)
    jobs._create_database(spark, database, location)
    jobs._load(forecasts(spark, base_dir), database, "revenue_forecasts", location, mode="replace")
    return spark.table(f"{database}.revenue_forecasts")


# Files and model tables.

def csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned table written as a CSV folder and read back."""
    return files.csv_roundtrip(spark, _features(spark, base_dir), shared_dir(spark, "csv_roundtrip", "revenue_cleaned"))


def _planning_outputs(spark: SparkSession, base_dir: str, fmt: str) -> DataFrame:
    return jobs.planning_run(spark, upload(spark, base_dir), shared_dir(spark, f"export_{fmt}"), fmt=fmt)


def export_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six planning outputs as CSV folders, with their read-back row counts."""
    return _planning_outputs(spark, base_dir, "csv")


def parquet_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six planning outputs as Parquet folders, with their read-back row counts."""
    return _planning_outputs(spark, base_dir, "parquet")


def linear_model_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear models saved as a model table and loaded back."""
    path = shared_dir(spark, "linear_model_store", uuid.uuid4().hex)
    model_store.save_models(_suite(spark, base_dir).linear_models, path)
    return model_store.load_models(spark, path)


def boosted_model_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted forecasts from the fitted models beside those from the reloaded ones."""
    suite = _suite(spark, base_dir)
    folder = shared_dir(spark, "boosted_model_store", uuid.uuid4().hex)
    suite.store_models({"boosted": f"{folder}/fitted"})
    fitted = suite.boosted_models
    path = f"{folder}/models"
    model_store.save_models(fitted, path)
    reloaded = model_store.load_models(spark, path)
    keys = list(SERIES_KEYS)
    saved = suite.boosted_forecast(fitted).select(*keys, "forecast_period", F.col("forecast").alias("forecast_saved"))
    back = suite.boosted_forecast(reloaded).select(*keys, "forecast_period",
                                                   F.col("forecast").alias("forecast_reloaded"))
    return saved.join(back, on=[*keys, "forecast_period"], how="full_outer")


# Movements over time.

def warehouse_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.warehouse_yoy_growth(actuals(spark, base_dir))


def forecast_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.forecast_run_history(spark.read.parquet(_path(base_dir, "forecast_run_archive")))


# Jobs.

def planning_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.planning_run(spark, upload(spark, base_dir), shared_dir(spark, "planning_run"))


def variance_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.variance_report_run(spark, upload(spark, base_dir), shared_dir(spark, "variance_report_run"))


def ordered_reports_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The variance reports and KPI results, written in reading order by each run to a folder of its own."""
    folder = shared_dir(spark, "ordered_reports", uuid.uuid4().hex)
    _rows(spark, base_dir).write.parquet(f"{folder}/revenue_cleaned")
    clean = spark.read.parquet(f"{folder}/revenue_cleaned")
    return ordered.ordered_reports(spark, clean, forecasts(spark, base_dir), folder, as_of=AS_OF)


def budget_outlook_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected revenue of the coming year against the approved budget, per month and department."""
    folder = shared_dir(spark, "budget_outlook", uuid.uuid4().hex)
    return outlook.budget_outlook(actuals(spark, base_dir), budget(spark, base_dir), folder, AS_OF)


def late_restatement_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the stored forecasts of the series moved that rows loaded after the year's close restate."""
    folder = shared_dir(spark, "late_restatements", uuid.uuid4().hex)
    return restatement.late_restatement_refresh(actuals(spark, base_dir), YEAR_CLOSED, folder)


def _model_run(spark: SparkSession, base_dir: str, family: str) -> DataFrame:
    out = jobs.model_run(spark, _suite(spark, base_dir), family, shared_dir(spark, f"{family}_model_run", uuid.uuid4().hex))
    return out["top"]


def linear_model_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best linear series; all models and metrics are written."""
    return _model_run(spark, base_dir, "linear")


def boosted_model_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best boosted series; models, metrics and importances are written."""
    return _model_run(spark, base_dir, "boosted")


def warehouse_planning_run(spark: SparkSession, base_dir: str) -> DataFrame:
    database = "finplan_warehouse"
    return jobs.warehouse_planning_run(spark, actuals(spark, base_dir), budget(spark, base_dir), database,
                                       shared_dir(spark, "warehouse", database), as_of=AS_OF, years=4)


def kpi_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    database = "finplan_kpi"
    return jobs.kpi_refresh_run(spark, upload(spark, base_dir), forecasts(spark, base_dir), database,
                                shared_dir(spark, "warehouse", database), as_of=AS_OF)
