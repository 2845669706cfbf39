"""Steps of the jobs that leave something behind: quarantines, stored models, logged warnings and errors."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from finplan.functions.periods import is_valid_period
from finplan.plans import queries
from finplan.session import shared_dir
from finplan.settings import SERIES_KEYS
from finplan.sources.upload import require_columns


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_missing_column_error_names_it_and_lists_the_others(spark):
    with pytest.raises(ValueError, match="no column b; its columns are a, c"):
        require_columns(spark.createDataFrame([(1, 2)], "a int, c int"), ["a", "b"])


def test_clean_features_quarantines_invalid_periods(spark, folder):
    clean = queries.clean_features(spark, folder)
    sent = queries.upload(spark, folder)
    kept = spark.read.parquet(shared_dir(spark, "clean_features", "quarantine"))
    assert kept.count() == sent.where(~is_valid_period("period")).count() > 0
    assert kept.count() + clean.count() == sent.count()


def test_short_series_are_logged(spark, folder, caplog):
    with caplog.at_level(logging.WARNING):
        short = queries.series_coverage(spark, folder).where("not trainable").count()
    assert short and f"{short} series" in caplog.text


def test_boosted_forecasts_stay_within_the_trained_range(spark, folder):
    models = queries.boosted_train(spark, folder)
    assert all("/models/" in f for f in models.inputFiles())  # stored and read back
    forecasts = queries.boosted_forecast(spark, folder)
    outside = forecasts.join(models.select(*SERIES_KEYS, "target_min", "target_max"), list(SERIES_KEYS)).where(
        (F.col("forecast") < F.col("target_min") - 0.01) | (F.col("forecast") > F.col("target_max") + 0.01))
    assert forecasts.count() > 0 and outside.count() == 0


def test_planning_run_logs_hold_out_errors(spark, folder, caplog):
    with caplog.at_level(logging.INFO, logger="finplan.plans.jobs"):
        written = queries.planning_run(spark, folder).count()
    assert written == 6
    assert caplog.text.count("Hold-out errors") == 2
