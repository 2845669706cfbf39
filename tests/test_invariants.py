"""Results do not depend on input order or partitioning; cleaning keeps rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import as_multiset
from finplan.operators.cleaning import cast_types, impute_nulls
from finplan.operators.features import clean_features
from finplan.operators.reports import budget_variance, series_coverage
from finplan.sources.upload import scan_upload, valid_period_rows


def _upload(spark, data_root, scale="sf0.001"):
    return scan_upload(spark, f"{data_root}/{scale}/revenue_upload.parquet")


def test_clean_features_ignore_order_and_partitioning(spark, data_root):
    raw = _upload(spark, data_root)
    a = clean_features(raw)
    b = clean_features(raw.repartition(13).orderBy(F.rand(5)))
    cols = a.columns
    assert as_multiset(a.collect(), cols) == as_multiset(b.collect(), cols)


def test_clean_features_keep_every_valid_row(spark, data_root):
    for scale in ("sf0.001", "odd"):
        raw = _upload(spark, data_root, scale)
        assert clean_features(raw).count() == valid_period_rows(raw).count()
        assert impute_nulls(cast_types(raw)).count() == valid_period_rows(raw).count()


def test_report_totals_agree_with_rows(spark, data_root):
    clean = clean_features(_upload(spark, data_root, "odd"))
    cells = budget_variance(clean)
    kept = clean.where(F.col("department").isNotNull())
    total_rows = kept.agg(F.sum(F.rint(F.col("actual_revenue") * 100).cast("bigint"))).first()[0]
    total_cells = cells.agg(F.sum(F.rint(F.col("actual_revenue") * 100).cast("bigint"))).first()[0]
    assert total_rows == total_cells


def test_series_coverage_counts_every_series(spark, data_root):
    clean = clean_features(_upload(spark, data_root))
    coverage = series_coverage(clean)
    n_series = clean.where("department IS NOT NULL AND region IS NOT NULL").select("department", "region").distinct()
    assert coverage.count() == n_series.count()
