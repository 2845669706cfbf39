"""The variance and load queries against independent SQL over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from conftest import as_multiset
from finplan.plans import queries, sql

TABLES = ("revenue_upload", "revenue_actuals", "revenue_budget", "forecast_submissions")


def _duck(sf_dir: str, statement: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(statement)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(sql.check_sql()))
def test_query_matches_sql(spark, data_root, name, scale):
    sf_dir = f"{data_root}/{scale}"
    expected, cols = _duck(sf_dir, sql.check_sql()[name])
    got = getattr(queries, name)(spark, sf_dir)
    assert got.columns == cols
    assert as_multiset(got.collect(), cols) == as_multiset(expected, cols)


def test_odd_tables_match_sql(spark, data_root):
    """Nulls, repeated rows and repeated keys give the same cells both ways."""
    odd = f"{data_root}/odd"
    for name in sorted(sql.check_sql()):
        expected, cols = _duck(odd, sql.check_sql()[name])
        got = getattr(queries, name)(spark, odd)
        assert as_multiset(got.collect(), cols) == as_multiset(expected, cols), name
