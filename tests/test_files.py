"""Written outputs come back as they were, and a second run leaves the first one's result alone."""

from __future__ import annotations

import datetime as dt

from conftest import as_multiset
from finplan.plans import queries
from finplan.sources import files


def test_csv_keeps_empty_text_apart_from_null(spark, scratch_dir):
    texts = ["", None, "\\N", "\\\\N", "N", " x ", 'a "b", c', "two\nlines", "\\", "é"]
    rows = [(t, i if i % 3 else None, i / 7 if i % 2 else None, dt.date(2024, 1, 1 + i) if i % 4 else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, n int, value double, day date")
    back = files.csv_roundtrip(spark, df, f"{scratch_dir}/out")
    assert back.schema == df.schema and as_multiset(back.collect(), df.columns) == as_multiset(df.collect(), df.columns)



def test_results_outlive_the_next_run(spark, data_root):
    first = queries.upload_period_check(spark, f"{data_root}/sf0.001")
    again = queries.upload_period_check(spark, f"{data_root}/sf0.001")
    assert as_multiset(first.collect(), first.columns) == as_multiset(again.collect(), again.columns)
