"""Reports keep their reading order across files."""

from __future__ import annotations

from finplan.plans import ordered, queries


def test_positions_follow_the_order_across_files(spark, scratch_dir):
    rows = [(f"2024-{m:02d}", d, None if (m + i) % 5 == 0 else float((m * 7 + i) % 4)) for m in range(1, 13) for i, d in enumerate(["B", "a", None, "É"])]
    df = spark.createDataFrame(rows, "period string, department string, total_actual double").repartition(3)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "5")
    try:
        ordered.write_in_order(df, ("-total_actual",), f"{scratch_dir}/report")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    got = sorted((r["position"], r["period"], r["department"], r["total_actual"]) for r in ordered.read_with_positions(spark, f"{scratch_dir}/report").collect())
    want = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0], r[1] is None, r[1] or ""))
    assert got == [(i, *r) for i, r in enumerate(want, 1)]
