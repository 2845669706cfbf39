"""CSV files cut into byte ranges give the same rows as when they are read whole."""

from __future__ import annotations

import random

import pytest

from conftest import as_multiset
from finplan.sources.csv_records import read_records
from finplan.sources.upload import CSV_TEXT_OPTIONS, scan_upload


def made_up_file(seed: int, end: str) -> str:
    """Cells with quoted commas, quotes and line breaks, stray quotes, empty cells and rows that are too short or too long."""
    pick = random.Random(seed)
    cells = ["plain", "", '""', '"a,b"', '"say ""x"""', f'"two{end}lines"', f'"{end}{end}"', '12" pipe', " padded ", "é中", '"x' + f"{end}y" * 40 + '"', '"",""']
    rows = [",".join(pick.choices(cells, weights=[9, 3, 1, 2, 2, 3, 1, 2, 2, 2, 0.3, 0.3], k=pick.choice([4, 4, 4, 4, 3, 5]))) for _ in range(400)]
    return end.join(['period,"the memo",c,d', *rows, ""])


@pytest.fixture
def small_ranges(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_ranges_give_the_rows_of_the_whole_file(spark, scratch_dir, small_ranges, end):
    for i in range(3):
        with open(f"{scratch_dir}/{i}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(made_up_file(i, end))
    assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 20
    whole = spark.read.options(**CSV_TEXT_OPTIONS).csv(scratch_dir)
    got = read_records(spark, scratch_dir, CSV_TEXT_OPTIONS)
    assert got.columns == whole.columns == ["period", "the memo", "c", "d"]
    assert as_multiset(got.collect(), got.columns) == as_multiset(whole.collect(), whole.columns)
    assert scan_upload(spark, scratch_dir, "csv").count() == whole.count() > 1000


def test_files_without_rows(spark, scratch_dir):
    with open(f"{scratch_dir}/only_header.csv", "w", encoding="utf-8") as f:
        f.write("period,department\n")
    got = read_records(spark, f"{scratch_dir}/only_header.csv", CSV_TEXT_OPTIONS)
    assert got.columns == ["period", "department"] and got.count() == 0
