"""Column functions on odd values."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from finplan.functions import money
from finplan.functions.money import from_cents, parse_count, parse_money, sum_cents
from finplan.functions.periods import is_valid_period, month_text, parse_period
from finplan.functions.rounding import pct_or_null, pct_or_zero, round_even, round_half_up


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("12", 12.0), (" 12.5 ", 12.5), ("-3", -3.0), ("+.5", 0.5), ("1e3", 1000.0), ("7.", 7.0),
    ("n/a", None), ("NaN", None), ("inf", None), ("1,234.56", None), ("$12", None),
    ("12d", None), ("(12)", None), ("", None), (None, None),
])
def test_parse_money(spark, text, expected):
    assert _one(spark, parse_money, text) == expected


@pytest.mark.parametrize("text,expected", [("3", 3), ("3.0", 3), ("3.5", None), ("x", None)])
def test_parse_count(spark, text, expected):
    assert _one(spark, parse_count, text) == expected


@pytest.mark.parametrize("text,valid,day", [
    ("2024-03", True, dt.date(2024, 3, 1)), ("2024-3", True, dt.date(2024, 3, 1)),
    ("2024-12", True, dt.date(2024, 12, 1)), ("2024-13", False, None), ("2024-00", False, None),
    (" 2024-03", False, None), ("2024-03\n", False, None), ("2024-03-01", False, None),
    ("2024/03", False, None), ("24-03", False, None), (None, False, None),
])
def test_periods(spark, text, valid, day):
    assert _one(spark, is_valid_period, text) is valid
    assert _one(spark, parse_period, text) == day


def test_month_text(spark):
    assert _one(spark, month_text, dt.date(2024, 3, 1), "date") == "2024-03"


@pytest.mark.parametrize("value,even,half_up", [
    (2.345, 2.35, 2.35), (0.125, 0.12, 0.13), (-0.125, -0.12, -0.13), (1.005, 1.0, 1.0), (-0.001, 0.0, 0.0),
])
def test_rounding(spark, value, even, half_up):
    assert _one(spark, round_even, value, "double") == even
    assert _one(spark, round_half_up, value, "double") == half_up


def test_guarded_percentages(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (1.0, 3.0)], "n double, d double")
    rows = df.select(pct_or_zero("n", "d").alias("z"), pct_or_null("n", "d").alias("u")).collect()
    assert [r["z"] for r in rows] == [0.0, None, 33.33]
    assert [r["u"] for r in rows] == [None, None, 33.33]


def test_cent_sums_are_exact_in_any_order(spark):
    values = [0.1, 0.2, 0.3, 1e9 + 0.01, -1e9, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    a = df.agg(from_cents(sum_cents("v")).alias("s")).first()["s"]
    b = df.repartition(5).orderBy(F.rand(3)).agg(from_cents(sum_cents("v")).alias("s")).first()["s"]
    assert a == b == 0.61


def test_deviation_has_the_same_bits_in_any_order(spark):
    pick = random.Random(1)
    values = [round(9e8 + pick.gauss(0, 3), 2) for _ in range(3_000)] + [None, float("nan")]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    found = {rows.repartition(n, F.rand(n)).agg(money.sample_deviation("v")).first()[0] for n in (1, 3, 8)}
    assert len(found) == 1 and found.pop() == pytest.approx(statistics.stdev(Fraction(str(v)) for v in values[:3_000]), rel=1e-14)
    assert rows.limit(1).agg(money.sample_deviation("v")).first()[0] is None
    assert rows.where("false").agg(money.sample_deviation("v")).first()[0] is None
