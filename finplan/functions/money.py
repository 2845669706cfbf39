"""Exact money arithmetic and number parsing.

Float sums depend on the order rows arrive in, so totals are summed as whole
cents in a 38-digit decimal, which neither a large cell nor a very large table
overflows, and divided once.  A mean to cents is
``rint(sum_cents / count) / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  Surrounding white space is allowed.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

CENTS = 100.0
CENTS_TYPE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def to_cents(c) -> Column:
    """Whole cents of a money value (null and NaN give null)."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(F.rint(c * CENTS)).cast(CENTS_TYPE)


def sum_cents(c) -> Column:
    """Aggregate: exact sum of a money column in cents (null when all null)."""
    return F.sum(to_cents(c))


def sample_deviation(c) -> Column:
    """Aggregate: sample standard deviation of a money column; null below two values.

    Squares are summed in whole cents and moved to the whole mean before the
    one rounding, so the result has the same bits in whatever order rows arrive.
    """
    cents = to_cents(c)
    n, total = F.count(cents).cast(CENTS_TYPE), F.sum(cents)
    mean = F.call_function("div", total, F.nullif(n, F.lit(0).cast(CENTS_TYPE))).cast("decimal(19,0)")
    around = F.sum(cents * cents) - mean * total - mean * (total - n * mean)
    rest = (total - n * mean).cast("double")
    count = n.cast("double")
    return F.sqrt(F.try_divide(around.cast("double") - F.try_divide(rest * rest, count), F.nullif(count - 1, F.lit(0.0)))) / CENTS


def from_cents(c) -> Column:
    """Money value of a cents column."""
    return _col(c).cast("double") / CENTS


def parse_money(c) -> Column:
    """Text to double when it is a plain decimal number, else null.

    ``n/a``, ``NaN``, ``inf``, ``1,234.56``, ``$12``, ``12d`` and ``(12)`` all
    give null.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_count(c) -> Column:
    """Text to bigint when it is a plain decimal number with a whole value."""
    value = parse_money(c)
    return F.when(value == F.floor(value), value.try_cast("bigint"))
