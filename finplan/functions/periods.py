"""Month periods: validation, parsing and formatting.

A valid period is four digits, a hyphen and a month from 1 to 12 written with
one or two digits (``2024-3`` or ``2024-03``).  Anything else, including
surrounding spaces, a trailing line break, a day part or another separator,
is invalid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the end of the text; ``$`` would also accept a final line break.
VALID_PERIOD = r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_period(c) -> Column:
    """True when the text is a valid year-month; false for null."""
    c = _col(c)
    return F.coalesce(c.rlike(VALID_PERIOD), F.lit(False))


def parse_period(c) -> Column:
    """First day of the month of a valid period text, else null."""
    c = _col(c)
    year = F.substring_index(c, "-", 1).cast("int")
    month = F.substring_index(c, "-", -1).cast("int")
    return F.when(is_valid_period(c), F.make_date(year, month, F.lit(1)))


def month_text(c) -> Column:
    """A date as ``YYYY-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def _angle(m: int) -> float:
    return 2 * math.pi * m / 12


# sin(2*pi*m/12) and cos(2*pi*m/12) for months 1 to 12, evaluated once on the
# Python side so every executor uses bit-identical values.
MONTH_SIN: tuple[float, ...] = tuple(math.sin(_angle(m)) for m in range(1, 13))
MONTH_COS: tuple[float, ...] = tuple(math.cos(_angle(m)) for m in range(1, 13))


def month_sin(month) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in MONTH_SIN]), _col(month))


def month_cos(month) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in MONTH_COS]), _col(month))


def quarter_of(month) -> Column:
    return (F.floor((_col(month) - 1) / 3) + 1).cast("int")
