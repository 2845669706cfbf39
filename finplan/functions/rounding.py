"""Rounding and guarded percentages.

Two rounding rules are in use.  The row-level planning rules round half to
even after scaling in binary (``rint(x * 10^d) / 10^d``); the KPI queries
round half away from zero after scaling (``round(x * 10^d) / 10^d``).  Both
scale first, so ``1.005`` rounds to ``1.0`` under either rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c, digits: int = 2) -> Column:
    """Round half to even at ``digits`` places, scaling in binary first."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale + F.lit(0.0)


def round_half_up(c, digits: int = 2) -> Column:
    """Round half away from zero at ``digits`` places, scaling in binary first."""
    scale = float(10 ** digits)
    return F.round(_col(c) * scale, 0) / scale + F.lit(0.0)


def pct_or_zero(num, den, digits: int = 2) -> Column:
    """``round_even(num / den * 100)``; 0 when ``den`` is 0, null when it is null."""
    num, den = _col(num), _col(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(round_even(F.try_divide(num, den) * 100.0, digits))


def pct_or_null(num, den, digits: int = 2) -> Column:
    """``round_half_up(100 * num / den)``; null when ``den`` is 0 or null."""
    num, den = _col(num), _col(den)
    return round_half_up(F.try_divide(num * 100.0, F.nullif(den, F.lit(0.0))), digits)
