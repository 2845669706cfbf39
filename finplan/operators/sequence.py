"""Row-counting features over series: positions, lags and trailing means.

A series is the rows that share its key columns, ordered by period and then by
the tie-breaking columns.  The frames count rows, not months: a gap in a series
shifts its lags, and several rows in one month each take a position.  Rows
with a null key column belong to no series and get null features.

No task has to hold a whole series.  Rows are numbered within their month, and
the row counts of the earlier months, one small row per series month, are added.
The numbered series is then cut into blocks of consecutive rows, and each block
also gets copies of the few rows before it that its frames look back to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finplan.functions.money import to_cents

BLOCK_ROWS = 10_000


def order_columns(order: Sequence[str]) -> list[Column]:
    """Ascending, nulls-last sort columns."""
    return [F.col(c).asc_nulls_last() for c in order]


def keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def add_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], position: str = "_pos",
                  size: str | None = None, place: str | None = None, monthly: bool = False) -> DataFrame:
    """Add each row's 1-based position in its series.

    The first column of ``order`` is the period, which must not be null.  In
    rows that belong to no series the position has no meaning.  ``size`` names
    a column for the series' number of rows, null in such rows; ``place`` one
    for the row's rank within its month, which rows with equal ``order`` share,
    so that the period and the place sort a series as ``order`` does.  ``monthly``
    says that no series has two rows in a month: then it is short, and one window numbers it.
    """
    if monthly:
        series = Window.partitionBy(*keys)
        added = {position: F.row_number().over(series.orderBy(order[0]))}
        if place:
            added[place] = F.lit(1)
        if size:
            added[size] = F.when(keys_present(keys), F.count("*").over(series))
        return df.withColumns(added)
    cell = [*keys, order[0]]
    earlier = Window.partitionBy(*keys).orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    # Partitioned by series, the months are counted and added up without another shuffle.
    months = df.where(keys_present(keys)).select(*cell).repartition(*keys).groupBy(*cell).agg(F.count("*").alias("_rows"))
    offsets = months.select(*cell, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
                            *([F.sum("_rows").over(Window.partitionBy(*keys)).alias(size)] if size else []))
    month = Window.partitionBy(*cell).orderBy(*order_columns(order[1:] or order))
    added = {position: F.row_number().over(month) + F.coalesce("_offset", F.lit(0))}
    if place:
        added[place] = F.rank().over(month)
    return df.join(offsets, on=cell, how="left").withColumns(added).select(*df.columns, *added, *([size] if size else []))


def add_lags_and_means(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str = "actual_revenue",
    lags: dict[str, int] | None = None,
    means: dict[str, int] | None = None,
    block_rows: int = BLOCK_ROWS,
    place: str | None = None,
    monthly: bool = False,
) -> DataFrame:
    """Add lag columns and trailing means of ``value`` per series.

    ``lags`` maps an output name to how many rows back it looks; ``means``
    maps an output name to a frame length in rows, the current row included.
    A mean is taken over the rows present (short frames at a series start)
    in exact cents and rounded half to even to cents.  ``block_rows`` must be
    at least the furthest look back.  ``place`` and ``monthly`` are those of
    :func:`add_positions`; monthly series are not cut into blocks.
    """
    lags = {"lag_1m": 1, "lag_12m": 12} if lags is None else lags
    means = {"rolling_3m_avg": 3, "rolling_12m_avg": 12} if means is None else means
    reach = max([*lags.values(), *[k - 1 for k in means.values()]])
    present = keys_present(keys)

    placed = add_positions(df, keys, order, place=place, monthly=monthly)
    index = F.col("_pos") - 1
    own = F.floor(index / block_rows)
    looked_back_to = present & (index % block_rows >= block_rows - reach)
    blocks = F.when(looked_back_to, F.array(own, own + 1)).otherwise(F.array(own))
    if not monthly:
        placed = placed.select("*", F.posexplode(blocks).alias("_copy", "_block"))

    w = Window.partitionBy(*keys, *([] if monthly else ["_block"])).orderBy(order[0] if monthly else "_pos")
    cents = to_cents(value)
    cols = {}
    for name, k in means.items():
        frame = w.rowsBetween(-(k - 1), Window.currentRow)
        mean_cents = F.sum(cents).over(frame).cast("double") / F.count(cents).over(frame)
        cols[name] = F.when(present, F.rint(mean_cents) / 100.0 + F.lit(0.0))
    for name, k in lags.items():
        cols[name] = F.when(present, F.lag(F.col(value), k).over(w))
    out = placed.withColumns(cols)
    return (out if monthly else out.where("_copy = 0")).drop("_pos", "_copy", "_block")
