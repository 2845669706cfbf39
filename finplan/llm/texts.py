"""Shared plumbing: running a Python text function over a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from finplan.workers import ship_package

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
#: ``bytes.split()`` with no argument splits at exactly these six bytes.
WORD = r"[^\x20\x09-\x0D]+"

ROWS_AT_ONCE = 256


def map_texts(df: DataFrame, text: str, keep: Sequence[str], fields: Sequence[T.StructField],
              start: Callable[[], Callable[[list[str]], list[tuple]]]) -> DataFrame:
    """Add columns computed from a text column by a Python function.

    ``start`` is called once per task and returns a function that maps a list
    of texts to one tuple of ``fields`` values each.  A null text is passed as
    the empty string.  The result has the ``keep`` columns and then ``fields``;
    a kept column whose name is among ``fields`` is replaced.
    """
    made = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in made]
    source = df.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text_"))
    schema = T.StructType([df.schema[c] for c in keep] + list(fields))
    arrow = to_arrow_schema(schema)
    new = [arrow.field(i) for i in range(len(keep), len(arrow))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = fn(part.column(len(keep)).to_pylist())
                columns = [pa.array(values, type=f.type) for f, values in zip(new, zip(*rows))]
                kept = [part.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(kept + columns, names=[*keep, *[f.name for f in new]])

    ship_package()
    return source.mapInArrow(run, schema)


def ship(df: DataFrame, value: object) -> Broadcast:
    """Send a value of bounded size, such as a model's weights or a vocabulary, to all workers once.

    It must consist of built-in or NumPy types, as workers may not have this package installed.
    """
    return df.sparkSession.sparkContext.broadcast({"value": value})


def once_per_worker(shipped: Broadcast, make: Callable[[object], object]) -> object:
    """What ``make`` builds from a shipped value, built once in each worker process and used by all its tasks.

    Such an object may remember what it has worked out, so long as that never changes its results.
    """
    box = shipped.value
    if "made" not in box:
        box["made"] = make(box["value"])
    return box["made"]
