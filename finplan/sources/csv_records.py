"""Large CSV files with line breaks inside quoted cells, read by several tasks.

Whether a line break ends a record depends on all quotes before it, so Spark
reads such a file as a whole.  Here every byte range of a file first works out,
for both ways it may begin (inside a quoted cell or not), how it ends.  Chaining
these answers tells how each range really begins; the ranges are then cut into
records side by side, and records that cross a border are put together from
their parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finplan.workers import ship_package

# A quote opens a quoted cell only at the cell's start, and two of them inside it stand for one.
# What follows the closing quote belongs to the cell up to the next comma.
_CELL = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_PLAIN = re.compile(rf"{_CELL}(?:,{_CELL})*+\Z", re.S)
_QUOTED = re.compile(rf'(?:[^"]++|"")*+"[^,]*+(?:,{_CELL})*+\Z', re.S)


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether the break after a line lies inside a quoted cell; ``quoted`` tells if the one before it does."""
    return quoted if '"' not in line else not (_QUOTED if quoted else _PLAIN).match(line)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], Iterable[str]]]:
    """Lines in stretches of one byte range, named by file and start."""
    for batch in batches:
        files, starts, lines = (batch.column(i).to_pylist() for i in range(3))
        first = 0
        for i in range(1, len(lines) + 1):
            if i == len(lines) or starts[i] != starts[first] or files[i] != files[first]:
                yield (files[first], starts[first]), lines[first:i]
                first = i


def range_ends(lines: DataFrame) -> DataFrame:
    """Per range of a file, whether it ends inside a quoted cell if it begins outside (``plain``) or inside one (``quoted``).

    ``returns`` tells if its first line ends with a carriage return.
    """
    def run(batches):
        name, ends, returns = None, (False, True), False
        for own, stretch in _ranges(batches):
            if own != name:
                if name is not None:
                    yield row(name, ends, returns)
                name, ends, returns = own, (False, True), stretch[0].endswith("\r")
            for line in stretch:
                if '"' in line:
                    ends = ends_quoted(line, ends[0]), ends_quoted(line, ends[1])
        if name is not None:
            yield row(name, ends, returns)

    def row(name, ends, returns):
        return pa.RecordBatch.from_pylist([{"file": name[0], "start": name[1], "plain": ends[0], "quoted": ends[1], "returns": returns}])

    ship_package()
    return lines.mapInArrow(run, "file long, start long, plain boolean, quoted boolean, returns boolean")


def range_starts(ends: DataFrame) -> DataFrame:
    """Per range, whether it begins ``inside`` a quoted cell, and whether its file's lines end with carriage ``returns``.

    Only the few answers of a file's ranges are chained, not its lines.
    """
    ranges = ends.groupBy("file").agg(F.min_by("returns", "start").alias("returns"), F.sort_array(F.collect_list(F.struct("start", "plain", "quoted"))).alias("ranges"))
    chained = F.aggregate(
        "ranges", F.struct(F.lit(False).alias("now"), F.array().cast("array<struct<start:long,inside:boolean>>").alias("done")),
        lambda acc, r: F.struct(F.when(acc["now"], r["quoted"]).otherwise(r["plain"]).alias("now"),
                                F.concat(acc["done"], F.array(F.struct(r["start"].alias("start"), acc["now"].alias("inside")))).alias("done")))
    return ranges.select("file", "returns", F.inline(chained["done"]))


def cut_records(lines: DataFrame) -> DataFrame:
    """Whole records, and the parts of those that cross a border of ranges.

    ``lines`` also tells whether its range begins ``inside`` a quoted cell and
    whether its file ends lines with carriage ``returns``, which are then taken off.
    ``part`` is 0 for a whole record, 1 for the part that a range begins with and
    2 for one that is still open at its end.  The first record of a file, its
    header, is left out.
    """
    def run(batches):
        name, open_, quoted, kind, header = None, [], False, 0, False

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.string()))],
                                              names=["file", "start", "part", "record"])

        for batch in batches:
            rows = []
            inside, returns = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            at = 0
            for own, stretch in _ranges([batch]):
                if own != name:
                    if open_:
                        rows.append((*name, kind if kind == 1 else 2, "\n".join(open_)))
                    name, open_, quoted, header = own, [], inside[at], own[1] == 0
                    kind = int(quoted)
                strip = returns[at]
                at += len(stretch)
                for line in stretch:
                    line = line.removesuffix("\r") if strip else line
                    open_.append(line)
                    quoted = ends_quoted(line, quoted)
                    if not quoted:
                        if not header:
                            rows.append((*name, kind, "\n".join(open_)))
                        open_, kind, header = [], 0, header and not line.strip()
            yield batch_of(rows)
        if open_:
            yield batch_of([(*name, kind if kind == 1 else 2, "\n".join(open_))])

    ship_package()
    return lines.mapInArrow(run, "file long, start long, part int, record string")


def read_records(spark: SparkSession, path: str, options: Mapping[str, str]) -> DataFrame:
    """Read CSV files with a header row as text, like Spark's reader with ``multiLine``, but with several tasks per file.

    ``options`` are that reader's.  Cells are separated by commas and quoted by
    double quotes; an unfinished quoted cell runs to the end of its file.
    """
    schema = spark.read.options(**options).csv(path).schema
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    starts = range_starts(range_ends(lines))
    cut = cut_records(lines.join(F.broadcast(starts), ["file", "start"]).select("file", "start", "value", "inside", "returns"))

    order = Window.partitionBy("file").orderBy("start", "part")
    parts = cut.where("part > 0").withColumn("_of_", F.sum((F.col("part") == 2).cast("int")).over(order))
    joined = parts.groupBy("file", "_of_").agg(F.sort_array(F.collect_list(F.struct("start", "part", "record"))).alias("parts")).select(
        F.array_join("parts.record", "\n").alias("record"))
    records = cut.where("part = 0").select("record").unionByName(joined).where("record != ''")
    names = [f"_{i}" for i in range(len(schema))]
    cells = F.from_csv("record", ", ".join(f"{n} string" for n in names), {k: v for k, v in options.items() if k not in ("header", "inferSchema")})
    return records.select(cells.alias("cells")).select(*[F.col(f"cells.{n}").alias(f.name) for n, f in zip(names, schema)])
