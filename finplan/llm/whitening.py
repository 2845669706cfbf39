"""Whitening of embeddings: uncorrelated components of equal spread.

Entries are counted in steps of 1/64, so that sums are exact.  Every distinct
vector counts once towards the covariance, however often it occurs.  Rows are
packed into blocks of a distributed matrix, less the mean.  The covariance is
the product of that matrix, transposed, with itself; its eigenvectors, each over
the root of its eigenvalue, project the rows in a second product.

A tall matrix has one column of blocks, and the library places the blocks of a
product by their row and column.  To spread the work over all tasks, the blocks
are therefore laid out in a square: for the covariance block ``b`` of the left
side meets block ``b`` of the right side in a cell of their own, and the cells
are added up afterwards; for the projection the square is multiplied with the
whitening matrix repeated along a diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from finplan.llm.columns import stored
from finplan.workers import ship_package

COMPONENTS = 16
STEPS = 64
OFFSET = 1_000_000
BLOCK_ROWS = 4_096
#: The driver places the blocks of a product; it does so for this many at a time.
BLOCKS_AT_ONCE = 1 << 20
_LONG = 1 << 63


def in_steps(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``x``, the vector in whole steps; rows with null, missing or non-finite entries are left out."""
    entries = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(finite & (F.size(entries) > 0))
            .select(F.col(f"`{key}`").alias("key"), F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET).alias("x")))


def packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """The rows in blocks: ``task`` and ``part`` name a block, ``key`` lists its keys and ``x`` all entries, row by row."""
    with_key = "key" in rows.columns
    schema = T.StructType([T.StructField("task", T.IntegerType()), T.StructField("part", T.IntegerType()), T.StructField("n", T.IntegerType()),
                           *([T.StructField("key", T.ArrayType(rows.schema["key"].dataType))] if with_key else []),
                           T.StructField("x", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, count = 0, [], 0

        def block(table: pa.Table) -> pa.RecordBatch:
            values = [[TaskContext.get().partitionId()], [part], [table.num_rows]]
            arrays = [pa.array(v, pa.int32()) for v in values]
            for name in ("key", "x") if with_key else ("x",):
                column = table[name].combine_chunks()
                column = column.flatten() if name == "x" else column
                arrays.append(pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column).cast(arrow.field(name).type))
            return pa.RecordBatch.from_arrays(arrays, names=arrow.names)

        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= block_rows:
                table = pa.Table.from_batches(held)
                whole = count - count % block_rows
                for at in range(0, whole, block_rows):
                    yield block(table.slice(at, block_rows))
                    part += 1
                held, count = table.slice(whole).to_batches(), count - whole
        if count:
            yield block(pa.Table.from_batches(held))

    ship_package()
    return rows.mapInArrow(run, schema)


class Layout:
    """Numbers the blocks of a table and gives each a cell in a square."""

    def __init__(self, blocks: DataFrame) -> None:
        task, part = blocks.agg(F.max("task"), F.max("part")).first()
        self.parts = (part or 0) + 1
        self.count = 0 if task is None else (task + 1) * self.parts

    def portions(self, at_once: int) -> Iterator[tuple[int, int, int]]:
        """The first number and the one after the last of each portion, and the side of the square that holds it."""
        for first in range(0, self.count, at_once):
            end = min(self.count, first + at_once)
            yield first, end, isqrt(end - first - 1) + 1

    def numbered(self, blocks: DataFrame, first: int, end: int) -> DataFrame:
        number = F.col("task").cast("long") * self.parts + F.col("part")
        return blocks.withColumn("number", number - first).where((number >= first) & (number < end))


def centred(blocks: DataFrame, mean: np.ndarray) -> DataFrame:
    """``number`` and ``matrix``, the block's rows less the mean."""
    schema = T.StructType([T.StructField("number", T.LongType()), T.StructField("matrix", MatrixUDT())])
    kind = to_arrow_schema(schema).field("matrix").type

    def run(batches):
        for batch in batches:
            for number, x in zip(*(batch.column(i) for i in (0, 1))):
                values = np.asarray(x.values, np.int64).reshape(-1, len(mean)) - mean
                yield pa.RecordBatch.from_arrays([pa.array([number.as_py()], pa.int64()), dense(values, kind)], names=["number", "matrix"])

    ship_package()
    return blocks.select("number", "x").mapInArrow(run, schema)


def dense(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A matrix as the one value of an Arrow column."""
    flat = pa.array(values.ravel(order="F"))
    given = {"type": pa.array([1], pa.int8()), "numRows": pa.array([len(values)], pa.int32()), "numCols": pa.array([values.shape[1]], pa.int32()),
             "values": pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat), "isTransposed": pa.array([False])}
    return pa.StructArray.from_arrays([given[f.name].cast(f.type) if f.name in given else pa.nulls(1, f.type) for f in kind], fields=list(kind))


def block_matrix(blocks: DataFrame, row, column, shape: tuple[int, int], size: tuple[int, int]) -> BlockMatrix:
    """A distributed matrix with each block at (row, column), made without turning numbers into Python objects."""
    placed = blocks.select(F.struct(row.cast("long"), column.cast("long")), "matrix")
    return BlockMatrix(callMLlibFunc("createBlockMatrix", placed, *shape, *size), *shape)


def blocks_of(matrix: BlockMatrix) -> DataFrame:
    """The blocks of a distributed matrix as ``row``, ``column`` and ``matrix``."""
    found = callMLlibFunc("getMatrixBlocks", matrix._java_matrix_wrapper._java_model).toDF("at", "matrix")
    return found.select(F.col("at._1").alias("row"), F.col("at._2").alias("column"), "matrix")


def scatter(fit: DataFrame, mean: np.ndarray, block_rows: int, at_once: int) -> np.ndarray:
    """The sum over all rows of the products of their centred entries."""
    width, total, layout = len(mean), np.zeros(len(mean) ** 2), Layout(fit)

    def add(batches):
        out = np.zeros(width * width)
        for batch in batches:
            for m in batch.column(0):
                out += np.asarray(m["values"].values)
        yield pa.RecordBatch.from_arrays([pa.array([out])], names=["values"])

    for first, end, side in layout.portions(at_once):
        blocks = centred(layout.numbered(fit, first, end), mean)
        number, size = F.col("number"), ((end - first) * block_rows, side * width)
        left = block_matrix(blocks, number, number % side, (block_rows, width), size)
        right = block_matrix(blocks, number, F.floor(number / side), (block_rows, width), size)
        cells = blocks_of(left.transpose().multiply(right)).select("matrix").mapInArrow(add, "values array<double>")
        for at, value in cells.select(F.posexplode("values")).groupBy("pos").agg(F.sum("col")).toArrow().to_pandas().itertuples(index=False):
            total[int(at)] += value
    return total.reshape(width, width)


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per row the exact sum of (n x - sum)^2; null where it exceeds 64 bits."""
    width = len(sums)
    if n * int(np.abs(x).max(initial=0)) + max(map(abs, sums)) < isqrt((_LONG - 1) // width):
        return np.square(x * n - np.array(sums)).sum(axis=1).tolist()
    if n * int(np.abs(x).max(initial=0)) < _LONG // 4 and max(map(abs, sums)) < _LONG // 4:
        apart = x * n - np.array(sums)
        if int(np.abs(apart).max()) <= isqrt((_LONG - 1) // width):
            return np.square(apart).sum(axis=1).tolist()
    exact = np.square(x.astype(object) * n - np.array(sums, object)).sum(axis=1)
    return [int(v) if v < _LONG else None for v in exact]


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
           block_rows: int = BLOCK_ROWS, blocks_at_once: int = BLOCKS_AT_ONCE) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling share of the variance.

    ``whitened`` is the vector's value on the component, with variance 1 over
    the distinct vectors; ``explained`` the component's share of all variance;
    ``n`` the number of distinct vectors; ``deviation`` the exact squared
    distance from their sum, with the vector taken ``n`` times (null beyond 64
    bits); ``identity_error`` how far the covariance of the whitened vectors is
    from the identity at most.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, and so are those of another length than most have (the greater length
    if two are equally common).  Repeated rows are projected each.  Directions
    without variance are no components: equal vectors only, or none, give no rows.
    """
    rows = in_steps(vectors, key, vector)
    blank = rows.select("key", F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("deviation"),
                        *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")]).withColumnRenamed("key", key)
    length = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if length is None:
        return blank.where("false")
    width = length["width"]
    rows = rows.where(F.size("x") == width)
    fit = stored(packed(rows.select("x").distinct(), block_rows), "distinct-vectors")

    def add(batches):
        for batch in batches:
            for x in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array([np.asarray(x.values).reshape(-1, width).sum(axis=0)])], names=["sums"])

    ship_package()
    n = fit.agg(F.sum("n")).first()[0]
    summed = fit.select("x").mapInArrow(add, "sums array<long>").select(F.posexplode("sums")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)"))).collect()
    sums = [int(s) for _, s in sorted(map(tuple, summed))]
    mean = np.array([s / n for s in sums])

    covariance = scatter(fit, mean, block_rows, blocks_at_once) / n
    value, direction = np.linalg.eigh((covariance + covariance.T) / 2)
    value, direction = value[::-1], direction[:, ::-1]
    used = min(components, int((value > value[0] * width * 1e-14).sum())) if value[0] > 0 else 0
    if not used:
        return blank.where("false")
    white = direction[:, :used] / np.sqrt(value[:used])
    error = float(np.abs(white.T @ covariance @ white - np.eye(used)).max())

    points = stored(packed(rows, block_rows), "vector-blocks")
    layout, parts = Layout(points), []
    kind = T.StructType([T.StructField("number", T.LongType()), T.StructField("matrix", MatrixUDT())])

    def whole(batches):
        field = to_arrow_schema(kind).field("matrix").type
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), dense(white, field)], names=["number", "matrix"])

    schema = T.StructType([rows.schema["key"], T.StructField("component", T.IntegerType()), T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.DoubleType())])

    def unpack(batches):
        names = ["key", "component", "deviation", "whitened"]
        for batch in batches:
            for i in range(batch.num_rows):
                keys = batch.column(0)[i].values
                apart = deviations(np.asarray(batch.column(1)[i].values, np.int64).reshape(-1, width), n, sums)
                projected = np.asarray(batch.column(2)[i]["values"].values).reshape(used, -1).T
                at = pa.array(np.repeat(np.arange(len(keys)), used))
                yield pa.RecordBatch.from_arrays([
                    keys.take(at), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(keys))),
                    pa.array(apart, pa.int64()).take(at), pa.array(projected.ravel())], names=names)

    for first, end, side in layout.portions(blocks_at_once):
        own = layout.numbered(points, first, end)
        number = F.col("number")
        square = block_matrix(centred(own, mean), F.floor(number / side), number % side, (block_rows, width), (side * block_rows, side * width))
        repeated = points.sparkSession.range(side).mapInArrow(whole, kind)
        diagonal = block_matrix(repeated, number, number, (width, used), (side * width, side * used))
        projected = blocks_of(square.multiply(diagonal)).select((F.col("row").cast("long") * side + F.col("column")).alias("number"), "matrix")
        parts.append(stored(own.join(projected, "number").select("key", "x", "matrix").mapInArrow(unpack, schema), "whitened"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    shares = F.array(*[F.lit(float(v)) for v in value[:used] / value.clip(0).sum()])
    return out.select(F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                      F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))
