"""CSV and Parquet folders: writing outputs and reading them back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.sources.upload import CSV_TEXT_OPTIONS

# Writer options that keep values readable back as written: RFC 4180 quoting and
# no trimming.  Null and empty text both come back as null; csv_roundtrip keeps them apart.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


NULL_MARK = r"\N"


def _csv_safe(df: DataFrame) -> DataFrame:
    """Arrays and structs have no CSV form; write them as JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write a CSV folder with a header row, replacing earlier contents."""
    _csv_safe(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS, **options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **more: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with the given schema."""
    options = dict(CSV_TEXT_OPTIONS)
    options.pop("inferSchema")
    options.update(dateFormat=CSV_WRITE_OPTIONS["dateFormat"],
                   timestampNTZFormat=CSV_WRITE_OPTIONS["timestampNTZFormat"],
                   timestampFormat=CSV_WRITE_OPTIONS["timestampFormat"],
                   enforceSchema="false", **more)
    return spark.read.options(**options).schema(schema).csv(path)


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder and read it back with its column names and types.

    Nulls are written as ``\\N``, so that empty text stays empty.  Text that is a
    backslash or more and an N gets one more backslash in the file.
    """
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}

    def changed(rows: DataFrame, pattern: str, to: str) -> DataFrame:
        return rows.select(*[F.regexp_replace(c, pattern, to).alias(c) if c in texts else F.col(c) for c in rows.columns])

    write_csv(changed(df, r"^(\\+N)$", r"\\$1"), path, nullValue=NULL_MARK)
    return changed(read_csv(spark, path, df.schema, nullValue=NULL_MARK), r"^\\(\\+N)$", "$1")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet folder, replacing earlier contents."""
    df.write.mode("overwrite").parquet(path)


def export_outputs(spark: SparkSession, outputs: Mapping[str, DataFrame], output_dir: str,
                   fmt: str = "csv") -> DataFrame:
    """Write each named output as a folder under ``output_dir``; report row counts.

    Every folder replaces earlier contents.  The returned table has one row
    per output with ``rows`` counted from what was read back.
    """
    counts = []
    for name, df in outputs.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        if fmt == "csv":
            write_csv(df, path)
            back = read_csv(spark, path, df.schema)
        elif fmt == "parquet":
            write_parquet(df, path)
            back = spark.read.parquet(path)
        else:
            raise ValueError(f"unknown format {fmt!r}")
        counts.append((name, back.count()))
    schema = T.StructType([T.StructField("output", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)
