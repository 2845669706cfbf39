"""Revenue files as users upload them.

A revenue file is read with its header row and no schema inference, so every
cell stays text exactly as sent and an empty cell is null.  Rows whose period
is not a valid year-month are set aside with a reason instead of failing the
run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finplan.functions.periods import is_valid_period
from finplan.settings import REQUIRED_COLUMNS
from finplan.sources.csv_records import read_records

# CSV options that keep text exactly as written: RFC 4180 quoting, quoted line
# breaks, and no trimming of white space around values.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def scan_upload(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a revenue file with its header row, every column as text.  Large CSV files are read by several tasks.

    ``fmt`` is ``"csv"`` or ``"parquet"``; by default it follows the path's
    extension.  Parquet files keep their column names and are cast to text.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "csv":
        return read_records(spark, path, CSV_TEXT_OPTIONS)
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` unless the file has every required column; the error also lists those it has."""
    absent = sorted(set(required).difference(df.columns))
    if absent:
        raise ValueError(f"The revenue file has no column {', '.join(absent)}; its columns are {', '.join(df.columns)}")


def valid_period_rows(df: DataFrame) -> DataFrame:
    """Rows whose period is a valid year-month."""
    return df.where(is_valid_period("period"))


def invalid_period_rows(df: DataFrame) -> DataFrame:
    """Quarantine: rows whose period is not a valid year-month, with a reason.

    Keeps the period, keys and actual revenue text exactly as sent.
    """
    require_columns(df)
    cols = ["period", "department", "region", "product_line", "actual_revenue"]
    out = df.where(~is_valid_period("period"))
    return out.select(
        *[(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c) for c in cols],
        F.lit("invalid_period").alias("reason"),
    )
