"""Readers for the stored tables and for raw CSV extracts.

Raw extracts are read as text and bound to columns by header name, never by position: an explicit
CSV schema in Spark binds by position, so reordered columns would land in the wrong fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.parsing import normalize_name


def table_path(base_dir: str, name: str) -> str:
    """The Parquet location of a stored table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_source(base_dir: str, name: str) -> str:
    """A path pattern that a file stream source accepts for a stored table.

    A stored table may be a single Parquet file or a folder of files; the pattern matches either,
    and being a pattern, it lets the stream source list the files without a partition base path.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its trimmed, lower-cased header.

    Raises ``ValueError`` when two headers normalize to the same name, because binding by name
    would then be ambiguous.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, norm in zip(df.columns, names):
        if norm in seen:
            raise ValueError(f"headers {seen[norm]!r} and {raw!r} both normalize to {norm!r}")
        seen[norm] = raw
    return df.toDF(*names)


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, names kept; text columns pass through unchanged."""
    return df.select(
        *[
            F.col(f"`{f.name}`") if f.dataType.simpleString() == "string"
            else F.col(f"`{f.name}`").cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )


def read_raw_extract(spark: SparkSession, base_dir: str, name: str = "stock_extract") -> DataFrame:
    """The raw extract of a data folder: every column as text, headers normalized."""
    return normalize_columns(as_text(read_table(spark, base_dir, name)))


def csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with a header line, every field as text, headers normalized.

    Nothing is inferred: the text is parsed later by name with the extract's own rules, so a
    missing-value token such as ``NA`` cannot turn a numeric column into text or vice versa. A quoted
    field may hold line breaks, so a file is read by one task; large exports should come as many files.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .csv(path)
    )
    return normalize_columns(raw)
