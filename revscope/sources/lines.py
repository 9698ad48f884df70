"""Scan raw dump lines: one row per line in a single string column ``value``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, fmt: str | None = None,
               spread: bool = False) -> DataFrame:
    """Read a dump as lines.

    ``fmt`` is ``"parquet"`` (a table with one string column ``value``) or
    ``"text"`` (plain text files, no header or quote handling). By default the
    format follows the file name. Only ``value`` is read, so a wider table is
    pruned at the scan.

    ``spread=True`` deals the lines out to all cores with a shuffle. It helps a dump
    that Spark cannot split, such as one row group or one compressed text file.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "text")
    if fmt == "text":
        df = spark.read.text(path)
    else:
        df = spark.read.format(fmt).load(path).select("value")
    return df.repartition(spark.sparkContext.defaultParallelism) if spread else df


def table_path(data_dir: str, name: str) -> str:
    """Location of the named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"

