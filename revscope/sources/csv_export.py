"""CSV export of a stored table that reads back to the same rows.

Spark's CSV defaults lose information: they trim spaces on write, read an
empty string back as NULL, and split quoted values at line breaks. The options
here keep every value: all values are quoted, and an empty string is written as a
quoted empty field; quotes inside values
are doubled; white space is kept; and the reader accepts line breaks inside
quoted values. NULL is written as a lone NUL character and read back as
NULL, so the one value that cannot round-trip is a text made of a single NUL
character, which reads back as NULL.

An export is a plain folder of CSV files that any tool can open. It is written beside
the location and moved there once it is complete. An earlier export is moved aside, to a
name that starts with the location's and ends in ``.earlier-<id>``; nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def export_csv(spark: SparkSession, df: DataFrame, location: str) -> None:
    """Export ``df`` as CSV with a header to ``location``, in place of an earlier export."""
    location, mark = location.rstrip("/"), uuid.uuid4().hex
    written, earlier = f"{location}.new-{mark}", f"{location}.earlier-{mark}"
    df.write.options(**WRITE_OPTIONS).csv(written)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(location).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(location)) and not files.rename(path(location), path(earlier)):
        raise OSError(f"cannot move the earlier export away from {location}")
    if not files.rename(path(written), path(location)):
        raise OSError(f"cannot move the new export to {location}")


def read_csv_export(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the export at ``location`` back with the table's schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(location)
