"""Review tables stored as Parquet folders, one for each version.

A version of the table at ``path`` is a folder that Spark writes as a whole::

    path/v00000002-<run>-<id>/part-*.parquet, _SUCCESS

Spark adds ``_SUCCESS`` once all files are in place, and readers take the newest folder
that has it. So nobody reads half a version, and a job that fails leaves the table as it was.
``<run>`` names the piece of work that wrote the version, such as a batch of a stream. Work
that is started again finds its finished version and is skipped.

Only one job at a time may write a table. Older versions stay until somebody removes them.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession


class TableExistsError(RuntimeError):
    pass


class Version(NamedTuple):
    number: int
    run: str
    folder: str


def versions(spark: SparkSession, path: str) -> list[Version]:
    """The finished versions of a table, oldest first; none if there is no table."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v*-*/_SUCCESS")
    found = []
    for marker in pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []:
        folder = marker.getPath().getParent()
        name = re.fullmatch(r"v(\d+)-(.*)-[0-9a-f]{32}", folder.getName())
        if name:
            found.append(Version(int(name[1]), unquote(name[2]), folder.toString()))
    return sorted(found)


def write_version(df: DataFrame, path: str, run: str = "", partition_by=()) -> Version:
    """Write ``df`` as the next version, unless a finished one comes from the same ``run``."""
    before = versions(df.sparkSession, path)
    for version in before:
        if run and version.run == run:
            return version
    number = before[-1].number + 1 if before else 1
    folder = f"{path.rstrip('/')}/v{number:08d}-{quote(run, safe='')}-{uuid.uuid4().hex}"
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return Version(number, run, folder)


def create_table(df: DataFrame, path: str) -> Version:
    """Store ``df`` as a new table; fail if a table already exists at ``path``."""
    if versions(df.sparkSession, path):
        raise TableExistsError(f"a table already exists at {path}")
    return write_version(df, path)


def read_table(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The newest version of a table, or the one with the given number."""
    for version in reversed(versions(spark, path)):
        if number in (None, version.number):
            return spark.read.parquet(version.folder)
    raise FileNotFoundError(f"no finished table at {path}")


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All versions together, for tables whose versions each hold only new rows."""
    folders = [version.folder for version in versions(spark, path)]
    if not folders:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(*folders)
