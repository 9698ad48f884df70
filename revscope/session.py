"""Where jobs keep their stored tables, stream checkpoints and lineage cuts.

Everything durable goes below the session's ``spark.checkpoint.dir``, which on a
cluster names a shared folder every executor can reach. The library reads that
setting and never invents a machine-local location.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fail loudly when none is set."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
        )
    return conf_dir.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused location for a job's output below the shared folder."""
    return f"{shared_dir(spark)}/revscope/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Compute ``df`` once: write it below the shared folder and read it back.

    For derived tables that several later steps read, such as a learned model or a table
    of spelling fixes. The optimizer knows the stored size, so it broadcasts a small table
    and shuffles a large one by Spark's own threshold.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` for several uses inside the block, then release it.

    Lost cached blocks are recomputed from their source.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
