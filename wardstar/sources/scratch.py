"""Working tables in the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor. Compared with ``checkpoint()`` it can also be
read column by column, and its true size tells Spark whether it is small enough to broadcast.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardstar.sources.files import TemporaryFolder

# Parquet options that roughly halve the size of ID columns at a small CPU cost.
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    Raises:
        RuntimeError: If a cluster session has no checkpoint directory. A local session falls back
            to the system temp directory.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted with the current scope, or else on application exit."""
    parent = _scope.get() or TemporaryFolder(spark, get_scratch_root(spark), prefix)
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables created inside the block on exit."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), "job")
    token = _scope.set(str(folder))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame,
    *,
    partition_by: Sequence[str] = (),
    folder: str | None = None,
    dense: bool = False,
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage.

    Args:
        partition_by: Partition columns for later filtering. They move to the end of the schema.
        folder: A previously allocated scratch path, for a table that must outlive the current scope.
        dense: Whether to use Zstandard compression, which is worthwhile for large tables.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid4().hex}" if folder else new_scratch_path(spark, "table")
    df.write.options(**ZSTD_OPTIONS if dense else {}).partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate tables."""
    folder = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return materialize(build_df(), folder=folder)


class IterationState:
    """Materialized state of an iterative job, retaining only the latest ``keep`` tables."""

    def __init__(self, spark: SparkSession, keep: int = 1):
        self._spark, self._keep = spark, keep
        self._parent = new_scratch_path(spark, "iterations")
        self._folders: list[TemporaryFolder] = []

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize the next table and delete the oldest if the retention limit is exceeded."""
        self._folders.append(TemporaryFolder(self._spark, self._parent, "iteration"))
        materialized_df = materialize(df, folder=str(self._folders[-1]))
        if len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return materialized_df
