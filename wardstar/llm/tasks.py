"""Run Python functions inside Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import wardstar
from wardstar.llm.arrays import columns_to_numpy, run_start_mask
from wardstar.sources.files import SharedPath, TemporaryFolder
from wardstar.sources.scratch import get_scratch_root

# Text processing uses tens of times the input size in memory. Only a single-row batch can be larger.
SLICE_BYTES = 2**21

# Some functions allocate memory per row, so cap the row count when coalescing batches of short rows.
_MAX_COALESCED_ROWS = 10_000

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**20

# One array or list per output column, in schema order.
type Columns = Sequence[pa.Array | np.ndarray | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Pass each partition to ``func`` as an iterator of non-empty, size-bounded batches."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(_rebatch(batches, slice_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Transform each size-bounded batch of rows with ``func``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Pass batches of complete, bounded-size groups to ``func``, along with the group offsets.

    Unlike ``applyInArrow``, this processes thousands of small groups in a single call.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for incoming in batches:
            batch = pa.concat_batches([*pending, incoming])
            offsets = np.flatnonzero(run_start_mask(*columns_to_numpy(batch, *keys)))
            if offsets[-1]:
                yield from func(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), run, schema
    )


def make_arrow_udf(
    func: Callable[..., pa.Array | list],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF with the given return type."""
    _configure_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in _rebatch(map(_to_record_batch, batches), slice_bytes):
            yield pa.array(func(*batch.columns), arrow_type)
        _release_memory()

    # Mark as nondeterministic, or Spark re-evaluates the UDF in a second worker to filter on it.
    return F.arrow_udf(run, return_type).asNondeterministic()


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and set a small Arrow batch size limit unless one is already configured.

    Both the JVM and the Python worker hold a batch off-heap until its last slice is processed.
    Spark reads the limit only when a plan executes, so it must remain set.
    """
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused memory, as the worker outlives its task and shares the executor's limit."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(arguments: tuple[pa.Array, ...] | pa.Array) -> pa.RecordBatch:
    columns = arguments if isinstance(arguments, tuple) else [arguments]
    return pa.record_batch({str(index): column for index, column in enumerate(columns)})


def _rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches and split large ones, preserving row order."""
    buffer, n_bytes, n_rows = [], 0, 0
    for batch in batches:
        if buffer and (
            n_bytes + batch.nbytes > max_bytes
            or n_rows + len(batch) > _MAX_COALESCED_ROWS
        ):
            yield from _split_batch(_drain_batches(buffer), max_bytes)
            n_bytes = n_rows = 0
        buffer.append(batch)
        n_bytes = n_bytes + batch.nbytes
        n_rows = n_rows + len(batch)
    if buffer:
        yield from _split_batch(_drain_batches(buffer), max_bytes)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list, so the rows are not held in memory twice."""
    combined = pa.concat_batches(batches) if len(batches) > 1 else batches[0]
    batches.clear()
    return combined


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


@cache
def _ship_package(context: SparkContext) -> None:
    """Zip and distribute the Wardstar package so it need not be installed on the executors."""
    package_dir = Path(wardstar.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    spark = SparkSession.active()
    temp_dir = TemporaryFolder(spark, get_scratch_root(spark), "code")
    zip_path = SharedPath(spark, f"{temp_dir}/wardstar-{uuid4().hex}.zip")
    zip_path.create(zip_buffer.getvalue())
    context.addPyFile(str(zip_path))
