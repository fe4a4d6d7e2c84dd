"""Generate gapless surrogate keys without a single-task bottleneck."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.numbers import zero_if_null
from wardstar.sources.scratch import materialize

# Up to this many rows, numbering in a single task is faster than range partitioning.
_ONE_TASK_ROWS = 2**15

# monotonically_increasing_id puts the row index in the low bits and the partition id above them.
_ROW_BITS = 33


def assign_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], key: str, after: Column | int = 0
) -> DataFrame:
    """Add a leading key column with the values ``after + 1``, ``after + 2`` and so on.

    Keys depend only on the sort order, so they are deterministic across task retries, partition
    counts and reloads. This takes one shuffle regardless of the data distribution.

    Args:
        df: Must be cheap to scan, as it is counted and sampled first.
        order_by: Columns that together uniquely identify a row.
        after: The highest key already in use.
    """
    if df.count() > _ONE_TASK_ROWS:
        return assign_keys_by_range(
            df.repartitionByRange(*order_by), order_by, key, after
        )
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumn(key, F.monotonically_increasing_id())
    return indexed_df.select((F.col(key) + after + 1).alias(key), *df.columns)


def assign_keys_by_range(
    partitioned_df: DataFrame,
    order_by: Sequence[str],
    key: str,
    after: Column | int = 0,
) -> DataFrame:
    """Like ``assign_surrogate_keys`` but without a shuffle, for range-partitioned input.

    Each task indexes its own rows while materializing them. The partition offset, which is the
    total size of the preceding partitions, is added on read.
    """
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    indexed_df = materialize(sorted_df.withColumn(key, F.monotonically_increasing_id()))
    partition_id = F.shiftright(key, _ROW_BITS)
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    offset = F.from_json(
        F.lit(json.dumps([0, *accumulate(preceding_sizes)])), "array<bigint>"
    )[partition_id]
    row_index = offset + F.col(key).bitwiseAND(2**_ROW_BITS - 1)
    return indexed_df.select(
        (row_index + after + 1).alias(key), *partitioned_df.columns
    )


def get_max_key(df: DataFrame, key: str) -> Column:
    """Return the maximum key, or 0 for an empty table, as a scalar subquery."""
    return df.select(zero_if_null(F.max(key))).scalar()
