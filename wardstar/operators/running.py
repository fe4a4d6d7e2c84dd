"""Running aggregates that distribute large groups across tasks.

A standard window sorts each group in a single task, which stalls the job when the data is skewed
towards one patient or specialty. Such groups are split into contiguous slices of the sort order.
Each slice is aggregated to one row, those partial aggregates are accumulated, and each slice's
window is seeded with the total of the preceding slices. The result matches a standard window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.logic import null_safe_isin
from wardstar.operators.rows import union_all
from wardstar.operators.skew import hot_keys
from wardstar.sources.scratch import materialize

# An aggregate that can also merge its own partial results: F.sum, F.min or F.max.
AggregateFn = Callable[[str], Column]

# Hot keys are processed in window partitions of 2^10 rows.
_BLOCK_BITS = 10


def aggregate_preceding_rows(
    df: DataFrame,
    aggregations: Mapping[str, AggregateFn],
    *,
    key: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Replace each column in ``aggregations`` with its aggregate over the key's preceding rows.

    The current row is excluded, so the first row of each key gets null. Non-skewed keys use one
    shuffle and a standard window. Hot keys are sliced by range partitioning, which produces even
    slices for any data distribution and also splits rows that tie in the sort order.
    """
    hot = hot_keys(df, key)
    if not hot:
        return aggregate_preceding_by_slice(
            df, aggregations, groups=[key], slices=[], order_by=order_by
        )
    is_hot = null_safe_isin(key, hot)
    hot_df = df.filter(is_hot).repartitionByRange(
        key, *order_by, F.xxhash64(*df.columns)
    )
    # There are too few ranges to hash evenly across tasks, so split each into blocks.
    slice_cols = {
        "_range": F.spark_partition_id(),
        "_block": F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS),
    }
    # Range boundaries come from a random sample, so materialize before reading the slices twice.
    sliced_df = materialize(
        hot_df.sortWithinPartitions(key, *order_by).withColumns(slice_cols)
    )
    return union_all(
        aggregate_preceding_by_slice(
            subset_df, aggregations, groups=[key], slices=slices, order_by=order_by
        )
        for subset_df, slices in (
            (df.filter(~is_hot), []),
            (sliced_df, list(slice_cols)),
        )
    ).drop(*slice_cols)


def aggregate_preceding_by_slice(
    df: DataFrame,
    aggregations: Mapping[str, AggregateFn],
    *,
    groups: Sequence[str],
    slices: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Like ``aggregate_preceding_rows``, for input that already has slice columns.

    Args:
        groups: The grouping columns; null is treated as a regular value. May be empty.
        slices: Columns that subdivide the sort order from coarsest to finest, such as the year and
            day of a timestamp. Each window partition holds either the rows of one finest-level
            slice or the partial aggregates within one coarser slice.
    """
    if slices:
        slice_totals = df.groupBy(*groups, *slices).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
        )
        preceding_totals = aggregate_preceding_by_slice(
            slice_totals,
            aggregations,
            groups=groups,
            slices=slices[:-1],
            order_by=slices[-1:],
        )
        df = union_all([df.withColumn("_own", F.lit(True)), preceding_totals])
        order_by = [F.asc_nulls_first("_own"), *order_by]
    window = (
        Window.partitionBy(*groups, *slices)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in aggregations.items()}
    )
    return df.filter("_own").drop("_own") if slices else df
