"""Temporal joins that avoid a per-key Cartesian product.

As-of joins, time window counts and interval overlaps are all computed from running aggregates over
each key's timeline. Hot keys are distributed across tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import add_days, period_index
from wardstar.functions.logic import all_not_null
from wardstar.functions.numbers import zero_if_null
from wardstar.operators.rows import union_all
from wardstar.operators.running import AggregateFn, aggregate_preceding_rows


def asof_join(
    df: DataFrame,
    events: DataFrame,
    aggregations: Mapping[str, AggregateFn],
    *,
    on: str,
    at: str = "at",
    forward: bool = False,
) -> DataFrame:
    """Add aggregates of the events with the same key strictly before each row's timestamp.

    ``F.max`` of the event time finds the latest prior event, and ``F.sum`` of ones counts prior
    events. Rows with no matching events, a null key or a null timestamp get null.

    Args:
        events: Must contain ``on``, ``at`` and the columns in ``aggregations``. Including an id
            column lets large numbers of otherwise identical events be distributed across tasks.
        on: The join key column on both sides.
        at: The timestamp column on both sides.
        forward: Whether to aggregate the events strictly after the row instead.
    """
    events = events.filter(all_not_null(on, at))
    timeline = union_all(
        [
            df.withColumn("_is_event", F.lit(False)),
            events.withColumn("_is_event", F.lit(True)),
        ]
    )
    # Rows with a null timestamp sort before all events. On timestamp ties, rows sort before events.
    time_order = F.desc_nulls_first(at) if forward else F.asc_nulls_first(at)
    aggregated = aggregate_preceding_rows(
        timeline, aggregations, key=on, order_by=[time_order, "_is_event"]
    )
    return aggregated.filter(~F.col("_is_event")).select(*df.columns, *aggregations)


def with_previous_row(
    df: DataFrame,
    value_col: str,
    *,
    on: str,
    at: str,
    row_id: str,
    name: str = "previous",
) -> DataFrame:
    """Add a struct of the timestamp, id and ``value_col`` of the key's previous row, like ``lag``."""
    struct_df = df.withColumn(name, F.struct(at, row_id, value_col))
    return aggregate_preceding_rows(
        struct_df, {name: F.max}, key=on, order_by=[at, row_id]
    )


def match_events_within(
    df: DataFrame, events: DataFrame, *, on: str, at: str, kind: str, days: int
) -> DataFrame:
    """Return each distinct row once per ``kind`` of event in the ``days`` x 24 hours after it.

    Time is bucketed into periods of the window length, so a window spans the rest of the row's
    period and the start of the next. Only the last event of the former and the first event of the
    latter determine a match, so each period is reduced to its first and last event before the join.
    """
    period = period_index(at, days)
    event_bounds = (
        events.filter(all_not_null(on, at))
        .groupBy(on, period.alias("_period"), kind)
        .agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    )
    in_window = (F.col("_last") > F.col(at)) & (
        F.col("_first") <= add_days(F.col(at), days)
    )
    return (
        df.withColumn("_period", F.explode(F.array(period, period + 1)))
        .join(event_bounds, [on, "_period"])
        .filter(in_window)
        .select(*df.columns, kind)
        .distinct()
    )


def count_overlaps(
    intervals: DataFrame, *, on: str, start: str, end: str, name: str
) -> DataFrame:
    """Count the other intervals with the same key that overlap each interval.

    Intervals that only share an endpoint do not overlap. The count is the number of intervals that
    start before this one ends, minus those that have ended by its start, minus one for the interval
    itself. Rows must be distinct, and each must end after it starts.
    """
    is_start = F.col("_is_start")
    endpoints = intervals.withColumn(
        "_is_start", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    running_counts = aggregate_preceding_rows(
        endpoints.withColumns(
            {
                "_at": F.when(is_start, F.col(start)).otherwise(F.col(end)),
                "_started": is_start.cast("bigint"),
                "_ended": (~is_start).cast("bigint"),
            }
        ),
        {"_started": F.sum, "_ended": F.sum},
        key=on,
        order_by=["_at", "_is_start"],
    )
    signed_count = F.when(is_start, -zero_if_null("_ended")).otherwise(
        F.col("_started")
    )
    return running_counts.groupBy(*intervals.columns).agg(
        (F.sum(signed_count) - 1).alias(name)
    )
