"""Slowly changing dimension (SCD) merges for tables with surrogate keys.

Each merge takes the target table and at most one source row per natural key. It returns only the
rows to write, labelled with a ``merge_action``, to be upserted by surrogate key. Existing keys
never change, new keys continue from the maximum, and no rows are deleted.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.logic import null_safe_equal
from wardstar.operators.joins import semi_join_keys, prefilter_by_keys
from wardstar.operators.keys import assign_surrogate_keys, get_max_key
from wardstar.operators.rows import union_all
from wardstar.operators.versions import (
    CURRENT,
    END,
    START,
    current_versions,
    open_version,
)
from wardstar.schemas.table import Table
from wardstar.sources.scratch import materialize

MERGE_ACTION = "merge_action"


def scd1_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    table: Table,
    tracked_cols: Sequence[str],
    *,
    derived: Sequence[str] = (),
    key_order: str | None = None,
    members: DataFrame | None = None,
) -> DataFrame:
    """Apply an SCD Type 1 merge: insert new members and overwrite changed tracked columns.

    Nulls overwrite like any other value. All other columns of existing members are preserved.

    Args:
        derived: Columns that are updated along with a change but excluded from change detection.
        key_order: The unique integer column of ``source_df`` that orders key assignment for new
            members. Defaults to the natural key.
        members: A DataFrame of the source natural keys that is cheap to scan. It is used to
            prefilter a large target table before the join.
    """
    on, key = table.natural_key, table.key
    existing = (
        target_df if members is None else prefilter_by_keys(target_df, members, on)
    )
    is_new = F.isnull(f"old.{key}")
    preserved_cols = set(target_df.columns) - {on, *tracked_cols, *derived}

    def merge_column(name: str) -> Column:
        value = F.col(f"new.{name}")
        return (
            F.when(is_new, value).otherwise(F.col(f"old.{name}"))
            if name in preserved_cols
            else value
        )

    changed = materialize(
        source_df.alias("new")
        .join(existing.alias("old"), on, "left")
        .filter(is_new | ~null_safe_equal("new", "old", tracked_cols))
        .select(key, *[merge_column(name).alias(name) for name in source_df.columns])
    )
    new_members = changed.filter(F.isnull(key)).drop(key)
    inserted = assign_surrogate_keys(
        new_members, [key_order or on], key, get_max_key(target_df, key)
    )
    return _union_with_actions(
        target_df.columns, updated=changed.filter(F.isnotnull(key)), inserted=inserted
    )


def scd2_merge(
    target_df: DataFrame,
    source_df: DataFrame,
    table: Table,
    tracked_cols: Sequence[str],
    as_of: date,
    members: DataFrame | None = None,
) -> DataFrame:
    """Apply an SCD Type 2 merge: a tracked column change closes the current version on ``as_of``.

    Changed and new members get a version effective that day. Untracked differences are ignored.

    Args:
        members: See ``scd1_upsert``.
    """
    on, key = table.natural_key, table.key
    current = current_versions(
        target_df if members is None else prefilter_by_keys(target_df, members, on)
    )
    changed = materialize(
        source_df.alias("new")
        .join(current.select(on, F.struct("*").alias("old")), on, "left")
        .filter(F.isnull("old") | ~null_safe_equal("new", "old", tracked_cols))
    )
    superseded = changed.filter(F.isnotnull("old")).select("old.*")
    closed = superseded.withColumns({END: F.lit(as_of), CURRENT: F.lit(False)})
    inserted = assign_surrogate_keys(
        changed.drop("old"), [on], key, get_max_key(target_df, key)
    )
    return _union_with_actions(
        target_df.columns, updated=closed, inserted=open_version(inserted, as_of)
    )


def scd2_replay(
    target_df: DataFrame,
    snapshots: DataFrame,
    table: Table,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Replay dated snapshots as an SCD Type 2 merge, as if each had been merged on its own date.

    A snapshot dated before the member's current version takes effect on that version's start date.

    Args:
        snapshots: At most one row per member and ``effective_start_date``.
    """
    on, key = table.natural_key, table.key
    current = semi_join_keys(current_versions(target_df), snapshots, on)
    timeline = union_all([current, snapshots.withColumn("_day", F.col(START))])
    window = Window.partitionBy(on).orderBy("_day")
    tracked_values = F.struct(*tracked_cols)
    is_unchanged = tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
    versions = materialize(
        timeline.withColumns(
            {START: F.max(START).over(window), "_repeats": is_unchanged}
        )
        .filter("NOT _repeats")
        .withColumn(END, F.lead(START).over(window))
        .withColumn(CURRENT, F.isnull(END))
    )
    closed = versions.filter(F.isnotnull(key) & ~F.col(CURRENT))
    new_versions = versions.filter(F.isnull(key)).drop(key)
    inserted = assign_surrogate_keys(
        new_versions, [on, "_day"], key, get_max_key(target_df, key)
    )
    return _union_with_actions(target_df.columns, updated=closed, inserted=inserted)


def with_merge_action(
    merged_df: DataFrame, upserted_df: DataFrame, key: str, otherwise: str = "unchanged"
) -> DataFrame:
    """Add each row's ``merge_action`` to a merged table, defaulting to ``otherwise``."""
    actions = upserted_df.select(key, MERGE_ACTION)
    return merged_df.join(actions, key, "left").fillna({MERGE_ACTION: otherwise})


def _union_with_actions(
    columns: Sequence[str], **dfs_by_action: DataFrame
) -> DataFrame:
    return union_all(
        df.select(*columns, F.lit(action).alias(MERGE_ACTION))
        for action, df in dfs_by_action.items()
    )
