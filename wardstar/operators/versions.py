"""SCD Type 2 versioning helpers and dimension lookups."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.logic import null_safe_isin
from wardstar.operators.rows import first_per_key, union_all
from wardstar.operators.skew import SALT, salted_join, replicate_hot_keys, with_salt

START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"


def open_version(df: DataFrame, as_of: date) -> DataFrame:
    """Mark each row as a current version effective from ``as_of``."""
    return df.withColumns(
        {START: F.lit(as_of), END: F.lit(None).cast("date"), CURRENT: F.lit(True)}
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the current version of each member."""
    return versions.filter(CURRENT)


def lookup_key(
    df: DataFrame,
    dimension: DataFrame,
    on: str,
    columns: Sequence[str],
    hot: Collection = (),
) -> DataFrame:
    """Left-join a dimension's ``columns`` by natural key; unmatched rows get null.

    No broadcast hint is set. Spark broadcasts the dimension if its stored size is small enough.

    Args:
        hot: Hot natural keys, which may include null. Their rows are salted by ``encounter_id``.
    """
    return salted_join(
        df, dimension.select(on, *columns), on, hot, "encounter_id", "left"
    )


def lookup_current(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    columns: Sequence[str],
    hot: Collection = (),
) -> DataFrame:
    """Add ``columns`` from each member's current version."""
    return lookup_key(df, current_versions(versions), on, columns, hot)


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    columns: Sequence[str],
    *,
    at: str,
    version_order: str = START,
    hot: Collection = (),
) -> DataFrame:
    """Add ``columns`` from the version in effect at each row's ``at`` timestamp.

    Initial versions start on their load date, which is later than most rows that reference them.
    Each member's first version, by ``version_order``, therefore also covers all earlier dates.
    """
    first_versions = first_per_key(versions, [on], [version_order])
    intervals = union_all(
        [
            versions.select(
                on, *columns, F.col(START).alias("_from"), F.col(END).alias("_until")
            ),
            first_versions.select(on, *columns, F.col(START).alias("_until")),
        ]
    )
    day = F.to_date(at)
    valid_from = F.col("_from")
    valid_to = F.col("_until")
    is_valid = (valid_from.isNull() | (valid_from <= day)) & (
        valid_to.isNull() | (day < valid_to)
    )
    if hot:
        df = with_salt(df, null_safe_isin(on, hot), "encounter_id")
        intervals = replicate_hot_keys(
            intervals, null_safe_isin(on, hot)
        ).withColumnRenamed(SALT, "_copy")
        is_valid &= F.col(SALT) == F.col("_copy")
    keys_match = F.col(on) == F.col("_member")
    joined = df.join(
        intervals.withColumnRenamed(on, "_member"), keys_match & is_valid, "left"
    )
    return joined.drop("_member", "_from", "_until", "_copy", SALT)


def build_version_history(
    snapshots: DataFrame, on: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert daily snapshots into numbered versions with no gaps or overlaps.

    A snapshot starts a new version if any tracked column differs from the previous snapshot.

    Args:
        snapshots: At most one row per member and ``effective_start_date``, so the number of days
            bounds the size of each window partition.
    """
    window = Window.partitionBy(on).orderBy(START)
    tracked_values = F.struct(*tracked_cols)
    flagged = snapshots.withColumn(
        "_repeats", tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
    )
    return (
        flagged.filter(~F.col("_repeats"))
        .select(
            on,
            F.row_number().over(window).alias("version_no"),
            *tracked_cols,
            START,
            F.lead(START).over(window).alias(END),
        )
        .withColumn(CURRENT, F.col(END).isNull())
    )
