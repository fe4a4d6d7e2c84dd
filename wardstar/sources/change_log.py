"""Apply the change data capture (CDC) log of inserts and updates to the source tables.

Changes may arrive duplicated or out of order. Only ``change_id`` determines which is the latest.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.logic import any_of
from wardstar.operators.joins import anti_join_keys
from wardstar.operators.rows import last_per_key
from wardstar.schemas.source import SOURCE_CHANGES
from wardstar.schemas.table import Table, Tables
from wardstar.sources.extract import LazySource, read_source, read_table
from wardstar.sources.scratch import materialize, new_scratch_path


def read_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the change log from an extract directory."""
    return read_table(spark, SOURCE_CHANGES, source_dir)


def filter_table_changes(changes: DataFrame, table: Table) -> DataFrame:
    """Filter changes to one table, dropping null primary keys because they identify no record."""
    return changes.filter(
        (F.col("source_table") == table.name) & F.col(table.key).isNotNull()
    )


def get_latest_changes(changes: DataFrame, table: Table) -> DataFrame:
    """Return the latest change for each primary key, including its ``change_id``."""
    records = filter_table_changes(changes, table).select(*table.columns, "change_id")
    return last_per_key(records, [table.key], ["change_id"])


def apply_changes(source: Tables, changes: DataFrame) -> Tables:
    """Return the source tables with the latest change for each record upserted.

    Each table's latest changes are computed and materialized on first access, because jobs read
    most tables several times.
    """
    scratch_dir = new_scratch_path(changes.sparkSession, "changes")

    def upsert_changes(table: Table) -> DataFrame:
        latest = materialize(
            get_latest_changes(changes, table).drop("change_id"), folder=scratch_dir
        )
        return anti_join_keys(source[table.name], latest, table.key).unionByName(latest)

    return LazySource(upsert_changes)


def read_updated_source(spark: SparkSession, source_dir: str) -> Tables:
    """Read an extract and apply its full change log."""
    return apply_changes(
        read_source(spark, source_dir), read_changes(spark, source_dir)
    )


def changed_since(
    df: DataFrame, columns: Sequence[str], high_water_mark: date | None
) -> DataFrame:
    """Keep rows where any given date or timestamp column is on or after the high-water mark.

    If ``high_water_mark`` is None, all rows are returned, including those with null dates.
    """
    if high_water_mark is None:
        return df
    dtypes = dict(df.dtypes)
    cutoff = F.lit(high_water_mark)
    return df.filter(
        any_of(F.col(name) >= cutoff.cast(dtypes[name]) for name in columns)
    )
