"""Rebuild SCD Type 2 histories from the change log, matching the result of daily merges."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.rows import last_per_key
from wardstar.operators.versions import END, START, lookup_as_of, build_version_history
from wardstar.schemas.source import PATIENTS, PROVIDERS
from wardstar.schemas.table import Table
from wardstar.sources.change_log import filter_table_changes
from wardstar.warehouse.dimensions import (
    PATIENT_TRACKED_COLUMNS,
    PROVIDER_TRACKED_COLUMNS,
)


def patient_history(
    patients: DataFrame, changes: DataFrame, load_date: date
) -> DataFrame:
    """Return the version history of each patient's name, gender, date of birth and MRN."""
    return _build_change_history(
        patients, changes, PATIENTS, PATIENT_TRACKED_COLUMNS, load_date
    )


def provider_history(
    providers: DataFrame, changes: DataFrame, load_date: date
) -> DataFrame:
    """Return the version history of each provider's specialty and department."""
    return _build_change_history(
        providers, changes, PROVIDERS, PROVIDER_TRACKED_COLUMNS, load_date
    )


def provider_as_of(encounters: DataFrame, provider_versions: DataFrame) -> DataFrame:
    """Join each encounter to the provider version that was valid when it started.

    Encounters with no date or an unknown provider are dropped.
    """
    return lookup_as_of(
        encounters.select("encounter_id", "encounter_date", "provider_id"),
        provider_versions.withColumnRenamed("department_id", "provider_department_id"),
        "provider_id",
        [START, END, "specialty_id", "provider_department_id"],
        at="encounter_date",
    ).filter(F.col(START).isNotNull())


def _build_change_history(
    extract: DataFrame,
    changes: DataFrame,
    table: Table,
    tracked_cols: Sequence[str],
    load_date: date,
) -> DataFrame:
    """Build a version history from the extract and each record's last change of each later day."""
    later_changes = changes.filter(F.col("updated_date") > F.lit(load_date))
    table_changes = filter_table_changes(later_changes, table).select(
        table.key, *tracked_cols, F.col("updated_date").alias(START), "change_id"
    )
    daily_changes = last_per_key(table_changes, [table.key, START], ["change_id"]).drop(
        "change_id"
    )
    initial_versions = extract.select(
        table.key, *tracked_cols, F.lit(load_date).alias(START)
    )
    return build_version_history(
        initial_versions.unionByName(daily_changes), table.key, tracked_cols
    )
