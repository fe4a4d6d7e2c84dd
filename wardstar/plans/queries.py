"""Entry points that run a job end to end on a source directory and return its control totals."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.defaults import LOAD_DATE, REFRESH_DATE
from wardstar.plans import reporting, summaries
from wardstar.plans.csv_export import export_warehouse, verify_export
from wardstar.plans.csv_import import QUARANTINE, import_lines, log_quarantine
from wardstar.plans.full_load import build_warehouse
from wardstar.plans.refresh import daily_refresh, refresh_fact
from wardstar.plans.repair import repair_drift
from wardstar.plans.runs import get_last_run
from wardstar.plans.trial_load import run_trial_loads
from wardstar.schemas.source import CSV_LINES
from wardstar.session import run_concurrently
from wardstar.sources.change_log import apply_changes, read_changes, read_updated_source
from wardstar.sources.extract import read_source, read_table
from wardstar.sources.scratch import new_scratch_path
from wardstar.sources.store import Snapshot, Store

MONTHLY_RUNS = (date(2026, 2, 1), date(2026, 3, 1), REFRESH_DATE)


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load and return row and key counts for the eleven warehouse tables."""
    return summaries.summarize_load(
        read_source(spark, source_dir), _load_warehouse(spark, source_dir)
    )


def warehouse_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, refresh it from the change log, and return change counts per table."""
    before = _load_warehouse(spark, source_dir)
    after = daily_refresh(
        read_updated_source(spark, source_dir), before.store, REFRESH_DATE
    )
    return summaries.summarize_refresh(before, after).drop("rows_removed")


def warehouse_drift_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and refresh the warehouse, then count the rows changed by a drift repair."""
    source = read_updated_source(spark, source_dir)
    store = _load_warehouse(spark, source_dir).store
    refreshed = daily_refresh(source, store, REFRESH_DATE)
    return summaries.summarize_refresh(
        refreshed, repair_drift(source, store, REFRESH_DATE)
    )


def warehouse_refresh_restart(
    spark: SparkSession,
    source_dir: str,
    run_dates: Sequence[date] = MONTHLY_RUNS,
    interrupted: date | None = MONTHLY_RUNS[1],
) -> DataFrame:
    """Refresh on each date, simulating one run that fails before the bridge load and is retried.

    Each run sees the changes made before its date and starts from the stored high-water mark.
    """
    store = _load_warehouse(spark, source_dir).store
    extract = read_source(spark, source_dir)
    changes_df = read_changes(spark, source_dir)
    for run_date in run_dates:
        source = apply_changes(
            extract, changes_df.filter(F.col("updated_date") < F.lit(run_date))
        )
        if run_date == interrupted:
            aborted_draft = store.begin()
            refresh_fact(
                aborted_draft,
                source,
                get_last_run(aborted_draft).high_water_mark,
                run_date,
            )
        daily_refresh(source, store, run_date)
    return summaries.get_refresh_history(store)


def refresh_to_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh with SCD Type 1 patients and return control totals for the fourteen reports."""
    source = read_updated_source(spark, source_dir)
    store = _load_warehouse(spark, source_dir).store
    reports = reporting.refresh_to_reports(
        source, store, Store.temporary(spark), REFRESH_DATE
    )
    return reporting.compute_control_totals(
        reports, star_monthly_encounters="unique_patients"
    )


def warehouse_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the fact and bridge tables as CSV and verify the files against the warehouse."""
    warehouse = _load_warehouse(spark, source_dir)
    return verify_export(
        export_warehouse(warehouse, new_scratch_path(spark, "export")), warehouse
    )


def csv_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the archived lines of a CSV delivery and return the rejected ones for the sender."""
    lines_df = read_table(spark, CSV_LINES, source_dir)
    return import_lines(lines_df, Store.temporary(spark))[QUARANTINE]


def _load_warehouse(spark: SparkSession, source_dir: str) -> Snapshot:
    return build_warehouse(
        read_source(spark, source_dir), Store.temporary(spark), LOAD_DATE
    )
