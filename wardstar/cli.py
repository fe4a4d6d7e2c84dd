"""Command-line interface. Run ``python -m wardstar --help`` to list the jobs."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.defaults import CALENDAR_END, CALENDAR_START
from wardstar.models import queries as model_queries
from wardstar.networks import queries as network_queries
from wardstar.plans import full_load, reporting
from wardstar.plans import queries as plan_queries
from wardstar.plans.audit import log_constraint_audits, write_audits
from wardstar.plans.csv_export import export_warehouse
from wardstar.plans.csv_import import SUMMARY, csv_ingest, log_quarantine
from wardstar.plans.refresh import PatientMode, daily_refresh
from wardstar.plans.repair import repair_drift
from wardstar.plans.runs import get_last_run
from wardstar.quality import queries as quality_queries
from wardstar.reports import queries as report_queries
from wardstar.schemas.source import SOURCE_CHANGES
from wardstar.schemas.table import Tables
from wardstar.session import build_session
from wardstar.sources.change_log import apply_changes, read_changes
from wardstar.sources.csv_format import LOSSLESS_CSV
from wardstar.sources.extract import read_source
from wardstar.sources.store import PARQUET, Snapshot, Store
from wardstar.stays import queries as stay_queries
from wardstar.streaming.changes import stream_warehouse_refresh
from wardstar.streaming.runner import Schedule, read_landing
from wardstar.warehouse import queries as warehouse_queries

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        plan_queries,
        warehouse_queries,
        quality_queries,
        report_queries,
        stay_queries,
        network_queries,
        model_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "--delivery": {"help": "folder of CSV files"},
    "--source": {"help": "folder of <table>.parquet, or the output of an import"},
    "--warehouse": {"help": "folder of the warehouse"},
    "--output": {"help": "folder to write to"},
    "--landing": {"help": "folder in which Parquet files of the change log arrive"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day of the run, as yyyy-mm-dd",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "use this mark instead of the stored one",
    },
    "--changes": {
        "help": "folder of a source_changes.parquet to apply to the source first"
    },
    "--every": {
        "help": "keep running, with this time between batches, such as '5 minutes'"
    },
    "--defer": {
        "type": int,
        "help": "rewrite a table after so many upserts, not by their size",
    },
    "--patients": {
        "choices": get_args(PatientMode),
        "default": "history",
        "help": "whether an edited patient gets a new version or is overwritten",
    },
    "--by-month": {
        "action": "store_true",
        "help": "partition the fact by month, not by year",
    },
    "--calendar": {
        "type": date.fromisoformat,
        "nargs": 2,
        "default": (CALENDAR_START, CALENDAR_END),
        "metavar": ("FIRST", "LAST"),
        "help": "the days that the calendar dimension spans",
    },
    "--csv": {"action": "store_true", "help": "write CSV files rather than Parquet"},
    "--name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--text": {"help": "a Spark SQL query; every table is a view under its own name"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the location of each published table."""
    options = _build_parser().parse_args(argv)
    snapshot = options.job(SparkSession.getActiveSession() or build_session(), options)
    if snapshot is not None:
        print(f"Published version {snapshot.version} in {snapshot.store.root}")
        for table_name in sorted(snapshot):
            print(f"  {table_name}: {_describe_location(snapshot, table_name)}")


def _describe_location(snapshot: Snapshot, table_name: str) -> str:
    if pending_upserts := snapshot.files[table_name].pending_upserts:
        return f"{pending_upserts} pending upserts"
    paths = snapshot.paths(table_name)
    return paths[0] if len(paths) == 1 else f"{len(paths)} folders"


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardstar", description="A hospital encounter warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    common_flags = "--source --warehouse --run-date"
    for name, job, required_flags, optional_flags in (
        ("import", _import, "--delivery --output", "--run-date --warehouse"),
        ("load", _load, common_flags, "--by-month --calendar"),
        (
            "refresh",
            _refresh,
            common_flags,
            "--changes --since --defer --patients --output --csv",
        ),
        ("repair", _repair, common_flags, "--changes --patients"),
        (
            "follow",
            _follow,
            "--landing --source --warehouse",
            "--every --run-date --patients",
        ),
        ("compact", _compact, "--warehouse", ""),
        ("report", _report, "--output", "--source --warehouse --changes --csv"),
        (
            "audit",
            _audit,
            "--output",
            "--source --warehouse --changes --csv --run-date",
        ),
        ("export", _export, "--warehouse --output", ""),
        ("run", _run, "--delivery --output --run-date", ""),
        ("query", _query, "--name --source", "--output"),
        ("sql", _sql, "--text", "--source --warehouse --output"),
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, changes=None, run_date=None)
        for flag in required_flags.split():
            subparser.add_argument(flag, required=True, **_OPTIONS[flag])
        for flag in optional_flags.split():
            subparser.add_argument(flag, **_OPTIONS[flag])
    return parser


def _import(spark: SparkSession, options: Namespace) -> Snapshot:
    """Import a CSV delivery into typed source tables, quarantining malformed lines."""
    if options.warehouse and not options.run_date:
        raise SystemExit("Logging to a warehouse needs --run-date")
    store = Store(spark, options.output)
    snapshot = csv_ingest(options.delivery, store, received_on=options.run_date)
    if options.warehouse:
        log_quarantine(snapshot, Store(spark, options.warehouse), options.run_date)
    snapshot[SUMMARY].orderBy("table_name").show(truncate=False)
    return snapshot


def _load(spark: SparkSession, options: Namespace) -> Snapshot:
    """Run a full load of the star schema from the source tables."""
    return full_load.build_warehouse(
        _open_source(spark, options),
        Store(spark, options.warehouse),
        options.run_date,
        calendar=tuple(options.calendar),
        partition_by=full_load.BY_MONTH if options.by_month else full_load.BY_YEAR,
    )


def _refresh(spark: SparkSession, options: Namespace) -> Snapshot:
    """Incrementally load changes since the high-water mark; with --output, also write reports."""
    source = _open_source(spark, options)
    store = Store(spark, options.warehouse)
    snapshot = daily_refresh(
        source, store, options.run_date, options.since, options.defer, options.patients
    )
    if not options.output:
        return snapshot
    return reporting.write_reports(_open_output_store(spark, options), None, snapshot)


def _repair(spark: SparkSession, options: Namespace) -> Snapshot:
    """Backfill changes that refreshes missed, such as backdated claims and late bridge rows."""
    source = _open_source(spark, options)
    store = Store(spark, options.warehouse)
    return repair_drift(source, store, options.run_date, options.patients)


def _follow(spark: SparkSession, options: Namespace) -> Snapshot:
    """Stream the change log and refresh the warehouse from each micro-batch."""
    store = Store(spark, options.warehouse)
    schedule = Schedule(options.every)
    changes_df = read_landing(spark, SOURCE_CHANGES, options.landing)
    clock = (lambda: options.run_date) if options.run_date else date.today
    source = _open_source(spark, options)
    patient_mode = options.patients
    stream_warehouse_refresh(
        changes_df, source, store, schedule, clock, patient_mode
    ).awaitTermination()
    return store.read()


def _compact(spark: SparkSession, options: Namespace) -> Snapshot:
    """Fold all pending upserts in, so that other tools can read the warehouse's files."""
    draft = _open_warehouse(spark, options).edit()
    draft.compact_all()
    return draft.publish()


def _report(spark: SparkSession, options: Namespace) -> Snapshot:
    """Write the volume, coding, readmission and revenue reports."""
    return reporting.write_reports(
        _open_output_store(spark, options), *_open_inputs(spark, options)
    )


def _audit(spark: SparkSession, options: Namespace) -> Snapshot:
    """Write all audit results and log constraint violations to the warehouse."""
    source, warehouse = _open_inputs(spark, options)
    audit_results = write_audits(_open_output_store(spark, options), source, warehouse)
    if warehouse is not None:
        run_date = options.run_date or get_last_run(warehouse).run_date
        log_constraint_audits(audit_results, warehouse.store, run_date)
    return audit_results


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the fact and bridge tables as CSV files."""
    export_warehouse(_open_warehouse(spark, options), options.output)


def _run(spark: SparkSession, options: Namespace) -> Snapshot:
    """Import a CSV delivery, load the warehouse and write the reports."""
    return reporting.csv_to_reports(
        spark, options.delivery, options.output, options.run_date
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of <table>.parquet files."""
    _write_or_show(QUERIES[options.name](spark, options.source), options.output)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query on the source tables, the warehouse or both."""
    for tables in _open_inputs(spark, options):
        for table_name, df in (tables or {}).items():
            df.createOrReplaceTempView(table_name)
    _write_or_show(spark.sql(options.text), options.output)


def _open_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[Tables | None, Snapshot | None]:
    if not (options.source or options.warehouse):
        raise SystemExit("Give --source, --warehouse or both")
    return (
        _open_source(spark, options) if options.source else None,
        _open_warehouse(spark, options) if options.warehouse else None,
    )


def _open_source(spark: SparkSession, options: Namespace) -> Tables:
    """Read the source tables and apply the change log, if one is given.

    When a run date is set, only changes dated before it are applied.
    """
    source = Store(spark, options.source).read() or read_source(spark, options.source)
    if not options.changes:
        return source
    changes_df = read_changes(spark, options.changes)
    if options.run_date:
        changes_df = changes_df.filter(F.col("updated_date") < F.lit(options.run_date))
    return apply_changes(source, changes_df)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Snapshot:
    warehouse = Store(spark, options.warehouse).read()
    if not warehouse:
        raise SystemExit(f"No warehouse has been published in {options.warehouse}")
    return warehouse


def _open_output_store(spark: SparkSession, options: Namespace) -> Store:
    return Store(spark, options.output, LOSSLESS_CSV if options.csv else PARQUET)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
