"""Write the standard reports and run the end-to-end pipeline from CSV delivery to reports."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.numbers import sum_money
from wardstar.operators.rows import collect_scalar, union_all
from wardstar.operators.versions import lookup_current
from wardstar.plans.csv_import import csv_ingest, log_quarantine
from wardstar.plans.full_load import build_warehouse
from wardstar.plans.refresh import PatientMode, daily_refresh
from wardstar.plans.runs import get_last_run
from wardstar.reports import coding, estimates, readmissions, revenue, volume
from wardstar.schemas.table import Tables
from wardstar.session import run_concurrently
from wardstar.sources.scratch import materialize, scratch_scope
from wardstar.sources.store import Snapshot, Store

Report = Callable[[Tables], DataFrame]


def _make_fact_report(
    report_fn: Callable[..., DataFrame], *extra_tables: str
) -> Report:
    return lambda star: report_fn(
        star["fact_encounters"], *(star[name] for name in extra_tables)
    )


def _build_census_report(star: Snapshot) -> DataFrame:
    date_range = (
        collect_scalar(star["dim_date"], F.min("calendar_date")),
        get_last_run(star).run_date,
    )
    return volume.department_daily_census(
        star["fact_encounters"], star["dim_department"], *date_range
    )


def _build_provider_scorecard(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Build the scorecard with one row per provider, using their current specialty."""
    restated_df = lookup_current(
        fact.drop("specialty_id"), providers, "provider_id", ["specialty_id"]
    )
    return revenue.provider_scorecard(restated_df)


def _estimate_unique_patients(fact: DataFrame) -> DataFrame:
    return estimates.approx_unique_patients(
        materialize(estimates.monthly_patient_sketches(fact))
    )


SOURCE_REPORTS: dict[str, Report] = {
    "oltp_monthly_encounters": volume.oltp_monthly_encounters,
    "oltp_top_pairs": coding.oltp_top_pairs,
    "oltp_readmissions": readmissions.oltp_readmissions,
    "oltp_revenue": revenue.oltp_revenue,
}

STAR_REPORTS: dict[str, Report] = {
    "star_monthly_encounters": _make_fact_report(volume.star_monthly_encounters),
    "star_top_pairs": coding.star_top_pairs,
    "star_readmission_rate": _make_fact_report(readmissions.star_readmission_rate),
    "star_revenue": _make_fact_report(revenue.star_revenue),
}

# Additional reports computed from the stored warehouse alone, without the source tables.
ANALYST_REPORTS: dict[str, Report] = {
    "dim_date_activity": _make_fact_report(volume.calendar_activity, "dim_date"),
    "encounters_by_age_group": _make_fact_report(
        volume.encounters_by_age_group, "dim_patient"
    ),
    "department_daily_census": _build_census_report,
    "length_of_stay_profile": _make_fact_report(volume.length_of_stay_profile),
    "readmissions_by_diagnosis": _make_fact_report(
        readmissions.readmissions_by_diagnosis,
        "bridge_encounter_diagnoses",
        "dim_diagnosis",
    ),
    "revenue_subtotals": _make_fact_report(revenue.revenue_subtotals),
    "revenue_trend": _make_fact_report(revenue.revenue_trend),
    "provider_scorecard": _make_fact_report(_build_provider_scorecard, "dim_provider"),
    "approx_unique_patients": _make_fact_report(_estimate_unique_patients),
    "approx_revenue_quantiles": _make_fact_report(estimates.approx_revenue_quantiles),
}

# The column summed to produce each report's control total.
_CONTROL_COLUMNS = {
    "oltp_monthly_encounters": "total_encounters",
    "star_monthly_encounters": "total_encounters",
    "oltp_top_pairs": "encounter_count",
    "star_top_pairs": "encounter_count",
    "oltp_readmissions": "readmissions",
    "star_readmission_rate": "readmission_count",
    "oltp_revenue": "total_revenue",
    "star_revenue": "total_revenue",
    "dim_date_activity": "discharges",
    "encounters_by_age_group": "unique_patients",
    "department_daily_census": "occupied_beds",
    "length_of_stay_profile": "p90_days",
    "readmissions_by_diagnosis": "readmission_count",
    "revenue_subtotals": "unique_patients",
    "revenue_trend": "year_to_date_revenue",
    "provider_scorecard": "revenue_rank",
    "approx_unique_patients": "total_encounters",
    "approx_revenue_quantiles": "encounter_count",
}


def write_reports(
    store: Store,
    source: Tables | None,
    warehouse: Snapshot | None,
    warehouse_reports: Mapping[str, Report] = STAR_REPORTS | ANALYST_REPORTS,
) -> Snapshot:
    """Publish the four source reports, the warehouse reports (fourteen by default), or both."""
    draft = store.begin()

    def write_report(name: str, report_fn: Report, tables: Tables) -> None:
        draft.replace(name, report_fn(tables))

    tasks = [
        partial(write_report, name, report_fn, tables)
        for reports, tables in (
            (SOURCE_REPORTS, source),
            (warehouse_reports, warehouse),
        )
        if tables is not None
        for name, report_fn in reports.items()
    ]
    with scratch_scope(store.spark):
        run_concurrently(store.spark, tasks)
    return draft.publish()


def refresh_to_reports(
    source: Tables,
    warehouse_store: Store,
    report_store: Store,
    run_date: date,
    patient_mode: PatientMode = "overwrite",
) -> Snapshot:
    """Refresh and publish the warehouse, then write its fourteen reports from the stored tables."""
    refreshed = daily_refresh(source, warehouse_store, run_date, patients=patient_mode)
    return write_reports(report_store, None, refreshed)


def csv_to_reports(
    spark: SparkSession, delivery_dir: str, output_dir: str, run_date: date
) -> Snapshot:
    """Import a CSV delivery, load the warehouse from it, and write the eight standard reports.

    The three stages publish to ``source``, ``warehouse`` and ``reports`` under ``output_dir``.
    Each overwrites its tables atomically, so the whole job can be rerun after a failure.
    """
    source = csv_ingest(delivery_dir, Store(spark, f"{output_dir}/source"))
    warehouse = build_warehouse(
        source, Store(spark, f"{output_dir}/warehouse"), run_date
    )
    log_quarantine(source, warehouse.store, run_date)
    return write_reports(
        Store(spark, f"{output_dir}/reports"), source, warehouse, STAR_REPORTS
    )


def compute_control_totals(reports: Tables, **measure_overrides: str) -> DataFrame:
    """Return each report's row count and the sum of its default or overridden control column."""
    measure_cols = _CONTROL_COLUMNS | measure_overrides
    return union_all(
        reports[name].agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            sum_money(measure_cols[name]).alias("measure_total"),
        )
        for name in reports
    )
