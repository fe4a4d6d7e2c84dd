"""Incrementally refresh a stored warehouse from the source tables."""

from collections.abc import Collection
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from wardstar.plans.full_load import finish_load
from wardstar.plans.runs import check_run_date, get_last_run, record_run
from wardstar.schemas.star import (
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    DIMENSIONS,
    FACT_ENCOUNTERS,
)
from wardstar.schemas.table import Table, Tables
from wardstar.session import run_concurrently
from wardstar.sources.scratch import scratch_scope
from wardstar.sources.store import Draft, Snapshot, Store
from wardstar.warehouse import dimensions, fact_updates, facts
from wardstar.warehouse.bridges import BRIDGES, Bridge

REFRESH_JOB = "refresh_fact_encounters"

# Whether an updated patient gets a new version (SCD Type 2) or is overwritten (SCD Type 1).
PatientMode = Literal["history", "overwrite"]
_PATIENT_MERGES = {
    "history": dimensions.scd2_patient,
    "overwrite": dimensions.scd1_patient,
}


def daily_refresh(
    source: Tables,
    store: Store,
    run_date: date,
    high_water_mark: date | None = None,
    compact_after: int | None = None,
    patients: PatientMode = "history",
) -> Snapshot:
    """Apply late-arriving claims, merge dimensions, upsert facts, append bridge rows and publish.

    The tables and the new high-water mark (the run date) are published atomically. The job is
    idempotent and can be rerun after a failure at any point.

    Args:
        source: The current state of the source tables.
        high_water_mark: The earliest change date to process. Defaults to the stored value.
        compact_after: The number of upserts after which a table's modified partitions are
            compacted. Until then, each run writes only changed rows (merge-on-read). By default,
            partitions are compacted once the changes reach 10% of their size.

    Raises:
        LoadValidationError: If a fact row has no patient. Readers still see the previous snapshot
            and high-water mark.
    """
    draft = store.begin()
    mark = high_water_mark or get_last_run(draft).high_water_mark
    check_run_date(draft, run_date)
    with scratch_scope(store.spark):
        rejected_df = refresh_fact(draft, source, mark, run_date, patients)
        draft.compact_all(compact_after)
        write_bridges = partial(extend_bridges, draft, source, mark)
        finish_load(
            draft, rejected_df, write_bridges, REFRESH_JOB, run_date, only_upserts=True
        )
    record_run(draft, run_date, high_water_mark=run_date, refreshed_from=mark)
    return draft.publish()


def refresh_fact(
    draft: Draft,
    source: Tables,
    mark: date,
    run_date: date,
    patients: PatientMode = "history",
) -> DataFrame:
    """Refresh the dimensions and fact table, but not the bridges; return rejected encounters."""

    def merge_and_resolve() -> DataFrame:
        merge_dimensions(draft, source, mark, run_date, patients)
        return resolve_since(draft, source, mark)

    apply_late_claims = partial(repair_late_claims, draft, source, run_date)
    resolved_df, _ = run_concurrently(
        draft.spark, [merge_and_resolve, apply_late_claims]
    )
    upsert_fact(draft, source, resolved_df, run_date)
    return facts.rejected_encounters(resolved_df)


def repair_late_claims(draft: Draft, source: Tables, run_date: date) -> None:
    """Correct the billing totals of the facts that have claims dated after their load."""
    updates_df = fact_updates.apply_late_billing(
        draft[FACT_ENCOUNTERS.name], source["billing"], run_date
    )
    draft.upsert(FACT_ENCOUNTERS.name, updates_df, FACT_ENCOUNTERS.key)


def merge_dimensions(
    draft: Draft,
    source: Tables,
    mark: date | None,
    run_date: date,
    patients: PatientMode = "history",
    tables: Collection[Table] = DIMENSIONS,
) -> None:
    """Merge the source into the given dimensions concurrently, skipping any not in the draft."""
    merge_patients = _PATIENT_MERGES[patients]
    merge_functions = {
        "dim_specialty": lambda dim: dimensions.scd1_specialty(
            dim, source["specialties"]
        ),
        "dim_department": lambda dim: dimensions.scd1_department(
            dim, source["departments"]
        ),
        "dim_encounter_type": lambda dim: dimensions.add_encounter_types(
            dim, source["encounters"]
        ),
        "dim_diagnosis": lambda dim: dimensions.code_upsert(dim, source, DIM_DIAGNOSIS),
        "dim_procedure": lambda dim: dimensions.code_upsert(dim, source, DIM_PROCEDURE),
        "dim_patient": lambda dim: merge_patients(
            dim, source["patients"], mark, run_date
        ),
        "dim_provider": lambda dim: dimensions.scd2_provider(dim, source, run_date),
    }

    def merge_dimension(table: Table) -> None:
        draft.upsert(
            table.name, merge_functions[table.name](draft[table.name]), table.key
        )

    tables = [
        table
        for table in tables
        if table.name in merge_functions and table.name in draft
    ]
    run_concurrently(draft.spark, [partial(merge_dimension, table) for table in tables])


def resolve_since(draft: Draft, source: Tables, mark: date) -> DataFrame:
    """Resolve dimension keys for encounters started or updated since the high-water mark."""
    changed_df = fact_updates.filter_incremental_encounters(source["encounters"], mark)
    return fact_updates.resolve_changed_encounters(changed_df, draft)


def upsert_fact(
    draft: Draft,
    source: Tables,
    resolved: DataFrame,
    run_date: date,
    compared: Collection[str] = fact_updates.UPDATABLE_COLUMNS,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Upsert the resolved encounters that are new or changed; return the written fact rows."""
    valid_df = facts.filter_valid_encounters(resolved)
    upserts_df = fact_updates.upsert_facts(draft, valid_df, source, run_date, compared)
    return draft.upsert(FACT_ENCOUNTERS.name, upserts_df, FACT_ENCOUNTERS.key, removed)


def extend_bridges(draft: Draft, source: Tables, mark: date) -> None:
    """Append the missing bridge rows for facts loaded since the high-water mark."""

    def extend_bridge(bridge: Bridge) -> None:
        draft.append(bridge.table.name, bridge.new_rows(source, draft, mark))

    bridges = [bridge for bridge in BRIDGES if bridge.table.name in draft]
    run_concurrently(
        draft.spark, [partial(extend_bridge, bridge) for bridge in bridges]
    )


def correct_bridges(
    draft: Draft, source: Tables, encounters: DataFrame | None = None
) -> None:
    """Reconcile the bridge tables with the source for the given encounters (all by default)."""

    def correct_bridge(bridge: Bridge) -> None:
        missing_df, stale_df = bridge.corrections(source, draft, encounters)
        draft.upsert(bridge.table.name, missing_df, bridge.table.key, removed=stale_df)

    bridges = [bridge for bridge in BRIDGES if bridge.table.name in draft]
    run_concurrently(
        draft.spark, [partial(correct_bridge, bridge) for bridge in bridges]
    )
