"""Apply changes missed by daily refreshes, without reassigning surrogate keys like a full load."""

from datetime import date
from functools import partial

from wardstar.plans.full_load import finish_load
from wardstar.plans.refresh import PatientMode, correct_bridges, merge_dimensions
from wardstar.plans.runs import check_run_date, get_last_run, record_run
from wardstar.schemas.star import FACT_ENCOUNTERS
from wardstar.schemas.table import Tables
from wardstar.sources.scratch import materialize, scratch_scope
from wardstar.sources.store import Snapshot, Store
from wardstar.warehouse import facts
from wardstar.warehouse.fact_updates import correct_drift

REPAIR_JOB = "repair_fact_encounters"


def repair_drift(
    source: Tables, store: Store, run_date: date, patient_mode: PatientMode = "history"
) -> Snapshot:
    """Reconcile the entire warehouse with the source, upsert the differences and log findings.

    An incremental refresh relies on update dates, so it misses backdated claims, links added or
    updated on older encounters, encounters with a late-arriving patient, and stays that became
    readmissions because another stay was updated. This job reads as much data as a full load and is
    intended to run weekly. It deletes only bridge rows that are no longer in the source, and does
    not advance the high-water mark.

    Raises:
        LoadValidationError: If a fact row has no patient. Readers still see the previous snapshot.
    """
    draft = store.begin()
    check_run_date(draft, run_date)
    record_run(draft, run_date, get_last_run(draft).high_water_mark)
    with scratch_scope(store.spark):
        merge_dimensions(draft, source, None, run_date, patient_mode)
        resolved_df = facts.resolve_encounters(
            source["encounters"], draft, provider_at_start=True
        )
        resolved_df = materialize(resolved_df, dense=True)
        corrections_df = correct_drift(
            draft, facts.filter_valid_encounters(resolved_df), source, run_date
        )
        draft.upsert(FACT_ENCOUNTERS.name, corrections_df, FACT_ENCOUNTERS.key)
        draft.compact_all()
        write_bridges = partial(correct_bridges, draft, source)
        finish_load(
            draft,
            facts.rejected_encounters(resolved_df),
            write_bridges,
            REPAIR_JOB,
            run_date,
        )
        draft.compact_all()
    return draft.publish()
