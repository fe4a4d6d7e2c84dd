"""Incrementally refresh the warehouse from one change log batch, driven by the changed ids.

Two kinds of state are stored alongside the star schema: the latest change to each changed record,
and the pending encounters that reference a missing patient, provider, specialty, department or
code. A batch reprocesses only the encounters that it references or that were pending on it. The
resulting facts and links are therefore independent of how the log is split into batches, provided
that each provider's changes arrive in order and in whole days.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.logic import is_true
from wardstar.functions.numbers import zero_if_null
from wardstar.operators.joins import semi_join_keys, prefilter_by_keys, anti_join_keys
from wardstar.operators.rows import last_per_key, collect_scalar, union_all
from wardstar.operators.versions import START
from wardstar.plans import refresh
from wardstar.plans.full_load import finish_load
from wardstar.plans.runs import get_last_run, record_run
from wardstar.quality.error_log import WARNING, as_findings, error_log
from wardstar.schemas import star
from wardstar.schemas.source import ENCOUNTERS, PROVIDERS, SOURCE_CHANGES, SOURCE_TABLES
from wardstar.schemas.table import Table, Tables
from wardstar.session import run_concurrently
from wardstar.sources.change_log import changed_since, filter_table_changes
from wardstar.sources.extract import LazySource
from wardstar.sources.scratch import materialize
from wardstar.sources.store import Draft
from wardstar.stays.timeline import closed_inpatient_stays
from wardstar.warehouse import dimensions, fact_updates, facts
from wardstar.warehouse.bridges import BRIDGES

PENDING_ENCOUNTERS = "waiting_encounters"

_FACT = star.FACT_ENCOUNTERS

# Property that stores the maximum fact key from before the first batch.
_LAST_LOADED_KEY = "last_loaded_key"

# Target dimension for each source table's latest records. Providers are replayed by day instead.
_DIMENSION_BY_SOURCE = {
    "specialties": star.DIM_SPECIALTY,
    "departments": star.DIM_DEPARTMENT,
    "diagnosis_codes": star.DIM_DIAGNOSIS,
    "procedure_codes": star.DIM_PROCEDURE,
    "patients": star.DIM_PATIENT,
    "encounters": star.DIM_ENCOUNTER_TYPE,
}


class _TableChanges(NamedTuple):
    """A batch's new changes to one table, with the before and after images of the records."""

    changes: DataFrame
    before: DataFrame
    after: DataFrame


def refresh_from_changes(
    draft: Draft,
    extract: Tables,
    changes: DataFrame,
    today: date,
    patients: refresh.PatientMode = "history",
) -> None:
    """Apply a change batch to a draft of the warehouse that was loaded from ``extract``.

    The run date is the day after the latest change, capped at ``today``. Future-dated changes are
    applied and logged, but do not advance the run date or the high-water mark.

    Raises:
        LoadWithheld: If a fact has no patient.
    """
    changes = materialize(changes.filter(F.col("source_table").isin(*SOURCE_TABLES)))
    updated_date = F.col("updated_date")
    table_names, min_date, max_date, future_dated_count = changes.agg(
        F.collect_set("source_table"),
        F.min(updated_date),
        F.max(F.when(updated_date <= F.lit(today), updated_date)),
        F.count_if(updated_date > F.lit(today)),
    ).first()
    if not table_names:
        return
    last_run = get_last_run(draft)
    max_date = max_date or date.min
    run_date = max(last_run.run_date, min(max_date + timedelta(days=1), today))
    if future_dated_count:
        _log_future_dated_changes(
            draft, changes.filter(updated_date > F.lit(today)), run_date
        )
    if PENDING_ENCOUNTERS not in draft:
        _init_pending_encounters(draft, extract)

    steps = [
        partial(_ingest_changes, draft, extract, changes, SOURCE_TABLES[name])
        for name in table_names
    ]
    edits = dict(zip(table_names, run_concurrently(draft.spark, steps), strict=True))
    source = LazySource(
        lambda table: _read_current(draft, extract, table).drop("change_id")
    )
    merge = partial(_merge_dimensions, draft, source, edits, run_date, patients)
    affected_ids, _ = run_concurrently(
        draft.spark, [partial(_find_affected_encounters, draft, extract, edits), merge]
    )
    _reprocess_encounters(draft, extract, source, affected_ids, run_date)

    watermark = last_run.high_water_mark
    record_run(
        draft,
        run_date,
        max(watermark, max_date),
        refreshed_from=min(watermark, min_date or watermark),
    )


def _log_future_dated_changes(draft: Draft, changes: DataFrame, run_date: date) -> None:
    message = F.concat(
        F.lit("A change to "), "source_table", F.lit(" is dated "), "updated_date"
    )
    finding_args = (
        SOURCE_CHANGES.name,
        F.col("change_id"),
        "dated_ahead",
        message,
        WARNING,
    )
    findings = as_findings(changes, *finding_args).distinct()
    error_log(findings, draft.store, refresh.REFRESH_JOB, run_date)


def _init_pending_encounters(draft: Draft, extract: Tables) -> None:
    """Initialize the pending table with the missing parents of rows the initial load skipped."""
    fact = draft[_FACT.name]
    skipped = anti_join_keys(extract[ENCOUNTERS.name], fact, "encounter_id")
    resolved = fact_updates.resolve_changed_encounters(skipped, draft)
    draft.replace(PENDING_ENCOUNTERS, _find_missing_parents(draft, resolved, extract))
    draft.properties[_LAST_LOADED_KEY] = str(
        collect_scalar(fact, zero_if_null(F.max(_FACT.key)))
    )


def _read_current(draft: Draft, extract: Tables, table: Table) -> DataFrame:
    """Return a source table with all ingested changes applied, plus each row's ``change_id``."""
    df = extract[table.name].withColumn("change_id", F.lit(None).cast("bigint"))
    changed = draft.get(f"changed_{table.name}")
    return (
        df
        if changed is None
        else anti_join_keys(df, changed, table.key).unionByName(changed)
    )


def _read_current_by_keys(
    draft: Draft, extract: Tables, table: Table, keys_df: DataFrame, on: str
) -> DataFrame:
    """Return the current rows whose ``on`` is in ``keys_df``. Only the key bitmap is broadcast."""
    df = prefilter_by_keys(extract[table.name], keys_df, on)
    df = df.withColumn("change_id", F.lit(None).cast("bigint"))
    changed = draft.get(f"changed_{table.name}")
    if changed is not None:
        unchanged = df.join(changed.hint("merge"), table.key, "left_anti")
        df = unchanged.unionByName(prefilter_by_keys(changed, keys_df, on))
    return df.join(keys_df.hint("merge"), on, "left_semi").select(
        *table.columns, "change_id"
    )


def _ingest_changes(
    draft: Draft, extract: Tables, changes: DataFrame, table: Table
) -> _TableChanges:
    incoming = filter_table_changes(changes, table)
    before = materialize(
        _read_current_by_keys(draft, extract, table, incoming, table.key)
    )
    last_applied = before.select(table.key, F.col("change_id").alias("seen")).filter(
        "seen IS NOT NULL"
    )
    new_changes = incoming.join(last_applied, table.key, "left").filter(
        ~is_true(F.expr("change_id <= seen"))
    )
    latest = last_per_key(
        new_changes.select(*table.columns, "change_id"), [table.key], ["change_id"]
    )
    after = draft.upsert(f"changed_{table.name}", latest, table.key)
    return _TableChanges(new_changes, before.drop("change_id"), after.drop("change_id"))


def _merge_dimensions(
    draft: Draft,
    source: Tables,
    edits: Mapping[str, _TableChanges],
    run_date: date,
    patients: refresh.PatientMode,
) -> None:
    def merge_providers() -> None:
        dated_changes = edits[PROVIDERS.name].changes.select(
            *PROVIDERS.columns,
            "change_id",
            F.least("updated_date", F.lit(run_date)).alias(START),
        )
        latest_per_day = last_per_key(
            dated_changes, [PROVIDERS.key, START], ["change_id"]
        )
        running_max_id = F.max("change_id").over(
            Window.partitionBy(PROVIDERS.key).orderBy(START)
        )
        snapshots = latest_per_day.withColumn("newest", running_max_id).filter(
            "change_id = newest"
        )
        table = star.DIM_PROVIDER
        versions = dimensions.replay_provider_changes(
            draft[table.name], materialize(snapshots), source
        )
        draft.upsert(table.name, versions, table.key)

    latest_records = {name: edit.after for name, edit in edits.items()}
    tables = [table for name, table in _DIMENSION_BY_SOURCE.items() if name in edits]
    merge = partial(
        refresh.merge_dimensions,
        draft,
        latest_records,
        None,
        run_date,
        patients,
        tables,
    )
    run_concurrently(
        draft.spark, [merge, merge_providers] if PROVIDERS.name in edits else [merge]
    )


def _find_affected_encounters(
    draft: Draft, extract: Tables, edits: Mapping[str, _TableChanges]
) -> DataFrame:
    """Return the materialized ids of encounters whose fact row or links the edits may affect."""
    versions = {
        name: edit.before.unionByName(edit.after) for name, edit in edits.items()
    }
    affected_dfs = [df for df in versions.values() if "encounter_id" in df.columns]
    parents = [
        edit.after.select(_parent(SOURCE_TABLES[name].key))
        for name, edit in edits.items()
        if "encounter_id" not in edit.after.columns
    ]
    if parents:
        affected_dfs.append(
            draft[PENDING_ENCOUNTERS].join(
                union_all(parents).hint("merge"), "parent", "left_semi"
            )
        )
    if ENCOUNTERS.name in edits:
        changed_stays = closed_inpatient_stays(versions[ENCOUNTERS.name])
        patient_encounters = _read_current_by_keys(
            draft, extract, ENCOUNTERS, changed_stays, "patient_id"
        )
        affected_dfs.append(closed_inpatient_stays(patient_encounters))
    if PROVIDERS.name in edits:
        provider_changes = edits[PROVIDERS.name].changes
        since = collect_scalar(
            provider_changes,
            F.least(F.min("updated_date"), F.lit(get_last_run(draft).run_date)),
        )
        recent_facts = changed_since(draft[_FACT.name], ["encounter_date"], since)
        affected_dfs.append(
            semi_join_keys(recent_facts, provider_changes, PROVIDERS.key)
        )
    return materialize(
        union_all(df.select("encounter_id") for df in affected_dfs).distinct()
    )


def _reprocess_encounters(
    draft: Draft,
    extract: Tables,
    current_source: Tables,
    affected_ids: DataFrame,
    run_date: date,
) -> None:
    """Recompute the affected encounters. Facts added by an earlier batch may be retracted.

    Their links are filtered and materialized once, as each job that repeated the filter would
    broadcast the keys again.
    """

    def read_affected_rows(table: Table) -> DataFrame:
        return _read_current_by_keys(
            draft, extract, table, affected_ids, "encounter_id"
        ).drop("change_id")

    def read_source_table(table: Table) -> DataFrame:
        is_link = any(table is bridge.links for bridge in BRIDGES)
        return (
            materialize(read_affected_rows(table))
            if is_link
            else current_source[table.name]
        )

    source = LazySource(read_source_table)
    resolved = fact_updates.resolve_changed_encounters(
        read_affected_rows(ENCOUNTERS), draft
    )
    rejected = facts.rejected_encounters(resolved)
    incremental_facts = draft[_FACT.name].filter(
        F.col(_FACT.key) > int(draft.properties[_LAST_LOADED_KEY])
    )
    retracted = semi_join_keys(incremental_facts, rejected, "encounter_id")
    tracked_cols = fact_updates.CORRECTABLE_COLUMNS
    run_concurrently(
        draft.spark,
        [
            partial(
                refresh.upsert_fact,
                draft,
                source,
                resolved,
                run_date,
                tracked_cols,
                retracted,
            ),
            lambda: draft.upsert(
                PENDING_ENCOUNTERS,
                _find_missing_parents(draft, resolved, source),
                "encounter_id",
            ),
        ],
    )
    update_bridges = partial(refresh.correct_bridges, draft, source, affected_ids)
    finish_load(
        draft,
        rejected,
        update_bridges,
        refresh.REFRESH_JOB,
        run_date,
        only_upserts=True,
    )


def _find_missing_parents(
    warehouse: Tables, resolved: DataFrame, link_tables: Tables
) -> DataFrame:
    """Return each ``parent`` that an encounter or its links reference but the warehouse lacks."""
    surrogate_key_by_id = {
        "patient_id": "patient_key",
        "department_id": "department_key",
        "provider_id": "specialty_key",
        "specialty_id": "specialty_key",
    }
    unmatched = {
        id_col: resolved.filter(F.isnull(key))
        for id_col, key in surrogate_key_by_id.items()
    }
    for bridge in (bridge for bridge in BRIDGES if bridge.table.name in warehouse):
        code_id = bridge.dimension.natural_key
        codes = warehouse[bridge.dimension.name]
        unmatched[code_id] = link_tables[bridge.links.name].join(
            codes, code_id, "left_anti"
        )
    return union_all(
        df.dropna(subset=["encounter_id", id_col]).select(
            "encounter_id", _parent(id_col)
        )
        for id_col, df in unmatched.items()
    ).distinct()


def _parent(key: str) -> Column:
    return F.struct(F.lit(key).alias("key"), F.col(key).alias("id")).alias("parent")
