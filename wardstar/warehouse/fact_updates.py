"""Incremental fact table updates. Each returns the rows to upsert, not the whole table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.clinical import inpatient_flag
from wardstar.functions.dates import midnight
from wardstar.functions.logic import null_safe_equal
from wardstar.operators.joins import prefilter_by_keys
from wardstar.operators.merge import scd1_upsert
from wardstar.operators.rows import collect_scalar
from wardstar.schemas.source import ENCOUNTERS
from wardstar.schemas.star import FACT_DIMENSIONS, FACT_ENCOUNTERS
from wardstar.schemas.table import Table, Tables
from wardstar.sources.change_log import changed_since
from wardstar.sources.extract import LazySource
from wardstar.sources.scratch import materialize
from wardstar.stays.timeline import READMISSION_COLUMNS, closed_inpatient_stays
from wardstar.warehouse.facts import (
    BILLING_COLUMNS,
    billing_rollup,
    enrich_encounters,
    build_fact_rows,
    get_loaded_measures,
    readmission_flag,
    resolve_encounters,
)

# Fact columns that a source update can change. Keys, start date, type and specialty stay as loaded.
UPDATABLE_COLUMNS = (
    "discharge_date_key",
    "discharge_date",
    "length_of_stay_days",
    "diagnosis_count",
    "procedure_count",
    *BILLING_COLUMNS,
    "is_readmission",
)

# The updatable columns, plus those that an update to another stay can change.
CORRECTABLE_COLUMNS = frozenset({*UPDATABLE_COLUMNS, *READMISSION_COLUMNS})


def filter_incremental_encounters(
    encounters: DataFrame, high_water_mark: date
) -> DataFrame:
    """Return the encounters that started or were updated on or after the high-water mark."""
    return changed_since(
        encounters, ["encounter_date", "updated_date"], high_water_mark
    )


def resolve_changed_encounters(encounters: DataFrame, warehouse: Tables) -> DataFrame:
    """Resolve dimension keys for a small batch of encounters and materialize the result.

    The patient dimension is prefiltered to avoid shuffling all of it. Each encounter gets the
    current patient version and the provider version that was valid when it started.
    """
    encounters = materialize(encounters)
    dimensions = {table.name: warehouse[table.name] for table in FACT_DIMENSIONS}
    dimensions["dim_patient"] = prefilter_by_keys(
        dimensions["dim_patient"], encounters, "patient_id"
    )
    return materialize(
        resolve_encounters(encounters, dimensions, provider_at_start=True)
    )


def upsert_facts(
    warehouse: Tables,
    valid_encounters: DataFrame,
    source: Tables,
    as_of: date,
    update_cols: Collection[str] = UPDATABLE_COLUMNS,
) -> DataFrame:
    """Insert facts for new resolved encounters, and update existing facts that have changed.

    Args:
        update_cols: The columns to compare and update. If ``last_updated`` is included, a fact's
            timestamp is refreshed even if nothing else has changed.
    """

    def prefilter_source(table: Table) -> DataFrame:
        if table is not ENCOUNTERS:
            return prefilter_by_keys(
                source[table.name], valid_encounters, "encounter_id"
            )
        history = closed_inpatient_stays(source[table.name])
        stays = valid_encounters.filter(inpatient_flag("encounter_type_name"))
        return materialize(prefilter_by_keys(history, stays, "patient_id"))

    fact = warehouse[FACT_ENCOUNTERS.name]
    updates = build_fact_rows(
        valid_encounters,
        LazySource(prefilter_source),
        warehouse,
        as_of,
        get_loaded_measures(fact),
    )
    tracked_cols = [name for name in fact.columns if name in update_cols]
    return scd1_upsert(
        fact,
        updates,
        FACT_ENCOUNTERS,
        tracked_cols,
        derived=["last_updated"],
        members=valid_encounters,
    )


def correct_drift(
    warehouse: Tables, valid_encounters: DataFrame, source: Tables, as_of: date
) -> DataFrame:
    """Recompute all resolved encounters, inserting missing facts and updating drifted ones.

    Only the correctable columns are compared at first, so just the few rows that differ are
    shuffled with all their columns.
    """
    fact = warehouse[FACT_ENCOUNTERS.name]
    tracked_cols = [name for name in fact.columns if name in CORRECTABLE_COLUMNS]
    drifted_ids = materialize(
        enrich_encounters(valid_encounters, source, get_loaded_measures(fact))
        .alias("new")
        .join(fact.alias("old"), "encounter_id", "left")
        .filter(
            F.isnull(f"old.{FACT_ENCOUNTERS.key}")
            | ~null_safe_equal("new", "old", tracked_cols)
        )
        .select("encounter_id")
    )
    null_id_rows = valid_encounters.filter(F.isnull("encounter_id"))
    drifted = materialize(
        prefilter_by_keys(valid_encounters, drifted_ids, "encounter_id").unionByName(
            null_id_rows
        )
    )
    return upsert_facts(warehouse, drifted, source, as_of, CORRECTABLE_COLUMNS)


def apply_late_billing(fact: DataFrame, billing: DataFrame, as_of: date) -> DataFrame:
    """Recompute billing totals from all claims for facts with a claim dated after their load.

    A fact that has been updated since its load is returned only if its totals differ. Claims have
    no ingestion timestamp, so backdated, undated and edited claims are not detected here. The drift
    report finds them and ``correct_drift`` applies them.
    """
    recent_claims = billing.filter(
        F.col("claim_date") > collect_scalar(fact, F.min("load_date"))
    )
    last_claims = recent_claims.groupBy("encounter_id").agg(
        F.max("claim_date").alias("last_claim")
    )
    billed_facts = prefilter_by_keys(fact, recent_claims, "encounter_id").join(
        last_claims, "encounter_id"
    )
    stale_facts = materialize(billed_facts.filter("last_claim > load_date"))
    stored = stale_facts.withColumn("old", F.struct(*BILLING_COLUMNS)).drop(
        *BILLING_COLUMNS
    )
    recomputed = billing_rollup(
        stored, {"billing": prefilter_by_keys(billing, stale_facts, "encounter_id")}
    )
    never_updated = F.col("last_updated") <= F.col("load_date").cast("timestamp_ntz")
    updates = recomputed.filter(
        never_updated | (F.col("old") != F.struct(*BILLING_COLUMNS))
    )
    return updates.withColumn("last_updated", midnight(as_of)).select(*fact.columns)


def restate_readmissions(
    fact: DataFrame, encounters: DataFrame, as_of: date
) -> DataFrame:
    """Correct the facts whose readmission columns no longer match the source encounters.

    A late-arriving or updated stay also affects the patient's later stays, which an upsert does not
    reprocess. The previous values are returned in the ``old`` struct column.
    """
    readmission = F.struct(*READMISSION_COLUMNS)
    stored = fact.select("encounter_id", readmission.alias("old"))
    corrections = (
        readmission_flag(stored, {"encounters": encounters})
        .withColumn("new", readmission)
        .filter(~null_safe_equal("old", "new", READMISSION_COLUMNS))
    )
    corrected = fact.drop(*READMISSION_COLUMNS).join(corrections, "encounter_id")
    return corrected.withColumn("last_updated", midnight(as_of)).select(
        *fact.columns, "old"
    )
