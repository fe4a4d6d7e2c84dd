"""Entry points that run each load or merge on a directory of source tables and their change log.

Each function persists the prerequisite tables, runs its step, and reads back the result.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.defaults import HIGH_WATER_MARK, LOAD_DATE, REFRESH_DATE
from wardstar.functions.dates import midnight
from wardstar.operators.keys import get_max_key
from wardstar.operators.merge import MERGE_ACTION, with_merge_action
from wardstar.operators.rows import union_all
from wardstar.operators.versions import CURRENT, END, START
from wardstar.plans import full_load, refresh
from wardstar.schemas import star
from wardstar.schemas.source import ENCOUNTERS, PATIENTS
from wardstar.schemas.table import Table
from wardstar.sources import change_log
from wardstar.sources.change_log import read_changes, read_updated_source
from wardstar.sources.extract import read_source
from wardstar.sources.store import Snapshot, Store, insert_select, publish_table
from wardstar.warehouse import bridges, dimensions, fact_updates, facts, history

_FACT = star.FACT_ENCOUNTERS


def dim_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the union of the specialty, department, diagnosis and procedure dimensions."""
    column_mappings = {
        star.DIM_SPECIALTY: {"specialty_code": "code", "specialty_name": "title"},
        star.DIM_DEPARTMENT: {"department_name": "title"},
        star.DIM_DIAGNOSIS: {"icd10_code": "code", "icd10_description": "title"},
        star.DIM_PROCEDURE: {"cpt_code": "code", "cpt_description": "title"},
    }
    snapshot = _load_dimensions(spark, source_dir, list(column_mappings))
    return union_all(
        _align_lookup_columns(snapshot[table.name], table, mapping)
        for table, mapping in column_mappings.items()
    ).select(
        "table_name",
        "surrogate_key",
        "natural_id",
        "code",
        "title",
        "floor_no",
        "capacity",
    )


def dim_encounter_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the encounter types in use, with their surrogate keys."""
    snapshot = _load_dimensions(spark, source_dir, [star.DIM_ENCOUNTER_TYPE])
    return snapshot["dim_encounter_type"].drop("encounter_type_category")


def dim_patient(
    spark: SparkSession, source_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return the initial version of each patient, with age and age group."""
    return _load_dimensions(spark, source_dir, [star.DIM_PATIENT], run_date)[
        "dim_patient"
    ]


def dim_provider(
    spark: SparkSession, source_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return the initial version of each provider, with full name, specialty and department."""
    return _load_dimensions(spark, source_dir, [star.DIM_PROVIDER], run_date)[
        "dim_provider"
    ]


def fact_encounters(
    spark: SparkSession, source_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Run a full load of the encounter fact table, writing rejected rows to the error log."""
    draft = _load_dimensions(spark, source_dir, star.FACT_DIMENSIONS, run_date).edit()
    rejected_df = full_load.load_fact(draft, read_source(spark, source_dir), run_date)
    full_load.log_findings(draft, rejected_df, full_load.LOAD_JOB, run_date)
    return draft.publish()[_FACT.name].drop("last_updated")


def bridge_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bridge table of distinct encounter-diagnosis links."""
    return _load_mart(spark, source_dir, [], [bridges.DIAGNOSES])[
        star.BRIDGE_DIAGNOSES.name
    ]


def bridge_procedures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bridge table of distinct encounter-procedure links."""
    return _load_mart(spark, source_dir, [], [bridges.PROCEDURES])[
        star.BRIDGE_PROCEDURES.name
    ]


def scd1_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the specialty dimension after an SCD Type 1 merge."""
    snapshot = _load_dimensions(spark, source_dir, [star.DIM_SPECIALTY])
    specialties_df = read_updated_source(spark, source_dir)["specialties"]
    updates_df = dimensions.scd1_specialty(snapshot["dim_specialty"], specialties_df)
    return _publish_merge(snapshot, star.DIM_SPECIALTY, updates_df)


def scd1_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the department dimension after an SCD Type 1 merge."""
    snapshot = _load_dimensions(spark, source_dir, [star.DIM_DEPARTMENT])
    departments_df = read_updated_source(spark, source_dir)["departments"]
    updates_df = dimensions.scd1_department(snapshot["dim_department"], departments_df)
    return _publish_merge(snapshot, star.DIM_DEPARTMENT, updates_df)


def code_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert diagnosis and procedure codes and return the union of both dimensions."""
    column_mappings = {
        star.DIM_DIAGNOSIS: {"icd10_code": "code", "icd10_description": "description"},
        star.DIM_PROCEDURE: {"cpt_code": "code", "cpt_description": "description"},
    }
    snapshot = _load_dimensions(spark, source_dir, list(column_mappings))
    updated_source = read_updated_source(spark, source_dir)

    def upsert_dimension(table: Table) -> DataFrame:
        return _publish_merge(
            snapshot,
            table,
            dimensions.code_upsert(snapshot[table.name], updated_source, table),
        )

    return union_all(
        _align_lookup_columns(upsert_dimension(table), table, mapping)
        for table, mapping in column_mappings.items()
    )


def seed_encounter_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the encounter type dimension after seeding the standard types and categories."""
    table = star.DIM_ENCOUNTER_TYPE
    snapshot = _load_dimensions(spark, source_dir, [table])
    return _publish_merge(
        snapshot, table, dimensions.seed_encounter_types(snapshot[table.name])
    )


def scd1_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the patient dimension after an SCD Type 1 merge, which keeps no history."""
    snapshot = _load_dimensions(spark, source_dir, [star.DIM_PATIENT])
    patients_df = read_updated_source(spark, source_dir)["patients"]
    updates_df = dimensions.scd1_patient(
        snapshot["dim_patient"], patients_df, HIGH_WATER_MARK, REFRESH_DATE
    )
    return _publish_merge(snapshot, star.DIM_PATIENT, updates_df).drop(
        START, END, CURRENT
    )


def scd2_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the patient dimension after adding SCD Type 2 versions for changed patients."""
    return _apply_scd2_changes(spark, source_dir, star.DIM_PATIENT)


def scd2_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the provider dimension after adding SCD Type 2 versions for reassigned providers."""
    return _apply_scd2_changes(spark, source_dir, star.DIM_PROVIDER)


def fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert new and changed encounters and return the fact table with each row's merge action."""
    draft = _load_mart(spark, source_dir, facts.ALL_MEASURES).edit()
    updated_source = read_updated_source(spark, source_dir)
    refresh.merge_dimensions(draft, updated_source, HIGH_WATER_MARK, REFRESH_DATE)
    resolved_df = refresh.resolve_since(draft, updated_source, HIGH_WATER_MARK)
    force_update_columns = [*fact_updates.UPDATABLE_COLUMNS, "last_updated"]
    upserted_df = refresh.upsert_fact(
        draft, updated_source, resolved_df, REFRESH_DATE, force_update_columns
    )
    rejected_df = facts.rejected_encounters(resolved_df)
    full_load.log_findings(draft, rejected_df, refresh.REFRESH_JOB, REFRESH_DATE)
    fact_df = with_merge_action(
        draft.publish()[_FACT.name], upserted_df, _FACT.key, otherwise="kept"
    )
    leading_columns = ["encounter_key", "encounter_id", MERGE_ACTION]
    excluded_columns = {
        "encounter_year",
        "encounter_month",
        "encounter_month_name",
        "last_updated",
    }
    excluded_columns |= {table.key for table in star.FACT_DIMENSIONS}
    return fact_df.select(
        *leading_columns,
        *[
            name
            for name in _FACT.columns
            if name not in {*leading_columns, *excluded_columns}
        ],
    )


def late_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact's billing totals after the claims dated since its load are taken in."""
    draft = _load_mart(spark, source_dir, [facts.billing_rollup]).edit()
    refresh.repair_late_claims(
        draft, read_updated_source(spark, source_dir), REFRESH_DATE
    )
    is_repaired = F.col("last_updated") == midnight(REFRESH_DATE)
    return draft.publish()[_FACT.name].select(
        "encounter_id",
        *facts.BILLING_COLUMNS,
        is_repaired.alias("repaired"),
        "last_updated",
    )


def readmission_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return old and new readmission values for facts restated after late or updated stays."""
    draft = _load_mart(spark, source_dir, [facts.readmission_flag]).edit()
    encounters_df = read_updated_source(spark, source_dir)["encounters"]
    restated_df = fact_updates.restate_readmissions(
        draft[_FACT.name], encounters_df, REFRESH_DATE
    )
    upserted_df = draft.upsert(_FACT.name, restated_df, _FACT.key)
    draft.publish()
    column_aliases = {
        "previous_discharge_date": "previous_discharge",
        "days_since_last_discharge": "gap_days",
        "is_readmission": "is_readmission",
    }
    comparison_columns = [
        F.col(column_path).alias(f"{prefix}_{alias}")
        for name, alias in column_aliases.items()
        for prefix, column_path in (("old", f"old.{name}"), ("new", name))
    ]
    return upserted_df.select("encounter_id", *comparison_columns)


def bridge_diagnoses_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the diagnosis bridge table after appending links for newly loaded facts."""
    return _append_bridge_links(spark, source_dir, bridges.DIAGNOSES)


def bridge_procedures_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the procedure bridge table after appending links for newly loaded facts."""
    return _append_bridge_links(spark, source_dir, bridges.PROCEDURES)


def changed_since(
    spark: SparkSession, source_dir: str, high_water_mark: date = date(2025, 12, 1)
) -> DataFrame:
    """Return the patients and encounters a refresh from the given high-water mark would process."""
    source = read_source(spark, source_dir)
    patients_df = change_log.changed_since(
        source["patients"], ["updated_date"], high_water_mark
    )
    encounters_df = fact_updates.filter_incremental_encounters(
        source["encounters"], high_water_mark
    )

    def select_change_columns(
        df: DataFrame, table: Table, *date_columns: str
    ) -> DataFrame:
        record_id = F.col(table.key).alias("record_id")
        return df.select(
            F.lit(table.name).alias("table_name"), record_id, *date_columns
        )

    return union_all(
        [
            select_change_columns(patients_df, PATIENTS, "updated_date"),
            select_change_columns(
                encounters_df, ENCOUNTERS, "updated_date", "encounter_date"
            ),
        ]
    )


def patient_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill and publish the full patient version history from the change log."""
    patients_df = read_source(spark, source_dir)["patients"]
    changes = read_changes(spark, source_dir)
    history_df = history.patient_history(patients_df, changes, LOAD_DATE)
    return publish_table(Store.temporary(spark), "patient_history", history_df)


def provider_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each encounter to the provider version valid as of the encounter's start."""
    source = read_source(spark, source_dir)
    changes = read_changes(spark, source_dir)
    history_df = history.provider_history(source["providers"], changes, LOAD_DATE)
    published_df = publish_table(Store.temporary(spark), "provider_history", history_df)
    return history.provider_as_of(
        change_log.apply_changes(source, changes)["encounters"], published_df
    )


def conform_and_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform an unbilled batch and a wider billed batch to one schema and append both.

    Returns the resulting encounter measures table.
    """
    columns = (
        "encounter_id",
        "encounter_date",
        "discharge_date",
        "diagnosis_count",
        "billing_count",
        "total_claim_amount",
        "total_allowed_amount",
        "is_readmission",
        "days_since_last_discharge",
    )
    fields_by_name = {field.name: field for field in _FACT.fields}
    table = replace(
        _FACT, name="encounter_measures", fields=tuple(map(fields_by_name.get, columns))
    )
    source = read_source(spark, source_dir)
    store = Store.temporary(spark)
    encounters_df = source["encounters"].select(
        "encounter_id", "encounter_date", "discharge_date"
    )
    billing_totals_df = facts.billing_totals(source["billing"])
    insert_select(
        encounters_df.join(billing_totals_df, "encounter_id", "left_anti"), table, store
    )
    return insert_select(
        encounters_df.join(billing_totals_df, "encounter_id"), table, store
    )


def _load_dimensions(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[Table],
    run_date: date = LOAD_DATE,
) -> Snapshot:
    draft = Store.temporary(spark).begin()
    full_load.load_dimensions(draft, read_source(spark, source_dir), run_date, tables)
    return draft.publish()


def _load_mart(
    spark: SparkSession,
    source_dir: str,
    measures: Sequence[facts.Measure],
    with_bridges: Sequence[bridges.Bridge] = (),
) -> Snapshot:
    source = read_source(spark, source_dir)
    return full_load.build_mart(
        source, Store.temporary(spark), LOAD_DATE, measures, with_bridges
    )


def _publish_merge(
    snapshot: Snapshot, table: Table, updates_df: DataFrame
) -> DataFrame:
    """Upsert and publish the updates, then return the table with each row's merge action."""
    draft = snapshot.store.begin()
    upserted_df = draft.upsert(table.name, updates_df, table.key)
    return with_merge_action(draft.publish()[table.name], upserted_df, table.key)


def _apply_scd2_changes(
    spark: SparkSession, source_dir: str, table: Table
) -> DataFrame:
    draft = _load_dimensions(spark, source_dir, [table]).edit()
    updated_source = read_updated_source(spark, source_dir)
    refresh.merge_dimensions(draft, updated_source, HIGH_WATER_MARK, REFRESH_DATE)
    return draft.publish()[table.name]


def _append_bridge_links(
    spark: SparkSession, source_dir: str, bridge: bridges.Bridge
) -> DataFrame:
    initial_snapshot = _load_mart(spark, source_dir, [], [bridge])
    draft = initial_snapshot.edit()
    updated_source = read_updated_source(spark, source_dir)
    refresh.merge_dimensions(draft, updated_source, HIGH_WATER_MARK, REFRESH_DATE)
    resolved_df = refresh.resolve_since(draft, updated_source, HIGH_WATER_MARK)
    refresh.upsert_fact(draft, updated_source, resolved_df, REFRESH_DATE)
    refresh.extend_bridges(draft, updated_source, HIGH_WATER_MARK)
    table_name = bridge.table.name
    key_column = bridge.table.key
    bridge_df = draft.publish()[table_name].drop("encounter_key", bridge.dimension.key)
    return bridge_df.withColumn(
        "is_new",
        F.col(key_column) > get_max_key(initial_snapshot[table_name], key_column),
    )


def _align_lookup_columns(
    df: DataFrame, table: Table, column_mapping: dict[str, str]
) -> DataFrame:
    """Rename a dimension's columns to common names and add its table name, ready for a union."""
    key_mapping = {table.key: "surrogate_key", table.natural_key: "natural_id"}
    return df.withColumnsRenamed(key_mapping | column_mapping).select(
        F.lit(table.name).alias("table_name"), "*"
    )
