"""Initial loads and incremental merges for the eight dimensions.

The ``dim_*`` functions return a full table. The merge functions return the rows to upsert.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import age_group, age_years, provider_full_name
from wardstar.functions.dates import date_key, date_names, date_parts, week_parts
from wardstar.operators.keys import assign_surrogate_keys
from wardstar.operators.merge import scd1_upsert, scd2_merge, scd2_replay
from wardstar.operators.versions import lookup_key, open_version
from wardstar.schemas.star import (
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_DIAGNOSIS,
    DIM_ENCOUNTER_TYPE,
    DIM_PATIENT,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    DIM_SPECIALTY,
)
from wardstar.schemas.table import Table, Tables, conform_schema
from wardstar.sources.change_log import changed_since

# Columns compared for change detection. Derived attributes, such as a patient's age or the name of
# a provider's specialty, are not tracked.
PATIENT_TRACKED_COLUMNS = ("first_name", "last_name", "gender", "date_of_birth", "mrn")
PROVIDER_TRACKED_COLUMNS = ("specialty_id", "department_id")

# The standard encounter types and their categories.
STANDARD_ENCOUNTER_TYPES = {
    "Outpatient": "Ambulatory",
    "Inpatient": "Acute",
    "ER": "Emergency",
    "Observation": "Acute",
    "Telemedicine": "Virtual",
}

# Maximum number of known types excluded by the scan filter. The merge excludes the rest.
_MAX_PREFILTER_TYPES = 100


def date_series(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return every ``calendar_date`` from ``start`` to ``end``, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date")
    )


def dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build the role-playing date dimension used for both admission and discharge dates."""
    day = F.col("calendar_date")
    attributes = (
        {"date_key": date_key(day)}
        | date_parts(day)
        | date_names(day)
        | week_parts(day)
    )
    return (
        date_series(spark, start, end).withColumns(attributes).select(*DIM_DATE.columns)
    )


def dim_specialty(specialties: DataFrame) -> DataFrame:
    """Assign a surrogate key to each specialty."""
    return _keyed(specialties, DIM_SPECIALTY)


def dim_department(departments: DataFrame) -> DataFrame:
    """Assign a surrogate key to each department."""
    return _keyed(departments, DIM_DEPARTMENT)


def dim_diagnosis(diagnosis_codes: DataFrame) -> DataFrame:
    """Assign a surrogate key to each diagnosis id, even if several ids share a code."""
    return _keyed(diagnosis_codes, DIM_DIAGNOSIS)


def dim_procedure(procedure_codes: DataFrame) -> DataFrame:
    """Assign a surrogate key to each procedure id, even if several ids share a code."""
    return _keyed(procedure_codes, DIM_PROCEDURE)


def dim_encounter_type(encounters: DataFrame) -> DataFrame:
    """Assign a surrogate key to each distinct encounter type spelling, in order of first use."""
    types = assign_surrogate_keys(
        _get_distinct_encounter_types(encounters), ["position"], DIM_ENCOUNTER_TYPE.key
    )
    return types.select(*DIM_ENCOUNTER_TYPE.columns)


def dim_patient(patients: DataFrame, as_of: date) -> DataFrame:
    """Return the initial version of each patient, with their age as of the load date."""
    keyed = assign_surrogate_keys(
        patients.drop("updated_date"), ["patient_id"], DIM_PATIENT.key
    )
    return conform_schema(open_version(with_age(keyed, as_of), as_of), DIM_PATIENT)


def dim_provider(source: Tables, as_of: date) -> DataFrame:
    """Return the initial version of each provider, with specialty and department denormalized."""
    keyed = assign_surrogate_keys(
        source["providers"], ["provider_id"], DIM_PROVIDER.key
    )
    return conform_schema(
        open_version(_enrich_providers(keyed, source), as_of), DIM_PROVIDER
    )


def scd1_specialty(stored: DataFrame, specialties: DataFrame) -> DataFrame:
    """Upsert specialties, overwriting their names and codes (SCD Type 1)."""
    return scd1_upsert(
        stored, specialties, DIM_SPECIALTY, ["specialty_name", "specialty_code"]
    )


def scd1_department(stored: DataFrame, departments: DataFrame) -> DataFrame:
    """Upsert departments, overwriting their names, floors and capacities (SCD Type 1)."""
    tracked_cols = ["department_name", "floor_no", "capacity"]
    return scd1_upsert(stored, departments, DIM_DEPARTMENT, tracked_cols)


def code_upsert(stored: DataFrame, source: Tables, table: Table) -> DataFrame:
    """Upsert diagnoses or procedures. Existing ids get the new description but keep their code."""
    source_table, description_col = {
        DIM_DIAGNOSIS: ("diagnosis_codes", "icd10_description"),
        DIM_PROCEDURE: ("procedure_codes", "cpt_description"),
    }[table]
    return scd1_upsert(stored, source[source_table], table, [description_col])


def add_encounter_types(stored: DataFrame, encounters: DataFrame) -> DataFrame:
    """Insert new encounter types, prefiltering known types during the scan."""
    known_types = stored.orderBy(DIM_ENCOUNTER_TYPE.key).take(_MAX_PREFILTER_TYPES)
    is_known = F.col("encounter_type").isin(
        [row.encounter_type_name for row in known_types]
    )
    types = _get_distinct_encounter_types(encounters.filter(~is_known))
    return scd1_upsert(stored, types, DIM_ENCOUNTER_TYPE, [], key_order="position")


def seed_encounter_types(stored: DataFrame) -> DataFrame:
    """Upsert the standard encounter types and their categories, including types not yet in use."""
    category_map = F.map_from_arrays(
        F.lit(list(STANDARD_ENCOUNTER_TYPES)),
        F.lit(list(STANDARD_ENCOUNTER_TYPES.values())),
    )
    seeds = stored.sparkSession.range(1).select(
        F.posexplode(category_map).alias(
            "position", "encounter_type_name", "encounter_type_category"
        )
    )
    tracked_cols = ["encounter_type_category"]
    return scd1_upsert(
        stored, seeds, DIM_ENCOUNTER_TYPE, tracked_cols, key_order="position"
    )


def scd1_patient(
    stored: DataFrame, patients: DataFrame, high_water_mark: date | None, as_of: date
) -> DataFrame:
    """Upsert patients updated since the high-water mark, keeping no history (SCD Type 1)."""
    updates = _get_updated_patients(patients, high_water_mark, as_of)
    return scd1_upsert(
        stored,
        open_version(updates, as_of),
        DIM_PATIENT,
        PATIENT_TRACKED_COLUMNS,
        derived=["age", "age_group"],
        members=updates,
    )


def scd2_patient(
    stored: DataFrame, patients: DataFrame, high_water_mark: date | None, as_of: date
) -> DataFrame:
    """Open an SCD Type 2 version for each new or changed patient since the high-water mark."""
    updates = _get_updated_patients(patients, high_water_mark, as_of)
    return scd2_merge(
        stored, updates, DIM_PATIENT, PATIENT_TRACKED_COLUMNS, as_of, members=updates
    )


def scd2_provider(stored: DataFrame, source: Tables, as_of: date) -> DataFrame:
    """Open an SCD Type 2 version for each provider who is new or changed specialty or department.

    Providers have no update date, so all of them are compared.
    """
    providers = _enrich_providers(source["providers"], source)
    return scd2_merge(stored, providers, DIM_PROVIDER, PROVIDER_TRACKED_COLUMNS, as_of)


def replay_provider_changes(
    stored: DataFrame, changes: DataFrame, source: Tables
) -> DataFrame:
    """Like ``scd2_provider``, but for provider changes that each have their own effective date."""
    enriched = _enrich_providers(changes, source)
    return scd2_replay(stored, enriched, DIM_PROVIDER, PROVIDER_TRACKED_COLUMNS)


def with_age(patients: DataFrame, as_of: date) -> DataFrame:
    """Add each patient's ``age`` and ``age_group`` as of the given date."""
    df = patients.withColumn("age", age_years("date_of_birth", as_of))
    return df.withColumn("age_group", age_group(F.col("age")))


def _keyed(df: DataFrame, table: Table) -> DataFrame:
    return conform_schema(
        assign_surrogate_keys(df, [table.natural_key], table.key), table
    )


def _get_updated_patients(
    patients: DataFrame, high_water_mark: date | None, as_of: date
) -> DataFrame:
    updates = changed_since(patients, ["updated_date"], high_water_mark)
    return with_age(updates.drop("updated_date"), as_of)


def _enrich_providers(providers: DataFrame, source: Tables) -> DataFrame:
    specialty_cols = ["specialty_name", "specialty_code"]
    providers = lookup_key(
        providers, source["specialties"], "specialty_id", specialty_cols
    )
    providers = lookup_key(
        providers, source["departments"], "department_id", ["department_name"]
    )
    return providers.withColumn(
        "full_name", provider_full_name("first_name", "last_name", "credential")
    )


def _get_distinct_encounter_types(encounters: DataFrame) -> DataFrame:
    return (
        encounters.filter(F.col("encounter_type").isNotNull())
        .groupBy(F.col("encounter_type").alias("encounter_type_name"))
        .agg(F.min("encounter_id").alias("position"))
        .withColumn("encounter_type_category", F.lit(None).cast("string"))
    )
