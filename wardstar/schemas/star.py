"""The star schema: eight dimensions, the encounter fact, two bridge tables and the error log."""

from wardstar.functions.numbers import AMOUNT_TYPE
from wardstar.schemas.table import Field, Table

# Each SCD Type 2 version is valid over [start, end), with both bounds at midnight.
_SCD2_FIELDS = (
    Field("effective_start_date", "date", required=True),
    Field("effective_end_date", "date"),
    Field("is_current", "boolean", default=True),
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("calendar_date", "date", required=True),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        Field("month_name", "string", 20),
        Field("day", "int"),
        Field("day_of_week", "string", 10),
        Field("day_of_week_number", "int"),
        Field("week_of_year", "int"),
        Field("is_weekend", "boolean"),
    ),
)

DIM_SPECIALTY = Table(
    "dim_specialty",
    (
        Field("specialty_key", "bigint"),
        Field("specialty_id", "bigint", required=True),
        Field("specialty_name", "string", 100),
        Field("specialty_code", "string", 10),
    ),
    unique=(("specialty_id",),),
    natural_key="specialty_id",
)

DIM_DEPARTMENT = Table(
    "dim_department",
    (
        Field("department_key", "bigint"),
        Field("department_id", "bigint", required=True),
        Field("department_name", "string", 100),
        Field("floor_no", "int"),
        Field("capacity", "int"),
    ),
    unique=(("department_id",),),
    natural_key="department_id",
)

DIM_ENCOUNTER_TYPE = Table(
    "dim_encounter_type",
    (
        Field("encounter_type_key", "bigint"),
        Field("encounter_type_name", "string", 50, required=True),
        Field("encounter_type_category", "string"),
    ),
    unique=(("encounter_type_name",),),
    natural_key="encounter_type_name",
)

DIM_DIAGNOSIS = Table(
    "dim_diagnosis",
    (
        Field("diagnosis_key", "bigint"),
        Field("diagnosis_id", "bigint", required=True),
        Field("icd10_code", "string", 10, required=True),
        Field("icd10_description", "string", 200),
    ),
    unique=(("diagnosis_id",),),
    natural_key="diagnosis_id",
)

DIM_PROCEDURE = Table(
    "dim_procedure",
    (
        Field("procedure_key", "bigint"),
        Field("procedure_id", "bigint", required=True),
        Field("cpt_code", "string", 10, required=True),
        Field("cpt_description", "string", 200),
    ),
    unique=(("procedure_id",),),
    natural_key="procedure_id",
)

DIM_PATIENT = Table(
    "dim_patient",
    (
        Field("patient_key", "bigint"),
        Field("patient_id", "bigint", required=True),
        Field("first_name", "string", 100),
        Field("last_name", "string", 100),
        Field("gender", "string", 1),
        Field("date_of_birth", "date"),
        Field("age", "int"),
        Field("age_group", "string", 20),
        Field("mrn", "string", 20),
        *_SCD2_FIELDS,
    ),
    natural_key="patient_id",
)

DIM_PROVIDER = Table(
    "dim_provider",
    (
        Field("provider_key", "bigint"),
        Field("provider_id", "bigint", required=True),
        Field("first_name", "string", 100),
        Field("last_name", "string", 100),
        Field("full_name", "string"),
        Field("credential", "string", 20),
        Field("specialty_id", "bigint"),
        Field("specialty_name", "string"),
        Field("specialty_code", "string"),
        Field("department_id", "bigint"),
        Field("department_name", "string"),
        *_SCD2_FIELDS,
    ),
    natural_key="provider_id",
)

FACT_ENCOUNTERS = Table(
    "fact_encounters",
    (
        Field("encounter_key", "bigint"),
        Field("encounter_id", "bigint", required=True),
        Field("encounter_date_key", "int", required=True, references=DIM_DATE),
        Field("discharge_date_key", "int", references=DIM_DATE),
        Field("patient_key", "bigint", required=True, references=DIM_PATIENT),
        Field("provider_key", "bigint", required=True, references=DIM_PROVIDER),
        Field("specialty_key", "bigint", required=True, references=DIM_SPECIALTY),
        Field("department_key", "bigint", required=True, references=DIM_DEPARTMENT),
        Field(
            "encounter_type_key", "bigint", required=True, references=DIM_ENCOUNTER_TYPE
        ),
        Field("patient_id", "bigint"),
        Field("provider_id", "bigint"),
        Field("specialty_id", "bigint"),
        Field("department_id", "bigint"),
        Field("encounter_date", "timestamp_ntz", required=True),
        Field("discharge_date", "timestamp_ntz"),
        Field("length_of_stay_days", "int"),
        Field("specialty_name", "string", 100),
        Field("encounter_type_name", "string", 50),
        Field("encounter_year", "int"),
        Field("encounter_month", "int"),
        Field("encounter_month_name", "string", 20),
        Field("diagnosis_count", "int", default=0),
        Field("procedure_count", "int", default=0),
        Field("total_claim_amount", AMOUNT_TYPE, default=0),
        Field("total_allowed_amount", AMOUNT_TYPE, default=0),
        Field("billing_count", "int", default=0),
        Field("is_inpatient", "boolean"),
        Field("previous_discharge_date", "timestamp_ntz"),
        Field("is_readmission", "boolean", default=False),
        Field("days_since_last_discharge", "int"),
        Field("load_date", "date"),
        Field("last_updated", "timestamp_ntz"),
    ),
    unique=(("encounter_id",),),
    natural_key="encounter_id",
)

BRIDGE_DIAGNOSES = Table(
    "bridge_encounter_diagnoses",
    (
        Field("bridge_diagnosis_key", "bigint"),
        Field("encounter_key", "bigint", required=True, references=FACT_ENCOUNTERS),
        Field("diagnosis_key", "bigint", required=True, references=DIM_DIAGNOSIS),
        Field("encounter_id", "bigint"),
        Field("diagnosis_id", "bigint"),
        Field("diagnosis_sequence", "int"),
    ),
    unique=(("encounter_key", "diagnosis_key", "diagnosis_sequence"),),
    natural_key="encounter_id",
)

BRIDGE_PROCEDURES = Table(
    "bridge_encounter_procedures",
    (
        Field("bridge_procedure_key", "bigint"),
        Field("encounter_key", "bigint", required=True, references=FACT_ENCOUNTERS),
        Field("procedure_key", "bigint", required=True, references=DIM_PROCEDURE),
        Field("encounter_id", "bigint"),
        Field("procedure_id", "bigint"),
        Field("procedure_date", "date"),
    ),
    unique=(("encounter_key", "procedure_key", "procedure_date"),),
    natural_key="encounter_id",
)

DIMENSIONS = (
    DIM_DATE,
    DIM_SPECIALTY,
    DIM_DEPARTMENT,
    DIM_ENCOUNTER_TYPE,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    DIM_PATIENT,
    DIM_PROVIDER,
)

# Dimensions used for the fact table's surrogate key lookups. Date keys are computed instead.
FACT_DIMENSIONS = (
    DIM_SPECIALTY,
    DIM_DEPARTMENT,
    DIM_ENCOUNTER_TYPE,
    DIM_PATIENT,
    DIM_PROVIDER,
)

STAR_TABLES = (*DIMENSIONS, FACT_ENCOUNTERS, BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES)

ERROR_LOG = Table(
    "etl_error_log",
    (
        Field("error_id", "bigint"),
        Field("etl_job_name", "string", 100),
        Field("error_timestamp", "timestamp_ntz"),
        Field("source_table", "string", 100),
        Field("source_record_id", "bigint"),
        Field("location", "string"),
        Field("rule_name", "string"),
        Field("error_message", "string"),
        Field("error_severity", "string", 20),
    ),
)
