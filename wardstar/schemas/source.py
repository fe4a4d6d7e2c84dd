"""Schemas for the hospital's ten normalized tables, their change log and raw CSV delivery lines."""

from wardstar.functions.numbers import AMOUNT_TYPE
from wardstar.schemas.table import Field, Table

SPECIALTIES = Table(
    "specialties",
    (
        Field("specialty_id", "bigint"),
        Field("specialty_name", "string", 100),
        Field("specialty_code", "string", 10),
    ),
)

DEPARTMENTS = Table(
    "departments",
    (
        Field("department_id", "bigint"),
        Field("department_name", "string", 100),
        Field("floor_no", "int"),
        Field("capacity", "int"),
    ),
)

# In source schemas, "required" marks columns the warehouse needs. The source itself allows nulls.
DIAGNOSIS_CODES = Table(
    "diagnosis_codes",
    (
        Field("diagnosis_id", "bigint"),
        Field("icd10_code", "string", 10, required=True),
        Field("icd10_description", "string", 200),
    ),
)

PROCEDURE_CODES = Table(
    "procedure_codes",
    (
        Field("procedure_id", "bigint"),
        Field("cpt_code", "string", 10, required=True),
        Field("cpt_description", "string", 200),
    ),
)

PATIENTS = Table(
    "patients",
    (
        Field("patient_id", "bigint"),
        Field("first_name", "string", 100),
        Field("last_name", "string", 100),
        Field("date_of_birth", "date"),
        Field("gender", "string", 1),
        Field("mrn", "string", 20),
        Field("updated_date", "date"),
    ),
    unique=(("mrn",),),
)

PROVIDERS = Table(
    "providers",
    (
        Field("provider_id", "bigint"),
        Field("first_name", "string", 100),
        Field("last_name", "string", 100),
        Field("credential", "string", 20),
        Field("specialty_id", "bigint", required=True, references=SPECIALTIES),
        Field("department_id", "bigint", references=DEPARTMENTS),
    ),
)

ENCOUNTERS = Table(
    "encounters",
    (
        Field("encounter_id", "bigint"),
        Field("patient_id", "bigint", required=True, references=PATIENTS),
        Field("provider_id", "bigint", required=True, references=PROVIDERS),
        Field("encounter_type", "string", 50, required=True),
        Field("encounter_date", "timestamp_ntz", required=True),
        Field("discharge_date", "timestamp_ntz"),
        Field("department_id", "bigint", required=True, references=DEPARTMENTS),
        Field("updated_date", "date"),
    ),
)

ENCOUNTER_DIAGNOSES = Table(
    "encounter_diagnoses",
    (
        Field("encounter_diagnosis_id", "bigint"),
        Field("encounter_id", "bigint", references=ENCOUNTERS),
        Field("diagnosis_id", "bigint", references=DIAGNOSIS_CODES),
        Field("diagnosis_sequence", "int"),
    ),
)

ENCOUNTER_PROCEDURES = Table(
    "encounter_procedures",
    (
        Field("encounter_procedure_id", "bigint"),
        Field("encounter_id", "bigint", references=ENCOUNTERS),
        Field("procedure_id", "bigint", references=PROCEDURE_CODES),
        Field("procedure_date", "date"),
    ),
)

BILLING = Table(
    "billing",
    (
        Field("billing_id", "bigint"),
        Field("encounter_id", "bigint", references=ENCOUNTERS),
        Field("claim_amount", AMOUNT_TYPE),
        Field("allowed_amount", AMOUNT_TYPE),
        Field("claim_date", "date"),
        Field("claim_status", "string", 50),
    ),
)

# Listed in dependency order: parent tables before their children.
SOURCE_TABLES = {
    table.name: table
    for table in (
        SPECIALTIES,
        DEPARTMENTS,
        DIAGNOSIS_CODES,
        PROCEDURE_CODES,
        PATIENTS,
        PROVIDERS,
        ENCOUNTERS,
        ENCOUNTER_DIAGNOSES,
        ENCOUNTER_PROCEDURES,
        BILLING,
    )
}

_RECORD_FIELD_TYPES = {
    field.name: field.type
    for table in SOURCE_TABLES.values()
    for field in table.fields
    if field.name != "updated_date"
}

# Each change holds the full after-image of an insert or update, in its source table's columns.
SOURCE_CHANGES = Table(
    "source_changes",
    (
        Field("change_id", "bigint"),
        Field("source_table", "string"),
        Field("updated_date", "date"),
        *(Field(name, sql_type) for name, sql_type in _RECORD_FIELD_TYPES.items()),
    ),
)

# An archived CSV delivery, with one row per line. Line 1 of each file is the header.
CSV_LINES = Table(
    "csv_lines",
    (
        Field("line_id", "bigint"),
        Field("source_table", "string"),
        Field("file_name", "string"),
        Field("line_no", "int"),
        Field("raw_line", "string"),
    ),
)
