"""DuckDB reference queries for the data quality checks, used as expected results in tests."""

from wardstar.warehouse.sql import FACTS, WITH_REFRESHED, facts_of

_FOREIGN_KEYS = (
    ("providers", "specialty_id", "specialties"),
    ("providers", "department_id", "departments"),
    ("encounters", "patient_id", "patients"),
    ("encounters", "provider_id", "providers"),
    ("encounters", "department_id", "departments"),
    ("encounter_diagnoses", "encounter_id", "encounters"),
    ("encounter_diagnoses", "diagnosis_id", "diagnosis_codes"),
    ("encounter_procedures", "encounter_id", "encounters"),
    ("encounter_procedures", "procedure_id", "procedure_codes"),
    ("billing", "encounter_id", "encounters"),
)

_MAX_LENGTHS = {
    "specialties": {"specialty_name": 100, "specialty_code": 10},
    "departments": {"department_name": 100},
    "diagnosis_codes": {"icd10_code": 10, "icd10_description": 200},
    "procedure_codes": {"cpt_code": 10, "cpt_description": 200},
    "patients": {"first_name": 100, "last_name": 100, "gender": 1, "mrn": 20},
    "providers": {"first_name": 100, "last_name": 100, "credential": 20},
    "encounters": {"encounter_type": 50},
    "billing": {"claim_status": 50},
}

_REQUIRED_COLUMNS = {
    "diagnosis_codes": "icd10_code",
    "procedure_codes": "cpt_code",
    "providers": "specialty_id",
    "encounters": "patient_id provider_id department_id encounter_type encounter_date",
}

# In DuckDB, #1 refers to a table's first column, which here is the primary key.
CHECK_SOURCE_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
SELECT '{child}' AS table_name, #1 AS record_id, '{column}' AS column_name, {column} AS missing_id
FROM {child} WHERE {column} NOTNULL AND {column} NOT IN (SELECT {column} FROM {parent})"""
    for child, column, parent in _FOREIGN_KEYS
)

CHECK_UNIQUE = """
SELECT table_name, key_value, count() AS row_count, min(record_id) AS first_record_id
FROM (
    SELECT 'patients' AS table_name, mrn AS key_value, patient_id AS record_id FROM patients
    UNION ALL
    SELECT 'encounter_diagnoses', encounter_id || '|' || diagnosis_id || '|' || diagnosis_sequence,
           encounter_diagnosis_id
    FROM encounter_diagnoses
    UNION ALL
    SELECT 'encounter_procedures', encounter_id || '|' || procedure_id || '|' || procedure_date,
           encounter_procedure_id
    FROM encounter_procedures
)
WHERE key_value NOTNULL
GROUP BY ALL
HAVING row_count > 1
"""

CHECK_COLUMNS = " UNION ALL ".join(
    [
        f"""
SELECT '{table}' AS table_name, #1 AS record_id, '{column}' AS column_name,
       'too_long' AS rule_name, length({column})::INT AS actual_length
FROM {table} WHERE length({column}) > {max_length}"""
        for table, max_lengths in _MAX_LENGTHS.items()
        for column, max_length in max_lengths.items()
    ]
    + [
        f"SELECT '{table}', #1, '{column}', 'not_null', NULL FROM {table} WHERE {column} ISNULL"
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns.split()
    ]
)

CHECK_CHRONOLOGY = """
SELECT 'encounters' AS table_name, encounter_id AS record_id, 'before_birth' AS rule_name,
       (date_of_birth - encounter_date::DATE)::INT AS days_off
FROM encounters JOIN patients USING (patient_id) WHERE days_off > 0
UNION ALL
SELECT 'billing', billing_id, 'before_visit', (encounter_date::DATE - claim_date)::INT AS days_off
FROM billing JOIN encounters USING (encounter_id) WHERE days_off > 0
UNION ALL
SELECT 'encounter_procedures', encounter_procedure_id, 'outside_visit', greatest(
    encounter_date::DATE - procedure_date, procedure_date - discharge_date::DATE
)::INT AS days_off
FROM encounter_procedures JOIN encounters USING (encounter_id) WHERE days_off > 0
"""


def _column_diff_sql(*columns: str) -> str:
    diff_exprs = (
        f"if({c} IS DISTINCT FROM first({c}) OVER same, '{c}', NULL)" for c in columns
    )
    return f"concat_ws(', ', {', '.join(diff_exprs)}) AS differences"


DUPLICATE_ENCOUNTERS = f"""
SELECT encounter_id, min(encounter_id) OVER same AS original_id, patient_id, encounter_date,
       {_column_diff_sql("department_id", "discharge_date", "encounter_type")}
FROM encounters WHERE patient_id NOTNULL AND encounter_date NOTNULL
WINDOW same AS (PARTITION BY patient_id, provider_id, encounter_date ORDER BY encounter_id)
QUALIFY encounter_id > original_id
"""

DUPLICATE_CLAIMS = f"""
SELECT billing_id, min(billing_id) OVER same AS original_id, encounter_id, allowed_amount,
       {_column_diff_sql("claim_status")}
FROM billing
WINDOW same AS (
    PARTITION BY encounter_id, claim_amount, allowed_amount, claim_date ORDER BY billing_id
)
QUALIFY billing_id > original_id
"""

CHECK_WAREHOUSE_CONSTRAINTS = f"""
WITH {FACTS}
SELECT 'fact_encounters' AS table_name, encounter_id AS record_id, column_name,
       'foreign_key' AS rule_name
FROM facts UNPIVOT (date_key FOR column_name IN (encounter_date_key, discharge_date_key))
WHERE date_key NOT BETWEEN 20200101 AND 20261231
UNION ALL
SELECT 'dim_diagnosis', #1, 'icd10_code', 'not_null' FROM diagnosis_codes WHERE icd10_code ISNULL
UNION ALL
SELECT 'dim_procedure', #1, 'cpt_code', 'not_null' FROM procedure_codes WHERE cpt_code ISNULL
"""

_SKIP_REASONS = """
SELECT encounter_id,
       (patient_id IN (SELECT patient_id FROM patients)) IS NOT TRUE AS missing_patient,
       (provider_id IN (SELECT provider_id FROM providers)) IS NOT TRUE AS missing_provider,
       (provider_id IN (
           SELECT provider_id FROM providers ANTI JOIN specialties USING (specialty_id)
       )) IS TRUE AS missing_specialty,
       (department_id IN (SELECT department_id FROM departments)) IS NOT TRUE AS missing_department,
       encounter_type ISNULL AS missing_type, encounter_date ISNULL AS missing_date
FROM encounters
"""

REJECTED_ENCOUNTERS = f"""
FROM ({_SKIP_REASONS})
WHERE missing_patient OR missing_provider OR missing_specialty OR missing_department
   OR missing_type OR missing_date
"""

FACT_REVIEW_QUEUE = f"""
WITH {FACTS}
SELECT encounter_id, encounter_date, discharge_date, total_allowed_amount, billing_count,
       total_allowed_amount < 0 AS negative_amount,
       (encounter_date > discharge_date) IS TRUE AS discharge_before_admission,
       billing_count = 0 AS missing_billing
FROM facts
WHERE negative_amount OR discharge_before_admission OR missing_billing
"""

ETL_ERROR_LOG = f"""
WITH reasons AS (
    FROM ({REJECTED_ENCOUNTERS}) UNPIVOT (applies FOR reason IN (COLUMNS('missing_.*')))
),
warnings AS (
    FROM ({FACT_REVIEW_QUEUE}) UNPIVOT (
        applies FOR rule_name IN (negative_amount, discharge_before_admission, missing_billing)
    )
),
findings AS (
    SELECT 'encounters' AS source_table, encounter_id AS source_record_id, 'skipped' AS rule_name,
           'Not loaded: ' || string_agg(reason, ', ' ORDER BY reason) AS error_message,
           'ERROR' AS error_severity
    FROM reasons WHERE applies GROUP BY encounter_id
    UNION ALL
    SELECT 'fact_encounters', encounter_id, rule_name,
           CASE rule_name
               WHEN 'negative_amount' THEN 'Allowed amounts sum to ' || total_allowed_amount
               WHEN 'missing_billing' THEN 'No claim was found'
               ELSE 'Admitted ' || encounter_date || ', left ' || discharge_date
           END,
           'WARNING'
    FROM warnings WHERE applies
)
SELECT row_number() OVER (ORDER BY source_record_id, rule_name) AS error_id,
       'load_fact_encounters' AS etl_job_name, TIMESTAMP '2025-12-31' AS error_timestamp, *
FROM findings
"""

VALIDATE_AND_PUBLISH = f"""
WITH {FACTS},
candidates AS (
    SELECT 'screened' AS candidate, * FROM encounters SEMI JOIN facts USING (encounter_id)
    UNION ALL SELECT 'unscreened', * FROM encounters
),
in_debt AS (SELECT encounter_id FROM billing GROUP BY 1 HAVING sum(allowed_amount) < 0),
counts AS (
    SELECT candidate,
           count() FILTER ((patient_id IN (SELECT patient_id FROM patients)) IS NOT TRUE)
               AS missing_patient,
           count() FILTER (encounter_id IN (FROM in_debt)) AS negative_amount,
           count() FILTER (encounter_date > discharge_date) AS discharge_before_admission,
           count() AS size
    FROM candidates GROUP BY 1
)
SELECT candidate, rule_name, if(rule_name = 'missing_patient', 'CRITICAL', 'WARNING') AS severity,
       violations, published, if(published, size, (SELECT count() FROM facts)) AS live_rows
FROM (SELECT *, missing_patient = 0 AS published FROM counts)
UNPIVOT (violations FOR rule_name IN (missing_patient, negative_amount, discharge_before_admission))
"""

ENCOUNTER_RECONCILIATION = f"""
WITH {FACTS}
SELECT strftime(encounter_date, '%Y-%m') AS encounter_month, count() AS source_encounters,
       count() FILTER (
           provider_id IN (SELECT provider_id FROM providers JOIN specialties USING (specialty_id))
       ) AS in_source_report,
       count() FILTER (encounter_id IN (SELECT encounter_id FROM facts)) AS in_star_report
FROM encounters
GROUP BY 1
"""

REVENUE_RECONCILIATION = f"""
WITH {FACTS}
SELECT strftime(claim_date, '%Y-%m') AS claim_month,
       CASE WHEN encounter_id IN (SELECT encounter_id FROM facts) THEN 'loaded'
            WHEN encounter_id IN (SELECT encounter_id FROM encounters) THEN 'skipped_encounter'
            ELSE 'no_encounter' END AS outcome,
       count() AS claim_count, coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS total_claim_amount,
       coalesce(sum(allowed_amount), 0)::DECIMAL(22, 2) AS total_allowed_amount
FROM billing
GROUP BY 1, 2
"""

_COMPARED_COLUMNS = (
    "length_of_stay_days diagnosis_count procedure_count billing_count total_claim_amount"
    " total_allowed_amount is_readmission"
)

REFRESH_DRIFT = f"""{WITH_REFRESHED},
rebuilt AS ({facts_of("updated_")})
SELECT encounter_id, 'present' AS column_name,
       (refreshed.is_inpatient NOTNULL)::DECIMAL(12, 2) AS refreshed_value,
       (rebuilt.is_inpatient NOTNULL)::DECIMAL(12, 2) AS rebuilt_value
FROM updated_fact refreshed FULL JOIN rebuilt USING (encounter_id)
WHERE refreshed_value <> rebuilt_value
""" + "".join(
    f"""
UNION ALL
SELECT encounter_id, '{name}', refreshed.{name}::DECIMAL(12, 2), rebuilt.{name}::DECIMAL(12, 2)
FROM updated_fact refreshed JOIN rebuilt USING (encounter_id)
WHERE refreshed.{name} IS DISTINCT FROM rebuilt.{name}"""
    for name in _COMPARED_COLUMNS.split()
)
