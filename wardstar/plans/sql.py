"""DuckDB reference queries for the end-to-end jobs, used as expected results in tests."""

from collections.abc import Sequence
from itertools import pairwise

from wardstar.quality import sql as quality
from wardstar.reports import sql as reports
from wardstar.schemas.source import SOURCE_TABLES
from wardstar.schemas.table import Field, Table
from wardstar.sources.csv_format import get_delivery_schema
from wardstar.warehouse.sql import (
    FACTS,
    LOADED,
    OVERWRITTEN,
    OVERWRITTEN_PATIENTS,
    UPDATED_MEASURES,
    WITH_REFRESHED,
    refresh,
)

_REVENUE = "coalesce(sum(total_allowed_amount), 0)::DECIMAL(22, 2)"

# (warehouse table, source table, CTE name suffix)
_DIMENSION_SOURCES = (
    ("dim_specialty", "specialties", "specialty"),
    ("dim_department", "departments", "department"),
    ("dim_diagnosis", "diagnosis_codes", "diagnosis"),
    ("dim_procedure", "procedure_codes", "procedure"),
    ("dim_patient", "patients", "patient"),
    ("dim_provider", "providers", "provider"),
    ("fact_encounters", "encounters", "fact"),
    ("bridge_encounter_diagnoses", "encounter_diagnoses", "diagnosis_links"),
    ("bridge_encounter_procedures", "encounter_procedures", "procedure_links"),
)

_DIMENSION_COUNTS = "".join(
    f"""
    UNION ALL SELECT '{name}', (SELECT count() FROM {source}), count() FROM loaded_{suffix}"""
    for name, source, suffix in _DIMENSION_SOURCES
)

WAREHOUSE_FULL_LOAD = f"""
WITH {LOADED},
sizes(table_name, source_rows, row_count) AS (
    SELECT 'dim_date', NULL, 2557
    UNION ALL SELECT 'dim_encounter_type', NULL, count() FROM loaded_type{_DIMENSION_COUNTS}
)
SELECT *, row_count AS distinct_keys,
       if(table_name = 'fact_encounters', (SELECT {_REVENUE} FROM facts), NULL)
           AS total_allowed_amount
FROM sizes
"""

_ALL_ENCOUNTER_TYPES = """(
        SELECT DISTINCT encounter_type AS name
        FROM (FROM encounters UNION ALL FROM updated_encounters) WHERE name NOTNULL
    )"""

# The refresh's merge action for each row of the dimensions without history (SCD Type 1).
_OVERWRITTEN_ROWS = f"""
    SELECT 'dim_encounter_type' AS table_name,
           if(name IN (SELECT encounter_type_name FROM loaded_type), 'unchanged', 'inserted')
    FROM {_ALL_ENCOUNTER_TYPES}
    UNION ALL SELECT 'dim_date', 'unchanged' FROM range(2557)""" + "".join(
    f" UNION ALL SELECT '{name}', merge_action FROM ({sql})"
    for name, sql in OVERWRITTEN.items()
)


def _change_counts_sql(
    old_prefix: str, new_prefix: str, scd1_sql: str, more: str = ""
) -> str:
    upsert_sql = "".join(
        f"""
    UNION ALL
    SELECT '{name}', CASE WHEN was.{key} ISNULL THEN 'inserted'
                          WHEN was IS DISTINCT FROM fresh THEN 'updated' ELSE 'unchanged' END
    FROM {new_prefix}{suffix} fresh LEFT JOIN {old_prefix}{suffix} was ON was.{key} = fresh.{key}"""
        for name, suffix, key in (
            ("dim_patient", "patient", "patient_key"),
            ("dim_provider", "provider", "provider_key"),
            ("fact_encounters", "fact", "encounter_key"),
        )
    )
    bridge_sql = "".join(
        f"""
    UNION ALL
    SELECT 'bridge_encounter_{name}',
           CASE fresh.is_new WHEN true THEN 'inserted' WHEN false THEN 'kept' ELSE 'removed' END
    FROM {new_prefix}{kind}_links fresh FULL JOIN {old_prefix}{kind}_links USING (bridge_{kind}_key)"""
        for name, kind in (("diagnoses", "diagnosis"), ("procedures", "procedure"))
    )
    return f"""
SELECT table_name, count() FILTER (outcome <> 'inserted') AS rows_before,
       count() FILTER (outcome = 'inserted') AS rows_inserted,
       count() FILTER (outcome = 'updated') AS rows_updated, {more}
       count() FILTER (outcome <> 'removed') AS rows_after,
       if(table_name = 'fact_encounters', (SELECT {_REVENUE} FROM {new_prefix}fact), NULL)
           AS total_allowed_amount
FROM (
    {scd1_sql}{upsert_sql}{bridge_sql}
) outcomes(table_name, outcome)
GROUP BY 1
"""


WAREHOUSE_DAILY_REFRESH = WITH_REFRESHED + _change_counts_sql(
    "loaded_", "updated_", _OVERWRITTEN_ROWS
)

_REPAIRED = refresh(
    "updated_",
    "mended_",
    mark="-infinity",
    late_claims=False,
    measures=f"{UPDATED_MEASURES}, previous_discharge_date, days_since_last_discharge",
)

WAREHOUSE_DRIFT_REPAIR = f"{WITH_REFRESHED}, {_REPAIRED}" + _change_counts_sql(
    "updated_",
    "mended_",
    f"SELECT table_name, 'unchanged' FROM ({_OVERWRITTEN_ROWS})",
    more="count() FILTER (outcome = 'removed') AS rows_removed,",
)

_PERIODS = "unnest([strftime(encounter_date, '%Y-%m'), encounter_year::VARCHAR, 'all'])"

# Report name -> (query, column to sum). Approximate reports still have exact groups.
_WAREHOUSE_REPORTS = {
    "star_monthly_encounters": (reports.STAR_MONTHLY_ENCOUNTERS, "unique_patients"),
    "star_top_pairs": (reports.STAR_TOP_PAIRS, "encounter_count"),
    "star_readmission_rate": (reports.STAR_READMISSION_RATE, "readmission_count"),
    "star_revenue": (reports.STAR_REVENUE, "total_revenue"),
    "dim_date_activity": (reports.DIM_DATE_ACTIVITY, "discharges"),
    "encounters_by_age_group": (
        reports.ENCOUNTERS_BY_AGE_GROUP.replace(
            reports.AGED_PATIENTS, OVERWRITTEN_PATIENTS
        ),
        "unique_patients",
    ),
    "department_daily_census": (
        reports.DEPARTMENT_DAILY_CENSUS.replace("2025-12-31", "2026-04-01"),
        "occupied_beds",
    ),
    "length_of_stay_profile": (reports.LENGTH_OF_STAY_PROFILE, "p90_days"),
    "readmissions_by_diagnosis": (
        reports.READMISSIONS_BY_DIAGNOSIS,
        "readmission_count",
    ),
    "revenue_subtotals": (reports.REVENUE_SUBTOTALS, "unique_patients"),
    "revenue_trend": (reports.REVENUE_TREND, "year_to_date_revenue"),
    "provider_scorecard": (reports.PROVIDER_SCORECARD, "revenue_rank"),
    "approx_unique_patients": (
        f"SELECT count() AS n FROM (SELECT specialty_name, {_PERIODS} AS period FROM facts)"
        " GROUP BY specialty_name, period",
        "n",
    ),
    "approx_revenue_quantiles": (
        "SELECT count() AS n FROM facts GROUP BY specialty_name, encounter_type_name",
        "n",
    ),
}

_REPORT_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, count() AS row_count,
           coalesce(sum({column}), 0)::DECIMAL(22, 2) AS measure_total
    FROM ({sql.replace(FACTS, "facts AS (FROM stored_facts)")})"""
    for name, (sql, column) in _WAREHOUSE_REPORTS.items()
)

# Reuse the report queries, with CTEs that replace the source tables with the refreshed ones.
REFRESH_TO_REPORTS = f"""{WITH_REFRESHED},
stored_facts AS (
    SELECT fact.* REPLACE (provider.specialty_id AS specialty_id)
    FROM updated_fact fact JOIN updated_provider provider USING (provider_id) WHERE is_current
)
FROM (
    WITH facts AS (FROM stored_facts),
    departments AS ({OVERWRITTEN["dim_department"]}),
    diagnosis_codes AS ({OVERWRITTEN["dim_diagnosis"]}),
    procedure_codes AS ({OVERWRITTEN["dim_procedure"]}),
    encounter_diagnoses AS (FROM updated_diagnosis_links),
    encounter_procedures AS (FROM updated_procedure_links)
    {_REPORT_TOTALS}
)
"""


def successive_refreshes_sql(runs: Sequence[tuple[str, str]]) -> str:
    """Build SQL that summarizes the warehouse after each (high-water mark, run date) refresh."""
    prefixes = ["loaded_", *(f"run{index}_" for index in range(len(runs)))]
    ctes, summary_queries = [LOADED], []
    for (old_prefix, new_prefix), (watermark, run_date) in zip(
        pairwise(prefixes), runs, strict=True
    ):
        changes_sql = f"(FROM source_changes WHERE updated_date < '{run_date}')"
        ctes.append(refresh(old_prefix, new_prefix, watermark, run_date, changes_sql))
        summary_queries.append(f"""
SELECT DATE '{run_date}' AS run_date, DATE '{watermark}' AS high_water_mark,
       (SELECT count() FROM {new_prefix}patient) AS patient_versions,
       (SELECT count() FROM {new_prefix}provider) AS provider_versions, count() AS facts,
       (SELECT count() FROM {new_prefix}diagnosis_links) AS diagnosis_links,
       (SELECT count() FROM {new_prefix}procedure_links) AS procedure_links,
       {_REVENUE} AS total_allowed_amount
FROM {new_prefix}fact""")
    return f"WITH {','.join(ctes)} {' UNION ALL '.join(summary_queries)}"


WAREHOUSE_REFRESH_RESTART = successive_refreshes_sql(
    list(pairwise(["2026-01-01", "2026-02-01", "2026-03-01", "2026-04-01"]))
)

WAREHOUSE_CSV_EXPORT = f"""
WITH {LOADED},
exported(table_name, encounter_id) AS (
    SELECT 'fact_encounters', encounter_id FROM facts
    UNION ALL SELECT 'bridge_encounter_diagnoses', encounter_id FROM loaded_diagnosis_links
    UNION ALL SELECT 'bridge_encounter_procedures', encounter_id FROM loaded_procedure_links
)
SELECT table_name, encounter_year, count() AS row_count,
       if(table_name = 'fact_encounters', {_REVENUE}, NULL) AS total_allowed_amount,
       0::BIGINT AS changed_rows
FROM exported JOIN facts USING (encounter_id)
GROUP BY 1, 2
"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*),'


def _cast_field_sql(field: Field) -> str:
    return f"try_cast({field.name} AS {field.type.removesuffix('_ntz')})"


def _field_is_valid_sql(field: Field) -> str:
    column = field.name
    if field.length:
        predicate = f"length({column}) <= {field.length}"
    elif field.type in ("int", "bigint"):
        predicate = (
            f"{column} SIMILAR TO '-?[0-9]+' AND {_cast_field_sql(field)} NOTNULL"
        )
    elif field.type.startswith("decimal"):
        predicate = f"{column} SIMILAR TO '-?[0-9]{{1,10}}([.][0-9][0-9]?)?'"
    else:
        width = 10 if field.type == "date" else 19
        predicate = f"length({column}) = {width} AND {_cast_field_sql(field)}::VARCHAR = {column}"
    return f"({column} ISNULL OR ({predicate}) IS TRUE)"


def _validate_lines_sql(table: Table) -> str:
    fields = get_delivery_schema(table).fields
    raw_columns = ", ".join(
        f"texts[{n}] AS {field.name}" for n, field in enumerate(fields, 1)
    )
    typed_columns = ", ".join(
        f"{_cast_field_sql(field)} AS {field.name}" for field in fields
    )
    unique_key = "mrn" if table.name == "patients" else table.key
    orphan_predicate = " OR ".join(
        f"{key.name} NOTNULL AND {key.name} NOT IN (SELECT #1 FROM imported_{key.references.name})"
        for key in table.foreign_keys
    )
    return f"""
parsed_{table.name} AS (
    SELECT source_table, file_name, line_no, raw_line,
           quoted_well AND len(texts) = {len(fields)} AND {table.key} NOTNULL
               AND {" AND ".join(map(_field_is_valid_sql, fields))} AS well_formed,
           {typed_columns}
    FROM (SELECT *, {raw_columns} FROM split_lines WHERE source_table = '{table.name}')
),
screened_{table.name} AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN repeated OR {unique_key} NOTNULL AND row_number() OVER (
            PARTITION BY well_formed, repeated, {unique_key} ORDER BY file_name, line_no
        ) > 1 THEN 'duplicate_key'
        WHEN {orphan_predicate or "false"} THEN 'missing_parent'
        ELSE 'loaded'
    END AS verdict
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY well_formed, {table.key} ORDER BY file_name, line_no
        ) > 1 AS repeated
        FROM parsed_{table.name}
    )
),
imported_{table.name} AS (
    SELECT {", ".join(field.name for field in fields)}
    FROM screened_{table.name} WHERE verdict = 'loaded'
)"""


_ALL_LINE_STATUSES = " UNION ALL ".join(
    f"SELECT source_table, file_name, line_no, verdict, raw_line FROM screened_{name}"
    for name in SOURCE_TABLES
)

# CTEs for each line's validation status (``verdicts``) and the loaded rows (``imported_<table>``).
IMPORTED = f"""
split_lines AS (
    SELECT *, regexp_full_match(raw_line || ',', '(?:{_CSV_FIELD})*') AS quoted_well, [
        nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD}', 1)
    ] AS texts
    FROM csv_lines WHERE line_no <> 1
),
{",".join(map(_validate_lines_sql, SOURCE_TABLES.values()))},
verdicts AS ({_ALL_LINE_STATUSES})"""

CSV_QUARANTINE = f"WITH {IMPORTED} FROM verdicts WHERE verdict <> 'loaded'"

ETL_INCIDENT_LOG = f"""
WITH {FACTS},
visits AS (
    SELECT *, encounter_id NOT IN (SELECT encounter_id FROM facts) AS unscreened
    FROM encounters LEFT JOIN (
        SELECT encounter_id, sum(allowed_amount) AS revenue FROM billing GROUP BY 1
    ) USING (encounter_id)
),
violations AS (
    SELECT unscreened, encounter_id, 'missing_patient' AS rule_name,
           'The patient is unknown' AS message, 'CRITICAL' AS severity
    FROM visits ANTI JOIN patients USING (patient_id)
    UNION ALL
    SELECT unscreened, encounter_id, 'negative_amount', 'Allowed amounts sum to ' || revenue,
           'WARNING'
    FROM visits WHERE revenue < 0
    UNION ALL
    SELECT unscreened, encounter_id, 'discharge_before_admission',
           'Admitted ' || encounter_date || ', left ' || discharge_date, 'WARNING'
    FROM visits WHERE discharge_date < encounter_date
),
broken(step, job, table_name, record_id, column_name, rule_name) AS (
    SELECT 2, 'check_columns', * EXCLUDE (actual_length) FROM ({quality.CHECK_COLUMNS})
    UNION ALL
    SELECT 3, 'check_source_foreign_keys', * EXCLUDE (missing_id), 'foreign_key'
    FROM ({quality.CHECK_SOURCE_FOREIGN_KEYS})
    UNION ALL
    SELECT 4, 'check_unique', table_name, first_record_id, NULL, 'unique'
    FROM ({quality.CHECK_UNIQUE})
    UNION ALL
    SELECT 5, 'check_warehouse_constraints', * FROM ({quality.CHECK_WAREHOUSE_CONSTRAINTS})
),
findings AS (
    SELECT unscreened::INT AS step, 'validate_and_publish' AS etl_job_name,
           'fact_encounters' AS source_table, encounter_id AS source_record_id,
           NULL::VARCHAR AS location, rule_name, message AS error_message,
           severity AS error_severity
    FROM violations
    UNION ALL
    SELECT *, 'Constraint broken: ' || rule_name, 'ERROR' FROM broken
    UNION ALL
    SELECT 6, 'source_csv_import', source_table, line_no, file_name, verdict,
           'Line rejected: ' || verdict, 'ERROR'
    FROM ({CSV_QUARANTINE})
)
SELECT row_number() OVER (
           ORDER BY step, source_record_id, source_table, rule_name, location NULLS FIRST
       ) AS error_id,
       etl_job_name, TIMESTAMP '2025-12-31' AS error_timestamp, * EXCLUDE (step, etl_job_name)
FROM findings
"""
