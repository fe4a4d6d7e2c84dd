"""Check queries against hand-computed results on the small hospital dataset plus extra rows."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.small_hospital import small_hospital_with
from tests.support import ALL_TABLES, make_arrow_table, collect_sorted_rows
from wardstar.cli import QUERIES


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that upserts records into the dataset and runs a query by name.

    Each entry in `changes` is a (table, updated_date, record) tuple for the change log.
    """

    def run_query(name, changes=(), **edits):
        change_log = [
            dict(zip(ALL_TABLES[table].columns, record, strict=False))
            | {
                "change_id": change_id,
                "source_table": table,
                "updated_date": updated_date,
            }
            for change_id, (table, updated_date, record) in enumerate(changes)
        ]
        for table, rows in (
            small_hospital_with(**edits) | {"source_changes": change_log}
        ).items():
            pq.write_table(
                make_arrow_table(ALL_TABLES[table], rows), tmp_path / f"{table}.parquet"
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_returns_within_720_hours(answer):
    result_df = answer("returns_within").filter("return_count > 0")
    assert collect_sorted_rows(
        result_df, "encounter_id", "return_count", "first_return_id"
    ) == [
        (4, 1, 6),
        (5, 1, 6),
        (7, 2, 8),
        (11, 1, 11),
    ]


def test_adjacent_stays_do_not_overlap(answer):
    overlapping_stay = (
        12,
        2,
        1,
        "Inpatient",
        "2024-01-12 11:00",
        "2024-01-12 19:00",
        1,
    )
    result_df = answer("overlapping_stays", encounters=[overlapping_stay])
    assert collect_sorted_rows(result_df, "encounter_id", "overlap_count") == [
        (5, 1),
        (6, 1),
        (12, 2),
    ]


def test_readmission_chains_resolve_to_index_stay(answer):
    intermediate_stay = (
        12,
        1,
        1,
        "Inpatient",
        "2024-02-20 08:00",
        "2024-02-21 08:00",
        1,
    )
    result_df = answer("readmission_chains", encounters=[intermediate_stay]).drop(
        "patient_id"
    )
    assert collect_sorted_rows(result_df) == [
        (1, None, 1, 0, 4),
        (2, 1, 1, 1, 4),
        (3, 12, 1, 3, 4),
        (4, None, 4, 0, 1),
        (5, None, 5, 0, 2),
        (6, 5, 5, 1, 2),
        (7, None, 7, 0, 1),
        (12, 2, 1, 2, 4),
    ]


def test_late_arriving_stay_restates_next_stay(answer):
    late_stay = (12, 1, 1, "Inpatient", "2024-02-20 08:00", "2024-02-21 08:00", 1)
    actual = collect_sorted_rows(
        answer("readmission_restatement", [("encounters", "2026-01-05", late_stay)])
    )
    assert actual == [
        (3, datetime(2024, 2, 6, 9), datetime(2024, 2, 21, 8), 31, 16, False, True)
    ]


def test_history_keeps_latest_state_per_day_and_skips_unchanged(answer):
    names_by_day = {
        "01-05": ["Passing", "Married"],
        "01-06": ["Married"],
        "02-01": ["Last 1"],
    }
    changes = [
        ("patients", f"2026-{day}", (1, "First", name, "1980-01-01", "F", "M1"))
        for day in names_by_day
        for name in names_by_day[day]
    ]
    result_df = answer("patient_history_backfill", changes).filter("patient_id = 1")
    assert collect_sorted_rows(
        result_df, "version_no", "last_name", "effective_end_date"
    ) == [
        (1, "Last 1", date(2026, 1, 5)),
        (2, "Married", date(2026, 2, 1)),
        (3, "Last 1", None),
    ]


DUPLICATE_PATIENTS = [
    (5, "first ", "LAST 3", "1980-01-01", "F", "X-9"),
    (6, "Bo", "", None, None, "x9"),
]


def test_patients_are_linked_transitively_by_name_and_mrn(answer):
    actual = collect_sorted_rows(
        answer("patient_identity_groups", patients=DUPLICATE_PATIENTS)
    )
    assert actual == [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 4, 1), (5, 3, 3), (6, 3, 3)]


def test_detects_readmission_hidden_by_duplicate_patient(answer):
    stay = (12, 6, 1, "Inpatient", "2024-01-09 08:00", "2024-01-10 07:00", 1)
    result_df = answer(
        "hidden_readmissions", patients=DUPLICATE_PATIENTS, encounters=[stay]
    )
    assert collect_sorted_rows(result_df) == [
        (12, 3, datetime(2024, 1, 9, 8), datetime(2024, 1, 2, 8), 7)
    ]


def test_chronology_violations_are_measured_in_days(answer):
    result_df = answer(
        "check_chronology",
        patients=[(4, "Born", "Later", "2024-01-23")],
        billing=[(6, 3, None, None, "2024-03-06"), (7, 3, None, None, "2024-03-08")],
        encounter_procedures=[(4, 1, 1, "2024-01-09"), (5, 9, 1, "2025-01-01")],
    )
    assert collect_sorted_rows(result_df) == [
        ("billing", 6, "before_visit", 2),
        ("encounter_procedures", 4, "outside_visit", 4),
        ("encounters", 11, "before_birth", 3),
    ]


def test_upsert_updates_description_but_preserves_existing_code(answer):
    codes = [(1, "I11", "High blood pressure"), (7, "J45", "Asthma")]
    result_df = answer(
        "code_upsert", [("diagnosis_codes", "2026-01-02", code) for code in codes]
    )
    assert collect_sorted_rows(result_df) == [
        ("dim_diagnosis", 1, 1, "I10", "High blood pressure", "updated"),
        ("dim_diagnosis", 2, 7, "J45", "Asthma", "inserted"),
        ("dim_procedure", 1, 1, "00100", "Anaesthesia", "unchanged"),
    ]


def test_detects_duplicate_encounters_across_departments(answer):
    duplicates = [
        (20, 3, 1, "Inpatient", "2024-02-01 08:00", None, 1),
        (21, 3, 1, "Inpatient", "2024-02-01 08:00", None, 2),
        (22, 3, 1, "inpatient", "2024-02-01 08:00", "2024-02-03", 1),
    ]
    other_provider_stay = (23, 3, 2, "Inpatient", "2024-02-01 08:00", None, 1)
    result_df = answer(
        "duplicate_encounters", encounters=[*duplicates, other_provider_stay]
    )
    assert collect_sorted_rows(
        result_df, "encounter_id", "original_id", "differences"
    ) == [
        (20, 9, ""),
        (21, 9, "department_id"),
        (22, 9, "discharge_date, encounter_type"),
    ]


def test_detects_duplicate_claims_with_null_fields(answer):
    undated = [(billing_id, 3, None, "7.00", None, "Paid") for billing_id in (6, 7)]
    resubmitted = (8, 1, 100, 80, "2024-01-06", "paid")
    corrected = (9, 1, 100, 81, "2024-01-06", "Paid")
    result_df = answer("duplicate_claims", billing=[*undated, resubmitted, corrected])
    assert collect_sorted_rows(result_df) == [
        (7, 6, 3, 7, ""),
        (8, 1, 1, 80, "claim_status"),
    ]
