"""Tests for full loads, incremental refreshes and audits on a small, hand-verifiable dataset."""

import shutil
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.small_hospital import SMALL_HOSPITAL, small_hospital_with
from tests.support import collect_sorted_rows, make_source_tables
from wardstar.plans import refresh
from wardstar.plans.full_load import BY_MONTH, build_warehouse
from wardstar.plans.repair import repair_drift
from wardstar.plans.reporting import refresh_to_reports
from wardstar.quality.load_rules import LoadValidationError, get_facts_to_validate
from wardstar.quality.plausibility import check_versions
from wardstar.schemas.star import DIM_PATIENT, DIM_PROVIDER
from wardstar.sources.store import Store
from wardstar.warehouse import dimensions, facts

LOADED = date(2024, 3, 31)
REFRESHED = date(2024, 4, 10)

# Source data as of the refresh date.
UPDATED_HOSPITAL = small_hospital_with(
    specialties=[(2, "Gamma", None)],
    patients=[
        (1, "First", "Married", "1980-01-01", "F", "M1", "2024-04-02"),
        (99, "Found", "Later", None, None, None, "2024-04-02"),
    ],
    providers=[(1, "Al", "Pha", "MD", 2, 1)],
    encounters=[
        # The open stay gets a discharge date and a different provider.
        (9, 3, 2, "Inpatient", "2024-02-01 08:00", "2024-04-03 08:00", 1, "2024-04-03"),
        # A late-arriving stay that makes encounter 3 a readmission.
        (
            12,
            1,
            1,
            "Inpatient",
            "2024-02-20 08:00",
            "2024-02-21 08:00",
            1,
            "2024-04-04",
        ),
        # A future encounter, dated after its provider's specialty change.
        (13, 1, 1, "Telemedicine", "2025-01-05 08:00", None, 1, "2024-04-04"),
    ],
    encounter_diagnoses=[(5, 12, 1, None), (6, 3, 1, 1)],
    billing=[
        (6, 1, "7.00", "7.00", "2024-04-01"),
        (7, 3, "9.00", "9.00", "2024-03-31"),
    ],
)


def collect_tables(tables):
    return {name: collect_sorted_rows(tables[name]) for name in tables}


def copy_snapshot(snapshot, target_store):
    shutil.copytree(snapshot.store.root, target_store.root)
    return target_store


@pytest.fixture(scope="module")
def source(spark):
    return make_source_tables(spark, SMALL_HOSPITAL)


@pytest.fixture(scope="module")
def later(spark):
    return make_source_tables(spark, UPDATED_HOSPITAL)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("loaded")))
    return build_warehouse(source, store, LOADED, partition_by=BY_MONTH)


@pytest.fixture(scope="module")
def refreshed(spark, loaded, later, tmp_path_factory):
    store = copy_snapshot(
        loaded, Store(spark, str(tmp_path_factory.mktemp("refreshed") / "store"))
    )
    return refresh.daily_refresh(later, store, REFRESHED)


def test_full_load_computes_length_of_stay_and_readmissions(loaded):
    columns = (
        "encounter_id",
        "length_of_stay_days",
        "days_since_last_discharge",
        "is_readmission",
    )
    assert collect_sorted_rows(loaded["fact_encounters"], *columns) == [
        (1, 4, None, False),
        (2, 2, 30, True),
        (3, 1, 31, False),
        (4, 1, None, False),
        (5, 1, None, False),
        (6, 1, 0, True),
        (7, 1, None, False),
        (8, 0, None, False),
        (9, None, None, False),
        (11, -2, 2, True),
    ]


def test_refresh_rewrites_only_affected_month_partitions(refreshed):
    initial = refreshed.store.read(1)
    unchanged_paths = set(initial.paths("fact_encounters")) & set(
        refreshed.paths("fact_encounters")
    )
    assert [path.rpartition("/")[2] for path in unchanged_paths] == [
        "encounter_month=3"
    ]
    assert refreshed.only_appends_to(initial, "bridge_encounter_diagnoses")


def test_deferred_compaction_returns_same_rows(later, loaded, refreshed, store):
    deferred = refresh.daily_refresh(
        later, copy_snapshot(loaded, store), REFRESHED, compact_after=10
    )
    assert (
        deferred.files["fact_encounters"].folders
        == loaded.files["fact_encounters"].folders
    )
    assert collect_tables(deferred) == collect_tables(refreshed)


def test_refresh_without_changes_writes_no_tables(later, refreshed, store):
    before = copy_snapshot(refreshed, store).read()
    after = refresh.daily_refresh(later, store, date(2024, 4, 11))
    assert all(after.paths(name) == before.paths(name) for name in before)


def test_refresh_validates_only_upserted_facts(refreshed):
    facts_df = get_facts_to_validate(refreshed.edit(), REFRESHED)
    assert collect_sorted_rows(facts_df, "encounter_id", "known_patient") == [
        (n, True) for n in (1, 9, 12, 13)
    ]


def test_refresh_skips_encounter_if_new_patient_predates_high_water_mark(spark, loaded):
    source_rows = small_hospital_with(
        patients=[(50, "Stamped", "Early", None, None, None, "2024-03-30")],
        encounters=[(20, 50, 1, "ER", "2024-04-02", None, 1, "2024-04-02")],
    )
    skipped_df = refresh.refresh_fact(
        loaded.edit(), make_source_tables(spark, source_rows), LOADED, REFRESHED
    )
    assert collect_sorted_rows(skipped_df, "encounter_id", "missing_patient") == [
        (20, True)
    ]


def test_refresh_requires_full_load(source, store):
    with pytest.raises(ValueError, match="No full load"):
        refresh.daily_refresh(source, store, REFRESHED)


def test_refresh_rejects_run_date_before_last_run(later, refreshed):
    with pytest.raises(ValueError, match="last run"):
        refresh.daily_refresh(later, refreshed.store, date(2024, 4, 9))


def test_repair_backfills_patients_with_null_updated_date(spark, source, loaded, store):
    build_warehouse(
        make_source_tables(spark, SMALL_HOSPITAL | {"patients": []}), store, LOADED
    )
    assert collect_tables(repair_drift(source, store, LOADED)) == collect_tables(loaded)


def test_scd2_audit_detects_gaps_and_missing_current_versions(refreshed):
    patients_df = refreshed["dim_patient"]
    assert check_versions(patients_df, DIM_PATIENT).isEmpty()
    assert check_versions(refreshed["dim_provider"], DIM_PROVIDER).isEmpty()
    with_gap_df = patients_df.withColumn(
        "effective_end_date", F.date_sub("effective_end_date", 1)
    )
    for invalid_df in (with_gap_df, patients_df.filter("patient_key <> 5")):
        assert collect_sorted_rows(
            check_versions(invalid_df, DIM_PATIENT), "patient_key"
        ) == [(1,)]


def test_claim_total_overflow_fails_load(spark):
    claims = [(n, 1, "9999999999.99") for n in (1, 2)]
    source = make_source_tables(spark, small_hospital_with(billing=claims))
    with pytest.raises(SparkRuntimeException, match="total_claim_amount does not fit"):
        facts.build_source_facts(source, facts.billing_rollup).collect()


def test_scd1_merge_and_seeding_are_idempotent(later, loaded, store):
    merge_fns = {
        "dim_patient": lambda dim_df: dimensions.scd1_patient(
            dim_df, later["patients"], LOADED, LOADED
        ),
        "dim_encounter_type": dimensions.seed_encounter_types,
    }
    draft = copy_snapshot(loaded, store).begin()
    for name, merge_fn in merge_fns.items():
        assert not draft.upsert(
            name, merge_fn(draft[name]), draft[name].columns[0]
        ).isEmpty()
        assert merge_fn(draft[name]).isEmpty()


def test_refresh_of_empty_warehouse_matches_full_load(spark, source, loaded, store):
    build_warehouse(make_source_tables(spark, {}), store, date(2023, 12, 31))
    updated_source = dict(source)
    updated_source["patients"] = source["patients"].withColumn(
        "updated_date", F.lit(LOADED)
    )
    assert collect_tables(
        refresh.daily_refresh(updated_source, store, LOADED)
    ) == collect_tables(loaded)
