"""Tests for streaming jobs with late and out-of-order data, replaying the last batch on restart."""

from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.small_hospital import SMALL_HOSPITAL
from tests.support import (
    make_arrow_table,
    collect_sorted_rows,
    make_source_tables,
    make_df,
)
from wardstar.plans.change_batch import refresh_from_changes
from wardstar.plans.csv_import import QUARANTINE
from wardstar.plans.full_load import build_warehouse
from wardstar.plans.summaries import get_refresh_history
from wardstar.schemas.source import (
    BILLING,
    DIAGNOSIS_CODES,
    ENCOUNTER_DIAGNOSES,
    ENCOUNTERS,
    PATIENTS,
    PROVIDERS,
    SOURCE_CHANGES,
    SPECIALTIES,
)
from wardstar.streaming import changes, claims, readmissions, reports
from wardstar.streaming.runner import Schedule, read_landing

INITIAL_LOAD_DATE = date(2024, 3, 31)


class StreamHarness:
    """A landing directory and the streaming DataFrame that reads from it."""

    def __init__(self, spark, table, base_dir):
        self.table = table
        self.folder = base_dir / table.name
        self.folder.mkdir()
        self.stream = read_landing(spark, table, str(self.folder))

    def land(self, *rows):
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{uuid4()}.parquet"
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: StreamHarness(spark, table, tmp_path)


@pytest.fixture(scope="module")
def source(spark):
    return make_source_tables(spark, SMALL_HOSPITAL)


@pytest.fixture
def finish(store):
    """Await a query, then delete its last checkpoint commit so a restart replays that batch."""

    def await_and_delete_last_commit(query):
        query.awaitTermination()
        commits_dir = Path(store.root, "checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)
        return store.read()

    return await_and_delete_last_commit


def make_change_record(change_id, table, values, updated_date="2024-04-01"):
    metadata = {
        "change_id": change_id,
        "source_table": table.name,
        "updated_date": updated_date,
    }
    return dict(zip(table.columns, values, strict=False)) | metadata


def test_older_change_does_not_overwrite_newer_change(inbox, source, store, finish):
    change_log = inbox(SOURCE_CHANGES)
    patients_df = source["patients"]
    schedule = Schedule(compact_after=2)
    newer_change = make_change_record(5, PATIENTS, (1, None))
    for batch in (
        [
            newer_change,
            make_change_record(6, PATIENTS, (None, "Keyless")),
            make_change_record(7, PROVIDERS, (2, "Other")),
        ],
        [
            make_change_record(3, PATIENTS, (1, "Older")),
            make_change_record(4, PATIENTS, (9, "New")),
        ],
        [newer_change, make_change_record(8, PATIENTS, (9, "Newest"))],
    ):
        change_log.land(*batch)
        tables = finish(
            changes.stream_mirror(
                change_log.stream, PATIENTS, patients_df, store, schedule
            )
        )
    assert collect_sorted_rows(
        tables["patients"], "patient_id", "first_name", "last_change_id"
    ) == [
        (1, None, 5),
        *((patient_id, "First", None) for patient_id in (2, 3, 4)),
        (9, "Newest", 8),
    ]


def test_corrected_claim_retracts_previous_amounts(inbox, source, store, finish):
    change_log = inbox(SOURCE_CHANGES)
    reassigned_claim = make_change_record(5, BILLING, (3, 1, "1.00", "2.00"))
    for batch in (
        [reassigned_claim, make_change_record(6, BILLING, (4, None, "1.00"))],
        [
            reassigned_claim,
            make_change_record(4, BILLING, (3, 2, "9.00")),
            make_change_record(7, BILLING, (8, 77)),
        ],
    ):
        change_log.land(*batch)
        tables = finish(
            claims.stream_billing_totals(change_log.stream, source["billing"], store)
        )
    totals_df = claims.read_billing_totals(tables)
    assert collect_sorted_rows(totals_df) == [
        (1, 3, 151, 122),
        (10, 1, 30, 25),
        (77, 1, 0, 0),
    ]


def test_late_provider_change_replaces_later_version(inbox, source, store, finish):
    change_log = inbox(SOURCE_CHANGES)
    providers_df = source["providers"]
    for change_id, change_date in ((2, date(2024, 4, 20)), (1, date(2024, 4, 10))):
        change_log.land(
            make_change_record(
                change_id, PROVIDERS, (1, "Al", "Pha", "MD", 2, 1), change_date
            )
        )
        tables = finish(
            changes.stream_provider_history(
                change_log.stream, providers_df, INITIAL_LOAD_DATE, store
            )
        )
        columns = (
            "provider_id",
            "specialty_id",
            "effective_start_date",
            "effective_end_date",
        )
        assert collect_sorted_rows(tables[changes.PROVIDER_HISTORY], *columns) == [
            (1, 1, INITIAL_LOAD_DATE, change_date),
            (1, 2, change_date, None),
            (2, 2, INITIAL_LOAD_DATE, None),
        ]


def test_late_stays_create_and_update_readmission_alerts(inbox, store, finish):
    encounters = inbox(ENCOUNTERS)
    for stay, expected_alerts in (
        ((1, 1, 1, "Inpatient", "2024-03-01 23:00", "2024-03-02"), []),
        ((2, 1, 1, "Inpatient", None, "2024-01-31"), [(1, 30)]),
        ((3, 1, 1, "Inpatient", "2024-02-10", "2024-02-28"), [(1, 2), (3, 10)]),
    ):
        encounters.land(stay)
        tables = finish(
            readmissions.stream_readmission_alerts(encounters.stream, store)
        )
        alerts_df = tables[readmissions.READMISSION_ALERTS]
        assert (
            collect_sorted_rows(alerts_df, "encounter_id", "days_since_last_discharge")
            == expected_alerts
        )


def test_timely_claim_counts_regardless_of_arrival_order(inbox, store, finish):
    encounters = inbox(ENCOUNTERS)
    billing = inbox(BILLING)

    def run_and_collect_unbilled():
        tables = finish(
            claims.stream_unbilled_encounters(encounters.stream, billing.stream, store)
        )
        return collect_sorted_rows(
            claims.read_unbilled_encounters(tables, INITIAL_LOAD_DATE).drop("due_date")
        )

    encounters.land(
        (1, 1, 1, "ER", None, "2024-01-01"), (3, 1, 1, "ER", None, "2024-03-02")
    )
    billing.land(
        (1, 1, None, None, "2024-02-01"), (2, 2, None, None, "2024-01-31"), (3, 1)
    )
    assert run_and_collect_unbilled() == [(1, date(2024, 2, 1))]
    encounters.land(
        (2, 1, 1, "ER", None, "2024-01-01"), (4, 1, 1, "ER", None, "2024-03-01")
    )
    billing.land((4, 1, None, None, "2024-01-31"))
    assert run_and_collect_unbilled() == [(4, None)]


def test_csv_stream_deduplicates_claims_and_quarantines_malformed_lines(
    tmp_path, store, finish
):
    landing_dir = tmp_path / "claims"
    landing_dir.mkdir()
    # The malformed lines are synthetic test data.
    for file_name, content in (
        ("a.csv", "header\n1,,5.0,,,\n\n"),
        ("b.csv", '9,,,,,\n1,"",5.00,,,\n1,,6,,,\nheader\n'),
        ("c.csv", "header\n"),
    ):
        (landing_dir / file_name).write_text(content)
        tables = finish(claims.stream_csv_claims(str(landing_dir), store))
    assert collect_sorted_rows(tables[claims.CLAIMS], "billing_id", "claim_amount") == [
        (1, 5),
        (1, 6),
    ]
    assert collect_sorted_rows(tables[QUARANTINE], "file_name", "line_no") == [
        ("a.csv", 3),
        ("b.csv", 4),
    ]


def test_warehouse_refresh_applies_late_arriving_change(inbox, source, store, finish):
    build_warehouse(source, store, INITIAL_LOAD_DATE)
    change_log = inbox(SOURCE_CHANGES)
    for change_id, change_date in ((2, "2024-04-09"), (1, "2024-04-02")):
        encounter = (20 + change_id, 1, 1, "ER", "2024-03-01", None, 1)
        change_log.land(
            make_change_record(change_id, ENCOUNTERS, encounter, change_date)
        )
        finish(changes.stream_warehouse_refresh(change_log.stream, source, store))
    assert collect_sorted_rows(
        get_refresh_history(store), "facts", "high_water_mark", "run_date"
    ) == [
        (11, date(2024, 4, 1), date(2024, 4, 10)),
        (12, date(2024, 4, 2), date(2024, 4, 10)),
    ]


def test_fact_and_bridge_rows_are_independent_of_batch_boundaries(spark, source, store):
    def make_encounter(
        encounter_id, patient_id=1, provider_id=1, encounter_date="2024-04-01"
    ):
        return encounter_id, patient_id, provider_id, "ER", encounter_date, None, 1

    early_child_changes = [
        make_change_record(1, ENCOUNTERS, make_encounter(20, patient_id=50)),
        make_change_record(2, ENCOUNTERS, make_encounter(21, provider_id=7)),
        make_change_record(3, PROVIDERS, (7, "New", "Doctor", "MD", 9, 1)),
        make_change_record(4, ENCOUNTERS, make_encounter(22)),
        make_change_record(5, ENCOUNTER_DIAGNOSES, (30, 1, 8, 1)),
        make_change_record(6, ENCOUNTER_DIAGNOSES, (31, 23, 1, 1)),
        make_change_record(7, ENCOUNTER_DIAGNOSES, (32, 3, 1, 1)),
        make_change_record(8, ENCOUNTER_DIAGNOSES, (33, 22, 1, 1)),
        make_change_record(
            9,
            ENCOUNTERS,
            make_encounter(24, provider_id=2, encounter_date="2024-05-01"),
        ),
    ]
    late_parents_and_updates = [
        make_change_record(change_id, table, values, "2024-04-02")
        for change_id, table, values in (
            (10, PATIENTS, (50,)),
            (11, PATIENTS, (99,)),
            (12, SPECIALTIES, (9, "Delta")),
            (13, DIAGNOSIS_CODES, (8, "J45")),
            (14, ENCOUNTERS, make_encounter(23)),
            (15, ENCOUNTERS, make_encounter(22, patient_id=None)),
            (16, ENCOUNTER_DIAGNOSES, (32, 4, 1, 1)),
            (17, PROVIDERS, (2, "Be", "Ta", "MD", None, 1)),
        )
    ]
    snapshot = build_warehouse(source, store, INITIAL_LOAD_DATE)
    for batches in (
        [early_child_changes + late_parents_and_updates],
        [early_child_changes, late_parents_and_updates],
    ):
        draft = snapshot.edit()
        for batch in batches:
            refresh_from_changes(
                draft, source, make_df(spark, SOURCE_CHANGES, batch), date.max
            )
        fact_rows = collect_sorted_rows(draft["fact_encounters"], "encounter_id")
        assert fact_rows == [
            (encounter_id,) for encounter_id in (*range(1, 12), 20, 21, 23)
        ]
        bridge_rows = collect_sorted_rows(
            draft["bridge_encounter_diagnoses"], "encounter_id", "diagnosis_id"
        )
        assert bridge_rows == [(1, 1), (1, 1), (1, 8), (2, 1), (4, 1), (23, 1)]


@pytest.mark.parametrize("stream", ["revenue", "billing totals", "readmissions"])
def test_batch_prunes_unaffected_id_range_partitions(spark, inbox, store, stream):
    high_id = 5 * 2**16
    stays = [(n, n, 1, "Inpatient", "2024-01-01", "2024-01-02") for n in (high_id, 1)]
    source = make_source_tables(
        spark, SMALL_HOSPITAL | {"encounters": stays, "billing": [(high_id, high_id)]}
    )
    table, start_query, rows = {
        "revenue": (
            BILLING,
            lambda stream_df: reports.stream_revenue(stream_df, source, store),
            [(high_id, high_id), (1, 1)],
        ),
        "billing totals": (
            SOURCE_CHANGES,
            lambda stream_df: claims.stream_billing_totals(
                stream_df, source["billing"], store
            ),
            [make_change_record(n, BILLING, (n, 1)) for n in (1, 2)],
        ),
        "readmissions": (
            ENCOUNTERS,
            lambda stream_df: readmissions.stream_readmission_alerts(stream_df, store),
            stays,
        ),
    }[stream]
    harness = inbox(table)
    for row in rows:
        harness.land(row)
        start_query(harness.stream).awaitTermination()
        # Corrupt the other partition's files so that the next batch fails if it reads them.
        other_partition_files = list(Path(store.root).glob("*/*/id_range=5/*.parquet"))
        assert other_partition_files
        for file in other_partition_files:
            file.write_bytes(bytes(file.stat().st_size))
