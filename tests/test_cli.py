"""End-to-end CLI tests, from CSV input to each output type."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.small_hospital import SMALL_HOSPITAL
from tests.support import make_arrow_table, data_dir, collect_sorted_rows
from wardstar.cli import main
from wardstar.plans.csv_export import read_export
from wardstar.schemas.source import SOURCE_CHANGES, SOURCE_TABLES
from wardstar.sources.csv_format import get_delivery_schema


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Run the CSV-to-reports pipeline on the small hospital dataset and return its directory."""
    root = tmp_path_factory.mktemp("cli")
    (root / "delivery").mkdir()
    for name, rows in SMALL_HOSPITAL.items():
        table = get_delivery_schema(SOURCE_TABLES[name])
        with open(root / "delivery" / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, table.columns)
            writer.writeheader()
            writer.writerows(make_arrow_table(table, rows).to_pylist())
    run(f"run --delivery {root}/delivery --output {root} --run-date 2024-03-31")
    return root


def run(command, *extra_args):
    main([*command.split(), *extra_args])


def test_sql_command_reads_source_and_warehouse_tables(root, capsys):
    sql = "SELECT max(mrn) FROM fact_encounters JOIN patients USING (patient_id)"
    run(f"sql --source {root}/source --warehouse {root}/warehouse --text", sql)
    assert "M4" in capsys.readouterr().out


def test_refresh_applies_only_changes_before_run_date(spark, root, tmp_path):
    claim = {"source_table": "billing", "encounter_id": 3, "allowed_amount": "1.00"}
    change_log = [
        claim
        | {"change_id": n, "billing_id": n, "updated_date": day, "claim_date": day}
        for n, day in ((8, "2024-04-01"), (9, "2024-04-02"))
    ]
    pq.write_table(
        make_arrow_table(SOURCE_CHANGES, change_log),
        tmp_path / "source_changes.parquet",
    )
    path_args = f"--source {root}/source --warehouse {tmp_path}/star"
    run(f"load {path_args} --run-date 2024-03-31")
    run(
        f"refresh {path_args} --run-date 2024-04-02 --changes {tmp_path} --patients overwrite"
    )
    run(f"export --warehouse {tmp_path}/star --output {tmp_path}/export")
    fact_df = read_export(spark, f"{tmp_path}/export")["fact_encounters"]
    assert collect_sorted_rows(
        fact_df.filter("encounter_id = 3"), "total_allowed_amount"
    ) == [(1,)]


def test_query_command_runs_predefined_query_by_name(spark, tmp_path):
    run(
        f"query --name oltp_revenue --source {data_dir('sf0.001')} --output {tmp_path}/revenue"
    )
    assert spark.read.parquet(f"{tmp_path}/revenue").columns[-1] == "total_revenue"


def test_missing_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="No warehouse"):
        run(f"export --warehouse {tmp_path} --output {tmp_path}/export")
