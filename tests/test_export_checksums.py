"""Tests for export verification, using synthetic rows."""

from tests.support import get_physical_plan, collect_sorted_rows
from wardstar.plans.csv_export import EXPORTED_TABLES, verify_export


def test_row_level_join_runs_only_for_mismatched_tables(spark):
    def make_tables(**values):
        keys = {table.key: 1 for table in EXPORTED_TABLES}
        row = keys | {"encounter_year": 2024} | values
        return {
            table.name: spark.createDataFrame([row], table.ddl)
            for table in EXPORTED_TABLES
        }

    stored_tables = make_tables(specialty_name="")
    matching_df = verify_export(make_tables(specialty_name=""), stored_tables)
    assert "stored" not in get_physical_plan(matching_df)
    assert (
        collect_sorted_rows(matching_df, "encounter_year", "row_count", "changed_rows")
        == [(2024, 1, 0)] * 3
    )
    mismatched_df = verify_export(
        make_tables(encounter_type_name=""), stored_tables
    ).filter("changed_rows > 0")
    assert collect_sorted_rows(mismatched_df, "table_name", "changed_rows") == [
        ("fact_encounters", 1)
    ]
