"""Test bridge tables with synthetic links that exceed the per-task row limit."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted_rows
from wardstar.operators import keys, ranges
from wardstar.reports.coding import diagnosis_procedure_pairs
from wardstar.sources.scratch import materialize
from wardstar.warehouse import bridges
from wardstar.warehouse.bridges import DIAGNOSES


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(ranges, "TASK_ROWS", 100)


@pytest.fixture
def task_sizes(monkeypatch):
    """Record how many rows each task wrote to the latest scratch table."""
    row_counts = []

    def materialize_spy(df, **options):
        materialized_df = materialize(df, **options)
        files_df = materialized_df.select(F.input_file_name().alias("file"))
        row_counts[:] = [
            count for _, count in files_df.groupBy("file").count().collect()
        ]
        return materialized_df

    for module in (bridges, keys):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return row_counts


def make_link_tables(spark, rows):
    schema = "encounter_id bigint, diagnosis_id bigint, diagnosis_sequence int"
    return {DIAGNOSES.links.name: spark.createDataFrame(rows, schema)}


def make_warehouse(spark, bridge_rows=()):
    """Build a warehouse with encounter IDs 0-199 (key = ID + 1,000) and diagnosis IDs 0-2."""
    fact_exprs = (
        "id AS encounter_id",
        "id + 1000 AS encounter_key",
        "date '2024-01-01' AS load_date",
    )
    diagnosis_exprs = "id AS diagnosis_id", "id + 10 AS diagnosis_key"
    return {
        "fact_encounters": spark.range(200).selectExpr(*fact_exprs),
        "dim_diagnosis": spark.range(3).selectExpr(*diagnosis_exprs),
        DIAGNOSES.table.name: spark.createDataFrame(
            list(bridge_rows), DIAGNOSES.table.ddl
        ),
    }


def add_surrogate_keys(links, first=1):
    return [
        (key, link[0] + 1000, link[1] + 10, *link)
        for key, link in enumerate(links, first)
    ]


def test_corrections_find_missing_and_stale_links_in_one_comparison(spark):
    links = [(n, n % 3, n % 2 or None) for n in range(201)]
    existing_rows = add_surrogate_keys(links)
    extra_links = [(7, 0, None), (7, 0, None), (8, 9, 1), (500, 0, 1), (None, 0, 1)]
    source = make_link_tables(spark, [*links[1:], *extra_links])
    missing_df, stale_df = DIAGNOSES.corrections(
        source, make_warehouse(spark, existing_rows)
    )
    assert collect_sorted_rows(missing_df) == add_surrogate_keys(
        [(7, 0, None)], first=202
    )
    assert collect_sorted_rows(stale_df) == [existing_rows[0], existing_rows[200]]
    assert "Join" not in get_physical_plan(stale_df)


@pytest.mark.parametrize("hot_links", [0, 900])
def test_full_load_assigns_keys_with_bounded_task_size(spark, task_sizes, hot_links):
    links = [(n, code, n % 2 or None) for n in range(200) for code in range(3)]
    links += [(199, 2, sequence) for sequence in range(2, hot_links)]
    extra_links = [
        *links[::7],
        (8, 9, 1),
        (-(2**62), 0, 1),
        (2**62, 0, 1),
        (None, 0, 1),
    ]
    bridge_df = DIAGNOSES.all_rows(
        make_link_tables(spark, [*extra_links, *links[::-1]]), make_warehouse(spark)
    )
    assert collect_sorted_rows(bridge_df) == add_surrogate_keys(links)
    assert max(task_sizes) < 200


def test_incremental_load_assigns_keys_with_bounded_task_size(spark, task_sizes):
    links = [(n, code, None) for n in range(200) for code in range(3)]
    warehouse = make_warehouse(spark, add_surrogate_keys(links[:30]))
    new_rows_df = DIAGNOSES.new_rows(
        make_link_tables(spark, links), warehouse, date(2024, 1, 1)
    )
    assert collect_sorted_rows(new_rows_df) == add_surrogate_keys(links)[30:]
    assert max(task_sizes) < 200


@pytest.mark.parametrize("hot", [[], [3]])
def test_code_pair_partition_count_scales_with_link_count(spark, hot):
    diagnoses_df = spark.range(900).selectExpr(
        "id % 100 AS encounter", "id % 3 AS diagnosis"
    )
    procedures_df = spark.range(300).selectExpr(
        "id % 100 AS encounter", "7 AS procedure"
    )
    num_tasks = ranges.estimate_task_count(spark, 1_200)
    pairs_df = diagnosis_procedure_pairs(
        diagnoses_df, procedures_df, hot, tasks=num_tasks
    )
    assert pairs_df.rdd.getNumPartitions() >= 12
    assert collect_sorted_rows(pairs_df) == [
        (n, code, 7) for n in range(100) for code in range(3)
    ]
