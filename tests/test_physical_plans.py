"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from tests.support import data_dir, get_physical_plan, collect_sorted_rows
from wardstar.cli import QUERIES
from wardstar.defaults import LOAD_DATE
from wardstar.operators import joins, keys
from wardstar.plans.full_load import build_mart
from wardstar.sources.extract import read_source
from wardstar.sources.scratch import materialize
from wardstar.sources.store import Store
from wardstar.warehouse.bridges import DIAGNOSES
from wardstar.warehouse.facts import ALL_MEASURES

# Queries whose main computation is visible in the final physical plan.
SINGLE_PLAN_QUERIES = """
    oltp_monthly_encounters oltp_top_pairs oltp_readmissions oltp_revenue previous_discharge
    returns_within overlapping_stays readmission_definition_gap readmissions_by_diagnosis
    encounters_by_age_group department_daily_census length_of_stay_profile revenue_subtotals
    revenue_trend claim_lag_triangle top_procedures_per_diagnosis claim_audit_sample
    check_source_foreign_keys check_unique check_columns check_chronology
""".split()


@pytest.fixture(scope="module")
def mart(spark):
    source = read_source(spark, data_dir("sf0.001"))
    return build_mart(
        source, Store.temporary(spark), LOAD_DATE, ALL_MEASURES, [DIAGNOSES]
    )


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_broadcast_cartesian_single_partition_or_python_udf(
    as_if_large, name
):
    plan = get_physical_plan(QUERIES[name](as_if_large, data_dir("sf0.001")))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_year_filter_prunes_partitions(mart):
    plan = get_physical_plan(mart["fact_encounters"].filter("encounter_year = 2024"))
    assert re.search(r"PartitionFilters: .*encounter_year#\d+ = 2024", plan)


def test_high_water_mark_filter_is_pushed_down(spark):
    plan = get_physical_plan(QUERIES["changed_since"](spark, data_dir("sf0.001")))
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(updated_date", plan)) == 2
    )


@pytest.mark.parametrize(
    "name", ["previous_discharge", "returns_within", "overlapping_stays"]
)
def test_timeline_queries_avoid_self_joins(spark, name):
    assert "Join" not in get_physical_plan(QUERIES[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize("table", ["ids of all 64 bits", "a bridge"])
def test_surrogate_key_assignment_uses_one_shuffle(spark, mart, monkeypatch, table):
    captured_dfs = []
    monkeypatch.setattr(
        keys, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    if table == "a bridge":
        captured_dfs.append(
            DIAGNOSES.all_rows(read_source(spark, data_dir("sf0.001")), mart)
        )
    else:
        sparse_ids_df = spark.range(40_000).selectExpr("xxhash64(id) AS id")
        captured_dfs.append(keys.assign_surrogate_keys(sparse_ids_df, ["id"], "key"))
    assert [
        len(re.findall(r"- Exchange", get_physical_plan(df))) for df in captured_dfs
    ] == [1, 0]


def test_anti_join_scans_input_once_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1_000)
    edge_case_ids_df = spark.createDataFrame(
        [(None,), (2**28,), (-(2**63),)], "id bigint"
    )
    df = spark.range(-20_001, 20_001).union(edge_case_ids_df)
    unmatched_df = joins.anti_join_keys(df, spark.range(-20_000, 20_000), "id")
    assert (
        len(
            re.findall(
                r"\) Range\n.*\nArguments: Range \(-20001",
                get_physical_plan(unmatched_df),
            )
        )
        == 1
    )
    assert collect_sorted_rows(unmatched_df) == [
        (None,),
        (-(2**63),),
        (-20_001,),
        (20_000,),
        (2**28,),
    ]
