"""Compare every query that has a SQL equivalent against DuckDB, row by row."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, data_dir

PACKAGES = ("plans", "warehouse", "quality", "reports", "stays", "networks")

# Queries that take a different code path for skewed keys or tables too large to broadcast.
SIZE_DEPENDENT = """
    previous_discharge returns_within overlapping_stays readmission_chains provider_scorecard
    readmission_definition_gap provider_referral_rank refresh_drift oltp_top_pairs star_top_pairs
    top_procedures_per_diagnosis
""".split()


def collect_query_cases(*packages):
    cases = []
    for package in packages:
        queries, sql = (
            import_module(f"wardstar.{package}.{name}") for name in ("queries", "sql")
        )
        cases += [
            pytest.param(query, getattr(sql, name.upper()), id=name)
            for name, query in vars(queries).items()
            if getattr(query, "__module__", None) == queries.__name__
            and hasattr(sql, name.upper())
        ]
    return cases


@pytest.mark.parametrize(("query", "sql"), collect_query_cases(*PACKAGES))
def test_matches_sql_on_edge_case_data(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in collect_query_cases(*PACKAGES) if case.id in SIZE_DEPENDENT],
)
def test_matches_sql_on_large_table_code_paths(as_if_large, awkward_dir, query, sql):
    assert_matches_sql(query(as_if_large, awkward_dir), awkward_dir, sql)


@pytest.mark.parametrize(("query", "sql"), collect_query_cases("reports", "stays"))
def test_matches_sql_on_sample_data(spark, query, sql):
    assert_matches_sql(query(spark, data_dir("sf0.01")), data_dir("sf0.01"), sql)
