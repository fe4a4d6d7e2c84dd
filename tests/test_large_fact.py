"""Test the fact table build when encounters exceed the per-task row limit."""

import re
from datetime import date

from tests.small_hospital import SMALL_HOSPITAL
from tests.support import get_physical_plan, collect_sorted_rows, make_source_tables
from wardstar.operators import ranges
from wardstar.plans.full_load import load_dimensions
from wardstar.schemas.star import FACT_DIMENSIONS
from wardstar.sources.scratch import materialize
from wardstar.warehouse import facts

INITIAL_LOAD_DATE = date(2024, 3, 31)


def test_fact_build_shuffles_wide_rows_once_for_keys_and_measures(
    spark, store, monkeypatch
):
    monkeypatch.setattr(ranges, "TASK_ROWS", 2)
    encounters = SMALL_HOSPITAL["encounters"]
    edge_case_rows = [encounters[7], (None, *encounters[0][1:])]
    source = make_source_tables(
        spark, SMALL_HOSPITAL | {"encounters": [*encounters[::-1], *edge_case_rows]}
    )
    draft = store.begin()
    load_dimensions(draft, source, INITIAL_LOAD_DATE, FACT_DIMENSIONS)
    resolved_df = materialize(facts.resolve_encounters(source["encounters"], draft))
    valid_df = facts.filter_valid_encounters(resolved_df)

    fact_df = facts.fact_encounters(valid_df, source, draft, INITIAL_LOAD_DATE)
    shuffles = re.findall(
        r"\) Exchange\nInput.*patient_key.*\nArguments: (.*)",
        get_physical_plan(fact_df),
    )
    assert len(shuffles) == 1 and ranges.RANGE in shuffles[0]
    expected_ids = [None, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9, 11]
    assert collect_sorted_rows(fact_df, "encounter_key", "encounter_id") == list(
        enumerate(expected_ids, 1)
    )
    unkeyed_df = facts.build_fact_rows(valid_df, source, draft, INITIAL_LOAD_DATE)
    assert collect_sorted_rows(fact_df.drop("encounter_key")) == collect_sorted_rows(
        unkeyed_df
    )
