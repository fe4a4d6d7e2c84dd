"""Tests for the screened and unscreened candidates of a trial load."""

from datetime import date

from tests.small_hospital import SMALL_HOSPITAL
from tests.support import collect_sorted_rows, make_source_tables
from wardstar.plans.trial_load import run_trial_loads


def test_unscreened_candidate_reuses_screened_fact_files(spark, store):
    # The last encounter has a null type, so screening filters it out although it violates no rule.
    encounters = [
        *SMALL_HOSPITAL["encounters"][:3],
        (4, 2, 1, None, "2024-01-10 23:00", None, 1),
    ]
    source = make_source_tables(spark, SMALL_HOSPITAL | {"encounters": encounters})
    results_df = run_trial_loads(source, store, date(2024, 3, 31)).filter(
        "rule_name = 'negative_amount'"
    )
    assert collect_sorted_rows(
        results_df, "candidate", "violations", "published", "live_rows"
    ) == [
        ("screened", 0, True, 3),
        ("unscreened", 1, True, 4),
    ]
    screened, unscreened = (store.read(version) for version in store.versions()[-2:])
    assert unscreened.only_appends_to(screened, "fact_encounters")
    assert collect_sorted_rows(unscreened["fact_encounters"], "encounter_key") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
