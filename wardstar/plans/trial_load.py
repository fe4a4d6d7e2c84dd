"""Validate a filtered and an unfiltered fact load, and report which ones are published."""

from datetime import date

from pyspark.sql import DataFrame

from wardstar.operators.keys import get_max_key
from wardstar.plans.full_load import BY_YEAR, load_dimensions
from wardstar.quality.load_rules import LOAD_RULES, validate_and_publish
from wardstar.schemas.star import FACT_DIMENSIONS, FACT_ENCOUNTERS
from wardstar.schemas.table import Tables
from wardstar.sources.scratch import materialize
from wardstar.sources.store import Store
from wardstar.warehouse import facts

VALIDATION_JOB = "validate_and_publish"


def run_trial_loads(source: Tables, store: Store, run_date: date) -> DataFrame:
    """Load the valid encounters, then all encounters, and count each load's violations per rule.

    ``live_rows`` is the row count of the published fact table after each attempt. The second load
    reuses the files of the first, so each encounter is transformed and written only once.
    """
    dimension_draft = store.begin()
    load_dimensions(dimension_draft, source, run_date, FACT_DIMENSIONS)
    resolved_df = facts.resolve_encounters(
        source["encounters"], dimension_draft.publish()
    )
    resolved_df = materialize(resolved_df, dense=True)
    measures = [facts.billing_rollup]
    draft = store.begin()
    valid_df = facts.filter_valid_encounters(resolved_df)
    invalid_df = resolved_df.filter(~facts.is_valid_encounter())
    valid_facts_df = facts.fact_encounters(valid_df, source, draft, run_date, measures)
    draft.replace(
        "fact_encounters", valid_facts_df, BY_YEAR, "encounter_id", arranged=True
    )
    summary_rows = []
    for candidate in ("screened", "unscreened"):
        if candidate == "unscreened":
            previous_draft, draft = draft, store.begin()
            draft.files["fact_encounters"] = previous_draft.files["fact_encounters"]
            max_key = get_max_key(draft["fact_encounters"], FACT_ENCOUNTERS.key)
            invalid_facts_df = facts.fact_encounters(
                invalid_df, source, draft, run_date, measures, max_key
            )
            draft.append("fact_encounters", invalid_facts_df)
        result = validate_and_publish(draft, VALIDATION_JOB, run_date)
        live_rows = store.read()["fact_encounters"].count()
        summary_rows += [
            (
                candidate,
                rule,
                severity,
                result.violations[rule],
                result.passed,
                live_rows,
            )
            for rule, severity in LOAD_RULES.items()
        ]
    return store.spark.createDataFrame(
        summary_rows,
        "candidate string, rule_name string, severity string, violations bigint,"
        " published boolean, live_rows bigint",
    )
