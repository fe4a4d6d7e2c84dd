"""Validation rules applied to a fact load before it is published."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import midnight
from wardstar.functions.logic import any_of, is_true, true_condition_names
from wardstar.operators.joins import (
    WORD,
    bitmap_contains,
    build_id_bitmap,
    prefilter_by_keys,
)
from wardstar.operators.rows import exclude_existing
from wardstar.quality.error_log import CRITICAL, WARNING, as_findings, error_log
from wardstar.sources.scratch import materialize
from wardstar.sources.store import Draft, Store

# A critical violation blocks publishing. Warnings never block a load or remove rows.
LOAD_RULES = {
    "missing_patient": CRITICAL,
    "negative_amount": WARNING,
    "discharge_before_admission": WARNING,
}

ALERTS = "load_alerts"

# Property key for the last version in which every fact was verified to have a matching patient.
_VALID_VERSION = "valid_version"


class LoadValidationError(RuntimeError):
    """Raised when a load violates a critical rule. The previous warehouse version stays live."""


@dataclass(frozen=True)
class ValidationResult:
    """The number of fact rows that violate each load rule."""

    violations: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether there are no critical violations."""
        return all(
            LOAD_RULES[rule] != CRITICAL
            for rule, count in self.violations.items()
            if count
        )


def review_flags() -> dict[str, Column]:
    """Return the conditions that flag a loaded fact for review, keyed by flag name."""
    return {
        "negative_amount": F.col("total_allowed_amount") < 0,
        "discharge_before_admission": is_true(
            F.col("discharge_date") < F.col("encounter_date")
        ),
        "missing_billing": F.col("billing_count") == 0,
    }


def build_review_queue(fact_df: DataFrame) -> DataFrame:
    """Return facts with negative revenue, reversed dates or no claim, with a column per flag."""
    flags = review_flags()
    detail_columns = [
        "encounter_date",
        "discharge_date",
        "total_allowed_amount",
        "billing_count",
    ]
    return (
        fact_df.filter(any_of(flags.values()))
        .select("encounter_id", *detail_columns)
        .withColumns(flags)
    )


def build_review_findings(fact_df: DataFrame) -> DataFrame:
    """Return one warning per fact row and triggered review flag."""
    return _flags_to_findings(fact_df, review_flags())


def filter_written_on(fact_df: DataFrame, run_date: date) -> DataFrame:
    """Return the facts inserted or updated by any run on ``run_date``."""
    return fact_df.filter(F.col("last_updated") == midnight(run_date))


def get_facts_to_validate(draft: Draft, changed_on: date | None = None) -> DataFrame:
    """Return the draft's facts, with ``known_patient`` set if the patient is in ``dim_patient``.

    Args:
        changed_on: Run date of an upsert-only run. If the run started from a validated version,
            only the facts it wrote are returned.
    """
    fact_df = draft["fact_encounters"]
    patients_df = draft["dim_patient"]
    if changed_on and draft.properties.get(_VALID_VERSION) == str(draft.version - 1):
        fact_df = filter_written_on(fact_df, changed_on)
        patients_df = prefilter_by_keys(patients_df, fact_df, "patient_key")
    elif (
        bitmap_df := build_id_bitmap(patients_df, "patient_key", patients_df.count())
    ) is not None:
        is_known = F.when(F.isnotnull(WORD), True).alias("known_patient")
        return fact_df.join(bitmap_df, bitmap_contains("patient_key"), "left").select(
            *fact_df.columns, is_known
        )
    patient_keys_df = patients_df.select(
        "patient_key", F.lit(True).alias("known_patient")
    )
    return fact_df.join(patient_keys_df, "patient_key", "left")


def count_violations(facts: DataFrame) -> DataFrame:
    """Count the violations of each load rule in a single pass."""
    counts = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.lit(LOAD_RULES[rule]).alias("severity"),
            F.count_if(is_violation).alias("violations"),
        )
        for rule, is_violation in _rule_flags().items()
    ]
    return facts.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def build_violation_findings(facts: DataFrame) -> DataFrame:
    """Return one finding per fact row and violated load rule, with the rule's severity."""
    return _flags_to_findings(facts, _rule_flags())


def get_alert_store(warehouse: Store) -> Store:
    """Return the warehouse's alert store, kept separate so alerts persist when a load fails."""
    return Store(warehouse.spark, f"{warehouse.root}/logs/alerts")


def validate(
    draft: Draft, facts: DataFrame, job: str, run_date: date
) -> ValidationResult:
    """Count the violations of each load rule and record an alert for each violated rule."""
    counts_df = materialize(count_violations(facts))
    alerts_df = counts_df.filter(F.col("violations") > 0).select(
        F.lit(job).alias("etl_job_name"),
        midnight(run_date).alias("alert_timestamp"),
        "*",
    )
    alert_log = get_alert_store(draft.store).begin()
    alert_log.append(
        ALERTS,
        (
            exclude_existing(alerts_df, alert_log[ALERTS], alerts_df.columns)
            if ALERTS in alert_log
            else alerts_df
        ),
    )
    alert_log.compact_all()
    alert_log.publish()
    result = ValidationResult(
        {row.rule_name: row.violations for row in counts_df.collect()}
    )
    if result.passed:
        draft.properties[_VALID_VERSION] = str(draft.version)
    return result


def validate_and_publish(draft: Draft, job: str, run_date: date) -> ValidationResult:
    """Log every rule violation and publish the draft if none is critical."""
    facts = get_facts_to_validate(draft)
    result = validate(draft, facts, job, run_date)
    error_log(build_violation_findings(facts), draft.store, job, run_date)
    if result.passed:
        draft.publish()
    return result


def _rule_flags() -> dict[str, Column]:
    flags = review_flags() | {"missing_patient": F.isnull("known_patient")}
    return {rule: flags[rule] for rule in LOAD_RULES}


def _flags_to_findings(facts: DataFrame, flags: dict[str, Column]) -> DataFrame:
    rule = F.col("rule_name")
    message = (
        F.when(
            rule == "negative_amount",
            F.concat(F.lit("Allowed amounts sum to "), "total_allowed_amount"),
        )
        .when(
            rule == "discharge_before_admission",
            F.concat(
                F.lit("Admitted "), "encounter_date", F.lit(", left "), "discharge_date"
            ),
        )
        .when(rule == "missing_billing", "No claim was found")
        .when(rule == "missing_patient", "The patient is unknown")
    )
    is_critical = rule.isin(
        [name for name, level in LOAD_RULES.items() if level == CRITICAL]
    )
    severity = F.when(is_critical, CRITICAL).otherwise(WARNING)
    flagged_df = facts.filter(any_of(flags.values()))
    exploded_df = flagged_df.withColumn(
        "rule_name", F.explode(true_condition_names(flags))
    )
    return as_findings(
        exploded_df, "fact_encounters", F.col("encounter_id"), rule, message, severity
    )
