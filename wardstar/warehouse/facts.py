"""The encounter fact table: dimension lookups, validation and measures.

An encounter is valid if it has a type and a start date, and if its patient, department, provider
and that provider's specialty all match a dimension row.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.clinical import inpatient_flag, length_of_stay
from wardstar.functions.dates import date_key, midnight, month_name
from wardstar.functions.logic import all_not_null
from wardstar.functions.numbers import AMOUNT_TYPE, checked_cast, zero_if_null
from wardstar.operators.ranges import (
    RANGE,
    IdRanges,
    row_number_in_range,
    compute_range_offset,
)
from wardstar.operators.skew import hot_keys
from wardstar.operators.versions import (
    CURRENT,
    lookup_as_of,
    lookup_current,
    lookup_key,
)
from wardstar.schemas.star import FACT_ENCOUNTERS
from wardstar.schemas.table import Tables
from wardstar.session import run_concurrently
from wardstar.stays.timeline import READMISSION_COLUMNS, previous_discharge

BILLING_COLUMNS = ("total_claim_amount", "total_allowed_amount", "billing_count")

# A transformation that adds a group of fact columns computed from the source tables.
Measure = Callable[[DataFrame, Tables], DataFrame]


def resolve_encounters(
    encounters: DataFrame,
    dimensions: Tables,
    *,
    provider_at_start: bool = False,
    spread_hot: bool = True,
) -> DataFrame:
    """Look up each encounter's patient, provider, specialty and department keys; null if unmatched.

    The specialty comes from the provider, while the department comes from the encounter.

    Args:
        provider_at_start: Whether to use the provider version that was valid when the encounter
            started, rather than the current one.
        spread_hot: Whether to sample the encounters for skewed patient and provider keys, and
            spread them across tasks. Otherwise skew is left to adaptive query execution.
    """
    sampling_jobs = [
        partial(hot_keys, encounters, key) for key in ("patient_id", "provider_id")
    ]
    skewed_keys = (
        run_concurrently(encounters.sparkSession, sampling_jobs)
        if spread_hot
        else [(), ()]
    )
    df = encounters.drop("updated_date").withColumnRenamed(
        "encounter_type", "encounter_type_name"
    )
    df = lookup_current(
        df, dimensions["dim_patient"], "patient_id", ["patient_key"], skewed_keys[0]
    )
    provider_args = (
        dimensions["dim_provider"],
        "provider_id",
        ["provider_key", "specialty_id"],
    )
    if provider_at_start:
        df = lookup_as_of(
            df,
            *provider_args,
            at="encounter_date",
            version_order="provider_key",
            hot=skewed_keys[1],
        )
    else:
        df = lookup_current(df, *provider_args, skewed_keys[1])
    specialty_cols = ["specialty_key", "specialty_name"]
    df = lookup_key(df, dimensions["dim_specialty"], "specialty_id", specialty_cols)
    return lookup_key(
        df, dimensions["dim_department"], "department_id", ["department_key"]
    )


def resolve_in_source(source: Tables) -> DataFrame:
    """Resolve encounters without a warehouse, using natural keys in place of surrogate keys."""

    def as_dimension(table_name: str, entity: str) -> DataFrame:
        dimension_cols = {f"{entity}_key": F.col(f"{entity}_id"), CURRENT: F.lit(True)}
        return source[table_name].withColumns(dimension_cols)

    dimensions = {
        "dim_patient": as_dimension("patients", "patient"),
        "dim_provider": as_dimension("providers", "provider"),
        "dim_specialty": as_dimension("specialties", "specialty"),
        "dim_department": as_dimension("departments", "department"),
    }
    return resolve_encounters(source["encounters"], dimensions, spread_hot=False)


def is_valid_encounter() -> Column:
    """Return a predicate that checks a resolved encounter has all required keys and fields."""
    keys = ("patient_key", "provider_key", "specialty_key", "department_key")
    return all_not_null(*keys, "encounter_type_name", "encounter_date")


def filter_valid_encounters(resolved: DataFrame) -> DataFrame:
    """Return the resolved encounters that pass validation."""
    return resolved.filter(is_valid_encounter())


def rejected_encounters(resolved: DataFrame) -> DataFrame:
    """Return the encounters that fail validation, with a flag for each rejection reason."""
    return resolved.filter(~is_valid_encounter()).select(
        "encounter_id",
        F.isnull("patient_key").alias("missing_patient"),
        F.isnull("provider_key").alias("missing_provider"),
        (F.isnotnull("provider_key") & F.isnull("specialty_key")).alias(
            "missing_specialty"
        ),
        F.isnull("department_key").alias("missing_department"),
        F.isnull("encounter_type_name").alias("missing_type"),
        F.isnull("encounter_date").alias("missing_date"),
    )


def child_counts(encounters: DataFrame, source: Tables) -> DataFrame:
    """Add diagnosis and procedure link counts, including duplicates and unknown codes."""
    link_tables = {
        "diagnosis_count": "encounter_diagnoses",
        "procedure_count": "encounter_procedures",
    }
    for count_col, table_name in link_tables.items():
        counts = (
            source[table_name]
            .groupBy("encounter_id")
            .agg(F.count("*").alias(count_col))
        )
        encounters = encounters.join(counts, "encounter_id", "left")
    return _fill_nulls_and_cast(encounters, dict.fromkeys(link_tables, "int"))


def billing_totals(billing: DataFrame) -> DataFrame:
    """Sum and count the claims of each billed encounter, regardless of claim status."""
    return billing.groupBy("encounter_id").agg(
        F.sum("claim_amount").alias("total_claim_amount"),
        F.sum("allowed_amount").alias("total_allowed_amount"),
        F.count("*").alias("billing_count"),
    )


def billing_rollup(encounters: DataFrame, source: Tables) -> DataFrame:
    """Add the billing totals, 0 without any claim. A total that overflows fails the job."""
    totals = billing_totals(source["billing"])
    column_types = dict(
        zip(BILLING_COLUMNS, (AMOUNT_TYPE, AMOUNT_TYPE, "int"), strict=True)
    )
    return _fill_nulls_and_cast(
        encounters.join(totals, "encounter_id", "left"), column_types
    )


def readmission_flag(encounters: DataFrame, source: Tables) -> DataFrame:
    """Add the readmission columns. Earlier stays count even if they are not in the fact table."""
    stays = previous_discharge(source["encounters"]).select(
        "encounter_id", *READMISSION_COLUMNS
    )
    return encounters.join(stays, "encounter_id", "left").fillna(
        {"is_readmission": False}
    )


_MEASURE_BY_COLUMN = {
    "diagnosis_count": child_counts,
    "billing_count": billing_rollup,
    "is_readmission": readmission_flag,
}
ALL_MEASURES = tuple(_MEASURE_BY_COLUMN.values())


def get_loaded_measures(fact: DataFrame) -> list[Measure]:
    """Return the measures that a stored fact table was loaded with."""
    return [
        measure
        for column, measure in _MEASURE_BY_COLUMN.items()
        if column in fact.columns
    ]


def enrich_encounters(
    resolved: DataFrame, source: Tables, measures: Sequence[Measure]
) -> DataFrame:
    """Add the calendar columns and the given measures.

    Every child table is aggregated to one row per encounter before it is joined, and all those
    joins share one shuffle of the encounters.
    """
    for add_measure in measures:
        resolved = add_measure(resolved, source)
    return resolved.withColumns(
        {
            "encounter_date_key": date_key("encounter_date"),
            "discharge_date_key": date_key("discharge_date"),
            "length_of_stay_days": length_of_stay(),
            "encounter_year": F.year("encounter_date"),
            "encounter_month": F.month("encounter_date"),
            "encounter_month_name": month_name("encounter_date"),
            "is_inpatient": inpatient_flag("encounter_type_name"),
        }
    )


def build_source_facts(source: Tables, *measures: Measure) -> DataFrame:
    """Build the facts that a full load would produce, without loading a warehouse.

    The result can be passed to any report that accepts the stored fact table.
    """
    facts = enrich_encounters(
        filter_valid_encounters(resolve_in_source(source)), source, measures
    )
    return facts.withColumn("encounter_key", F.col("encounter_id"))


def build_fact_rows(
    valid_encounters: DataFrame,
    source: Tables,
    dimensions: Tables,
    as_of: date,
    measures: Sequence[Measure] = ALL_MEASURES,
) -> DataFrame:
    """Convert resolved encounters to fact rows, in the fact table's column order."""
    encounter_types = dimensions["dim_encounter_type"]
    with_type_key = lookup_key(
        valid_encounters, encounter_types, "encounter_type_name", ["encounter_type_key"]
    )
    df = enrich_encounters(with_type_key, source, measures).withColumns(
        {"load_date": F.lit(as_of), "last_updated": midnight(as_of)}
    )
    available_cols = set(df.columns)
    return df.select(
        *[name for name in FACT_ENCOUNTERS.columns if name in available_cols]
    )


def fact_encounters(
    valid_encounters: DataFrame,
    source: Tables,
    dimensions: Tables,
    as_of: date,
    measures: Sequence[Measure] = ALL_MEASURES,
    key_offset: Column | int = 0,
) -> DataFrame:
    """Build the facts for a full load, range-partitioned by id, with keys above ``key_offset``.

    The wide rows are shuffled only once. Measures are computed on the encounter ids alone, then
    joined back in the same task that assigns the range's surrogate keys.

    Args:
        valid_encounters: Should be materialized, since it is counted and sampled first.
    """
    ranges = IdRanges.of("encounter_id", valid_encounters)
    surrogate_key = compute_range_offset(
        ranges.label(valid_encounters)
    ) + row_number_in_range("encounter_id")
    keyed = ranges.deal(valid_encounters).withColumn(FACT_ENCOUNTERS.key, surrogate_key)
    if measures:
        measures_df = valid_encounters.select("encounter_id").distinct()
        for add_measure in measures:
            measures_df = add_measure(measures_df, source)
        # Encounters with a null id have no match in the join, so their measures need defaults.
        defaults = {
            field.name: field.default
            for field in FACT_ENCOUNTERS.fields
            if field.name in measures_df.columns and field.default is not None
        }
        keyed = keyed.join(
            ranges.deal(measures_df).hint("merge"), [RANGE, "encounter_id"], "left"
        )
        keyed = keyed.fillna(defaults)
    keyed = keyed.withColumn(
        FACT_ENCOUNTERS.key, F.col(FACT_ENCOUNTERS.key) + key_offset
    )
    return build_fact_rows(keyed, source, dimensions, as_of, measures=())


def _fill_nulls_and_cast(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: checked_cast(zero_if_null(name), sql_type, name)
            for name, sql_type in column_types.items()
        }
    )
