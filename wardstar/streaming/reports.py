"""Streaming monthly reports. Each report's size is bounded by its months and specialties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.functions.dates import month_label
from wardstar.functions.logic import all_not_null
from wardstar.functions.numbers import TOTAL_TYPE
from wardstar.operators.joins import (
    prune_id_ranges,
    join_static,
    prefilter_by_keys,
    with_id_range,
)
from wardstar.operators.rows import empty_dataframe, union_all
from wardstar.reports.volume import provider_specialties, with_specialty
from wardstar.schemas.table import Tables
from wardstar.sources.scratch import materialize
from wardstar.sources.store import Draft, Store
from wardstar.streaming.runner import AVAILABLE_NOW, Schedule, start_versioned_query

MONTHLY_ENCOUNTERS = "monthly_encounters"
MONTHLY_REVENUE = "monthly_revenue"
ENCOUNTER_SPECIALTIES = "encounter_specialties"


def stream_monthly_encounters(
    encounters: DataFrame,
    source: Tables,
    store: Store,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain encounter and exact distinct patient counts per month, specialty and type.

    The streaming state holds one count per group and patient, rather than a growing set per group.
    Each micro-batch contains its own encounters and the running counts they updated. A patient is
    new to a group if their running count equals their count in the batch.
    """
    group_cols = ["encounter_month", "specialty_name", "encounter_type"]
    specialties = provider_specialties(source)
    history = source["encounters"]
    visits = (
        join_static(encounters, specialties, "provider_id", "encounter_id", history)
        .withColumn("encounter_month", month_label("encounter_date"))
        .select(*group_cols, "patient_id")
    )
    running_counts = visits.groupBy(*visits.columns).agg(F.count("*").alias("so_far"))
    stream = union_all([visits, running_counts])

    def compute_increments(batch: DataFrame) -> DataFrame:
        batch_count = F.count_if(F.isnull("so_far"))
        is_new = all_not_null("patient_id") & (F.max("so_far") == batch_count)
        return batch.groupBy(*group_cols, "patient_id").agg(
            batch_count.alias("total_encounters"),
            is_new.cast("bigint").alias("unique_patients"),
        )

    def update_report(draft: Draft, batch: DataFrame) -> None:
        combined = union_all([draft[MONTHLY_ENCOUNTERS], compute_increments(batch)])
        sums = [
            F.sum(name).alias(name) for name in ("total_encounters", "unique_patients")
        ]
        draft.replace(MONTHLY_ENCOUNTERS, combined.groupBy(*group_cols).agg(*sums))

    empty_report = compute_increments(empty_dataframe(store.spark, stream.schema)).drop(
        "patient_id"
    )
    return start_versioned_query(
        stream,
        store,
        {MONTHLY_ENCOUNTERS: empty_report},
        update_report,
        schedule,
        "update",
    )


def stream_revenue(
    claims: DataFrame, source: Tables, store: Store, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain claim counts and revenue per claim month and specialty.

    The encounter-to-specialty lookup is written once, partitioned by id range. Each micro-batch is
    aggregated per encounter, reads only the matching partitions, and is added to the stored totals.
    """

    def aggregate_revenue(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy("claim_month", *group_cols).agg(
            F.sum("claim_count").alias("claim_count"),
            F.sum("total_revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        )

    def update_report(draft: Draft, batch: DataFrame) -> None:
        totals = materialize(aggregate_revenue(batch, "encounter_id"))
        pruned_lookup = prune_id_ranges(
            draft[ENCOUNTER_SPECIALTIES], totals, "encounter_id"
        )
        increments = totals.join(
            prefilter_by_keys(pruned_lookup, totals, "encounter_id"), "encounter_id"
        )
        report = aggregate_revenue(
            union_all([draft[MONTHLY_REVENUE], increments]), "specialty_name"
        )
        draft.replace(MONTHLY_REVENUE, report)

    amounts = claims.select(
        "encounter_id",
        month_label("claim_date").alias("claim_month"),
        F.lit(1).alias("claim_count"),
        F.col("allowed_amount").alias("total_revenue"),
    )
    specialty_lookup = with_specialty(source["encounters"], source).select(
        "encounter_id", "specialty_name"
    )
    empty_df = empty_dataframe(store.spark, amounts.schema).join(
        specialty_lookup, "encounter_id"
    )
    initial_tables = {
        ENCOUNTER_SPECIALTIES: with_id_range(specialty_lookup, "encounter_id"),
        MONTHLY_REVENUE: aggregate_revenue(empty_df, "specialty_name"),
    }
    return start_versioned_query(
        amounts, store, initial_tables, update_report, schedule
    )
