"""Approximate reports that use fixed-size, mergeable sketches to avoid large shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import month_label, month_start
from wardstar.functions.numbers import AMOUNT_TYPE
from wardstar.reports.coding import source_code_pairs
from wardstar.schemas.table import Tables

# 2^14 registers take 8 KB and give a standard error below 1%.
_HLL_REGISTER_BITS = 14

# Per-task sketches are first merged into this many buckets, so no single task receives them all.
_SKETCH_MERGE_BUCKETS = 256

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_patient_sketches(fact: DataFrame) -> DataFrame:
    """Return the encounter count and a HyperLogLog sketch of patients per month and specialty."""
    return fact.groupBy(
        month_start("encounter_date").alias("month"), "specialty_name"
    ).agg(
        F.count("*").alias("encounters"),
        F.hll_sketch_agg("patient_id", _HLL_REGISTER_BITS).alias("patients"),
    )


def approx_unique_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per month, per year and overall by merging monthly sketches."""
    periods = F.array(
        month_label("month"), F.year("month").cast("string"), F.lit("all")
    )
    return (
        sketches.withColumn("period_label", F.explode(periods))
        .groupBy("period_label", "specialty_name")
        .agg(
            F.sum("encounters").alias("total_encounters"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "estimated_patients"
            ),
        )
    )


def approx_revenue_quantiles(fact: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median and upper quantiles of revenue per encounter by specialty and type.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    cents = (F.col("total_allowed_amount") * 100).cast("bigint")
    estimates = fact.groupBy("specialty_name", "encounter_type_name").agg(
        F.count("*").alias("encounter_count"),
        F.percentile_approx(cents, list(_QUANTILES.values()), accuracy).alias("cents"),
    )
    return estimates.withColumns(
        {
            name: (F.col("cents")[index].cast("decimal(14,0)") / 100).cast(AMOUNT_TYPE)
            for index, name in enumerate(_QUANTILES)
        }
    ).drop("cents")


def approx_frequent_pairs(source: Tables, inverse_support: int = 1000) -> DataFrame:
    """Find code pairs that account for at least ``1 / inverse_support`` of all pair occurrences.

    Each task builds a frequent-items sketch with ten counters per pair that could qualify, and only
    the sketches are merged. Counts are never underestimated, and are overestimated by less than
    half the threshold, so there are no false negatives and no pair below half the threshold is
    reported.
    """
    # The sketch counts single strings, so encode the pair with the diagnosis length as a prefix.
    pair = F.concat(
        F.length("icd10_code").cast("string"), F.lit(":"), "icd10_code", "cpt_code"
    )
    num_counters = F.lit(10 * inverse_support)
    merge_bucket = F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_BUCKETS)).alias(
        "merger"
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    candidates = (
        source_code_pairs(source)
        .select(merge_bucket, pair.alias("pair"))
        .groupBy("merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("pair"), num_counters
            ).alias("sketch"),
            F.count("*").alias("pairings"),
        )
        # Group by a constant: a global aggregation would fail on a partition with no sketches.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("pairings").alias("total_pairings"))
        .select(F.inline(top_k), "total_pairings")
    )
    parts = F.split("item", ":", 2)
    diagnosis_length = parts[0].cast("int")
    codes = parts[1]
    return candidates.filter(
        F.col("count") * inverse_support >= F.col("total_pairings")
    ).select(
        F.left(codes, diagnosis_length).alias("icd10_code"),
        F.substr(codes, diagnosis_length + 1).alias("cpt_code"),
        F.col("count").alias("estimated_count"),
        "total_pairings",
    )
