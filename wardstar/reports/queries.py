"""Entry points that run each report against a directory of source tables.

The four ``star_*`` queries first materialize the star schema tables they read. If a warehouse
already exists, pass its tables to the report functions instead.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.defaults import CALENDAR_END, CALENDAR_START, LOAD_DATE
from wardstar.plans.full_load import build_mart
from wardstar.reports import coding, estimates
from wardstar.schemas.star import DIM_DATE
from wardstar.sources.change_log import apply_changes, read_changes
from wardstar.sources.extract import read_source
from wardstar.sources.store import Store, full_refresh, publish_table
from wardstar.warehouse.bridges import BRIDGES
from wardstar.warehouse.dimensions import dim_date, with_age
from wardstar.warehouse.facts import (
    Measure,
    billing_rollup,
    readmission_flag,
    build_source_facts,
)
from wardstar.warehouse.history import provider_history


def oltp_top_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all diagnosis-procedure code pairs by frequency, using the source tables."""
    return coding.oltp_top_pairs(read_source(spark, source_dir))


def star_top_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 code pairs by encounter count, using materialized bridge tables."""
    source = read_source(spark, source_dir)
    mart = build_mart(source, Store.temporary(spark), LOAD_DATE, bridges=BRIDGES)
    return coding.star_top_pairs(mart)


def top_procedures_per_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three procedures for each diagnosis, with confidence and lift."""
    return coding.top_procedures_per_diagnosis(read_source(spark, source_dir))


def frequent_code_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find all sets of diagnosis and procedure codes that frequently co-occur in an encounter."""
    return coding.frequent_code_sets(read_source(spark, source_dir))


def approx_unique_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct patients per specialty and period from materialized monthly sketches."""
    sketches = estimates.monthly_patient_sketches(_build_facts(spark, source_dir))
    stored_sketches = publish_table(
        Store.temporary(spark), "monthly_patient_sketches", sketches
    )
    return estimates.approx_unique_patients(stored_sketches)


def approx_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of revenue per encounter, by specialty and encounter type."""
    return estimates.approx_revenue_quantiles(
        _build_facts(spark, source_dir, billing_rollup)
    )


def approx_frequent_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the most frequent diagnosis-procedure pairs without counting every pair."""
    return estimates.approx_frequent_pairs(read_source(spark, source_dir))


def _build_facts(spark: SparkSession, source_dir: str, *measures: Measure) -> DataFrame:
    return build_source_facts(read_source(spark, source_dir), *measures)


def _build_stored_fact(
    spark: SparkSession, source_dir: str, *measures: Measure
) -> DataFrame:
    source = read_source(spark, source_dir)
    return build_mart(source, Store.temporary(spark), LOAD_DATE, measures)[
        "fact_encounters"
    ]
