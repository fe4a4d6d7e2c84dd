"""Entry points that run each data quality check on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.defaults import HIGH_WATER_MARK, LOAD_DATE, REFRESH_DATE
from wardstar.plans import full_load, refresh
from wardstar.plans.trial_load import run_trial_loads
from wardstar.quality import load_rules, plausibility
from wardstar.schemas.source import SOURCE_TABLES
from wardstar.sources.change_log import read_updated_source
from wardstar.sources.extract import read_source
from wardstar.sources.store import Store, publish_table
from wardstar.warehouse import facts


def check_chronology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find encounters before birth, claims before the encounter and procedures outside the stay."""
    return plausibility.check_chronology(read_source(spark, source_dir))


def duplicate_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate encounters, each with the ID of its original."""
    return plausibility.duplicate_encounters(
        read_source(spark, source_dir)["encounters"]
    )


def duplicate_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate claims, each with the ID of its original."""
    return plausibility.duplicate_claims(read_source(spark, source_dir)["billing"])


def rejected_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the encounters rejected by the fact load, with all rejection reasons."""
    rejected_df = facts.rejected_encounters(
        facts.resolve_in_source(read_source(spark, source_dir))
    )
    return publish_table(Store.temporary(spark), "rejected_encounters", rejected_df)


def fact_review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the facts with negative revenue, reversed dates or no claim."""
    fact_df = facts.build_source_facts(
        read_source(spark, source_dir), facts.billing_rollup
    )
    return publish_table(
        Store.temporary(spark),
        "fact_review_queue",
        load_rules.build_review_queue(fact_df),
    )


def validate_and_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return validation results for a fact load of valid encounters, then of all encounters."""
    return run_trial_loads(
        read_source(spark, source_dir), Store.temporary(spark), LOAD_DATE
    )
