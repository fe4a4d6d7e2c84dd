"""Entry points that run each stay query against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.schemas.source import ENCOUNTERS
from wardstar.sources.extract import read_table
from wardstar.stays import chains, timeline


def previous_discharge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return closed inpatient stays with the previous discharge, day gap and readmission flag."""
    return timeline.previous_discharge(read_table(spark, ENCOUNTERS, source_dir))


def returns_within(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each inpatient stay with its 30-day return count and first return encounter."""
    return timeline.returns_within(read_table(spark, ENCOUNTERS, source_dir))


def overlapping_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return overlapping inpatient stays of the same patient, which distort bed metrics."""
    return timeline.overlapping_stays(read_table(spark, ENCOUNTERS, source_dir))


def readmission_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stay with the index stay of its readmission chain."""
    return chains.readmission_chains(read_table(spark, ENCOUNTERS, source_dir))
