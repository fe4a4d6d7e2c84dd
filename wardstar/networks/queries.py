"""Entry points that run each network analysis on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.networks import handovers, identity
from wardstar.sources.extract import read_source


def patient_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each registration to its master patient id."""
    return identity.patient_identity_groups(read_source(spark, source_dir)["patients"])


def hidden_readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return readmissions the reports miss because the patient returned under a different id."""
    return identity.hidden_readmissions(read_source(spark, source_dir))


def provider_referral_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's PageRank in the graph of patient handovers within 30 days."""
    return handovers.provider_referral_rank(read_source(spark, source_dir))


def provider_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's community (informal care team) in the handover graph."""
    return handovers.detect_provider_communities(read_source(spark, source_dir))
