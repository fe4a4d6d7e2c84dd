"""Build and analyze the directed graph of patient handovers between providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.clinical import READMISSION_DAYS
from wardstar.functions.dates import add_days
from wardstar.functions.logic import all_not_null
from wardstar.functions.numbers import zero_if_null
from wardstar.operators.graph import detect_communities, page_rank
from wardstar.operators.rows import union_all
from wardstar.operators.temporal import with_previous_row
from wardstar.schemas.table import Tables
from wardstar.sources.scratch import materialize


def handovers(source: Tables, max_gap_days: int = READMISSION_DAYS) -> DataFrame:
    """Return edges whose ``weight`` counts how often a patient of ``src`` next saw provider ``dst``.

    The two encounters must be consecutive and start at most ``max_gap_days`` x 24 hours apart.
    """
    encounters = (
        source["encounters"]
        .select("encounter_id", "patient_id", "provider_id", "encounter_date")
        .filter(all_not_null("patient_id", "encounter_date"))
        .join(source["providers"], "provider_id", "left_semi")
    )
    with_previous = with_previous_row(
        encounters,
        "provider_id",
        on="patient_id",
        at="encounter_date",
        row_id="encounter_id",
    )
    src = F.col("previous.provider_id")
    dst = F.col("provider_id")
    within_max_gap = F.col("encounter_date") <= add_days(
        F.col("previous.encounter_date"), max_gap_days
    )
    return (
        with_previous.filter(within_max_gap & (src != dst))
        .groupBy(src.alias("src"), dst.alias("dst"))
        .agg(F.count("*").alias("weight"))
    )


def provider_referral_rank(source: Tables) -> DataFrame:
    """Score providers by PageRank on the handover graph. Scores sum to 1."""
    edges = materialize(handovers(source))
    scores = page_rank(
        source["providers"].withColumnRenamed("provider_id", "node"), edges
    )
    counts = _count_handovers(source["providers"], edges)
    return counts.join(scores.withColumnRenamed("node", "provider_id"), "provider_id")


def detect_provider_communities(source: Tables) -> DataFrame:
    """Detect informal care teams: communities of providers who mostly hand over to each other."""
    edges = materialize(handovers(source))
    communities = detect_communities(edges).withColumnRenamed("node", "provider_id")
    counts = _count_handovers(source["providers"], edges)
    return counts.join(communities, "provider_id", "left").select(
        "provider_id",
        (F.col("handovers_in") + F.col("handovers_out")).alias("handovers"),
        F.coalesce("community", "provider_id").alias("community_id"),
    )


def _count_handovers(providers: DataFrame, edges: DataFrame) -> DataFrame:
    incoming = edges.select("dst", "weight").toDF("provider_id", "handovers_in")
    outgoing = edges.select("src", "weight").toDF("provider_id", "handovers_out")
    return (
        union_all([providers.select("provider_id"), incoming, outgoing])
        .groupBy("provider_id")
        .agg(
            *[
                zero_if_null(F.sum(name)).alias(name)
                for name in ("handovers_in", "handovers_out")
            ]
        )
    )
