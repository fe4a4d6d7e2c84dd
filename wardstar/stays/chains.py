"""Readmission chains, traced back to their index stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.clinical import READMISSION_DAYS
from wardstar.functions.dates import days_between
from wardstar.operators.graph import find_roots
from wardstar.operators.ranking import with_group_total
from wardstar.operators.temporal import asof_join
from wardstar.sources.scratch import materialize
from wardstar.stays.timeline import to_timeline_events, valid_inpatient_stays


def readmission_chains(
    encounters: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return each stay with its predecessor, index stay, chain depth and chain size.

    The predecessor is the patient's stay with the latest discharge strictly before this one starts,
    at most ``days`` calendar days earlier. Ties are broken by the lowest ID.
    """
    stays = materialize(_with_predecessor(valid_inpatient_stays(encounters), days))
    roots = find_roots(
        stays.select("encounter_id", "predecessor_id").toDF("node", "parent")
    )
    chains = with_group_total(roots, "root", "node", "chain_size").select(
        F.col("node").alias("encounter_id"),
        F.col("root").alias("index_encounter_id"),
        F.col("depth").cast("int").alias("chain_depth"),
        "chain_size",
    )
    return stays.join(chains, "encounter_id")


def _with_predecessor(stays: DataFrame, days: int) -> DataFrame:
    # Bitwise NOT reverses the ID order, so the max struct breaks ties by the lowest ID.
    candidate = F.struct(
        "discharge_date", F.bitwise_not("encounter_id").alias("inverted_id")
    )
    joined = asof_join(
        to_timeline_events(stays, "encounter_date"),
        to_timeline_events(stays, "discharge_date", latest=candidate),
        {"latest": F.max},
        on="patient_id",
    )
    within_window = days_between("latest.discharge_date", "at") <= days
    predecessor = F.when(within_window, F.bitwise_not("latest.inverted_id"))
    return joined.select(
        "encounter_id", "patient_id", predecessor.alias("predecessor_id")
    )
