"""Streaming readmission alerts that handle stays arriving out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.functions.clinical import READMISSION_DAYS
from wardstar.functions.dates import period_index
from wardstar.functions.logic import all_not_null
from wardstar.operators.joins import prune_id_ranges, prefilter_by_keys, with_id_range
from wardstar.operators.rows import empty_dataframe
from wardstar.sources.scratch import materialize
from wardstar.sources.store import Draft, Store
from wardstar.stays.timeline import closed_inpatient_stays, previous_discharge
from wardstar.streaming.runner import AVAILABLE_NOW, Schedule, start_versioned_query

STAYS = "stays"
READMISSION_ALERTS = "readmission_alerts"


def stream_readmission_alerts(
    encounters: DataFrame, store: Store, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one alert for each stay that starts within 30 days of a discharge.

    A late-arriving stay can trigger an alert for an already processed stay, or shorten its gap.
    Only stays close in time to a new one are re-evaluated, not the patient's full history.
    """
    stays = (
        closed_inpatient_stays(encounters)
        .filter(all_not_null("patient_id"))
        .select(
            "encounter_id",
            "patient_id",
            "encounter_type",
            "encounter_date",
            "discharge_date",
        )
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_stays = draft.append(STAYS, with_id_range(batch_df, "patient_id"))
        history = prune_id_ranges(draft[STAYS], new_stays, "patient_id")
        candidates = materialize(_filter_candidate_stays(history, new_stays))
        draft.upsert(
            READMISSION_ALERTS,
            _find_readmissions(candidates.filter("affected"), candidates),
            "encounter_id",
        )

    empty_stays = empty_dataframe(store.spark, stays.schema)
    initial_tables = {
        STAYS: with_id_range(empty_stays, "patient_id"),
        READMISSION_ALERTS: _find_readmissions(empty_stays, empty_stays),
    }
    return start_versioned_query(stays, store, initial_tables, process_batch, schedule)


def _find_readmissions(stays: DataFrame, history: DataFrame) -> DataFrame:
    return (
        previous_discharge(stays, history)
        .filter("is_readmission")
        .drop("is_readmission")
    )


def _filter_candidate_stays(stays: DataFrame, new_stays: DataFrame) -> DataFrame:
    """Return the stays potentially ``affected`` by ``new_stays``, and their possible predecessors.

    With time bucketed into 30-day periods, a readmission starts in the same period as its previous
    discharge or in the next one.
    """
    start_period = period_index("encounter_date", READMISSION_DAYS)
    end_period = period_index("discharge_date", READMISSION_DAYS)
    exploded_periods = F.posexplode(
        F.array(start_period, end_period, end_period + 1)
    ).alias("position", "period")
    affected_periods = new_stays.select("patient_id", exploded_periods).select(
        "patient_id", "period"
    )
    return (
        prefilter_by_keys(stays, new_stays, "patient_id")
        .select("*", exploded_periods)
        .join(
            materialize(affected_periods.distinct()),
            ["patient_id", "period"],
            "left_semi",
        )
        .groupBy(*stays.columns)
        .agg(F.bool_or(F.col("position") == 0).alias("affected"))
    )
