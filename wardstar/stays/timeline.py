"""Previous discharges, subsequent encounters and overlaps for each inpatient stay.

Readmissions and returns are intentionally defined differently. A *readmission* is a closed
inpatient stay that starts at most 30 calendar days after a discharge. A *return* is an encounter of
any type that starts at most 720 hours after one. Under both definitions, a stay with reversed dates
counts as following its own discharge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.clinical import READMISSION_DAYS, inpatient_flag
from wardstar.functions.dates import add_days, days_between
from wardstar.functions.logic import all_not_null, is_true
from wardstar.functions.numbers import zero_if_null
from wardstar.operators.temporal import asof_join, count_overlaps

READMISSION_COLUMNS = (
    "previous_discharge_date",
    "days_since_last_discharge",
    "is_readmission",
)


def closed_inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Filter to inpatient encounters with a discharge date."""
    return encounters.filter(inpatient_flag() & all_not_null("discharge_date"))


def valid_inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Filter to closed inpatient stays that have a patient ID and do not end before they start."""
    has_valid_dates = F.col("encounter_date") <= F.col("discharge_date")
    return encounters.filter(
        inpatient_flag() & all_not_null("patient_id") & has_valid_dates
    )


def discharges(encounters: DataFrame) -> DataFrame:
    """Return the encounter ID, patient ID and discharge time of closed stays with a patient ID."""
    stays = closed_inpatient_stays(encounters).filter(all_not_null("patient_id"))
    return stays.select("encounter_id", "patient_id", "discharge_date")


def to_timeline_events(
    encounters: DataFrame, time_col: str, **extra_cols: Column
) -> DataFrame:
    """Select the encounter ID, patient ID, ``time_col`` aliased as ``at``, and ``extra_cols``."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return encounters.select(
        "encounter_id", "patient_id", F.col(time_col).alias("at"), *aliased_cols
    )


def previous_discharge(
    encounters: DataFrame,
    history: DataFrame | None = None,
    days: int = READMISSION_DAYS,
) -> DataFrame:
    """Return each closed stay with its previous discharge, day gap and readmission flag.

    The previous discharge is the latest one strictly before the stay starts. Stays can overlap, so
    checking only the most recently started stay is not sufficient.

    Args:
        history: The encounters to search for the previous discharge. Defaults to ``encounters``.
    """
    candidate_discharges = discharges(encounters if history is None else history)
    stays = asof_join(
        to_timeline_events(closed_inpatient_stays(encounters), "encounter_date"),
        to_timeline_events(
            candidate_discharges,
            "discharge_date",
            previous_discharge_date=F.col("discharge_date"),
        ),
        {"previous_discharge_date": F.max},
        on="patient_id",
    ).withColumnRenamed("at", "encounter_date")
    gap_days = days_between("previous_discharge_date", "encounter_date")
    return stays.withColumns(
        {
            "days_since_last_discharge": gap_days,
            "is_readmission": is_true(gap_days <= days),
        }
    )


def returns_within(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Count each stay's returns and identify the first, breaking ties by the lowest ID.

    The count is the number of encounters after the discharge minus the number after the window
    ends, which avoids a range join between stays and returns.
    """
    discharge = F.col("discharge_date")
    window_bounds = discharges(encounters).withColumn(
        "at", F.explode(F.array(discharge, add_days(discharge, days)))
    )
    sort_key = F.struct("encounter_date", "encounter_id")
    start_events = to_timeline_events(
        encounters, "encounter_date", later=F.lit(1), next=sort_key
    )
    joined = asof_join(
        window_bounds,
        start_events,
        {"later": F.sum, "next": F.min},
        on="patient_id",
        forward=True,
    )
    is_window_start = F.col("at") == discharge
    within_window = F.col("next.encounter_date") <= add_days(discharge, days)
    return joined.groupBy("encounter_id", "patient_id", "discharge_date").agg(
        F.sum(F.when(is_window_start, 1).otherwise(-1) * zero_if_null("later")).alias(
            "return_count"
        ),
        F.max(F.when(within_window, F.col("next.encounter_id"))).alias(
            "first_return_id"
        ),
        F.max(F.when(within_window, F.col("next.encounter_date"))).alias(
            "first_return_date"
        ),
    )


def compute_return_flags(
    encounters: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Flag whether each stay is followed by any return, and whether by a readmission."""
    start = F.col("encounter_date")
    stay_start = F.when(inpatient_flag() & all_not_null("discharge_date"), start)
    stays = asof_join(
        to_timeline_events(discharges(encounters), "discharge_date"),
        to_timeline_events(
            encounters, "encounter_date", next_encounter=start, next_stay=stay_start
        ),
        {"next_encounter": F.min, "next_stay": F.min},
        on="patient_id",
        forward=True,
    ).withColumnRenamed("at", "discharge_date")
    window_end = add_days(F.col("discharge_date"), days)
    return stays.select(
        "encounter_id",
        "discharge_date",
        is_true(F.col("next_encounter") <= window_end).alias("any_return"),
        is_true(days_between("discharge_date", "next_stay") <= days).alias(
            "inpatient_return"
        ),
    )


def overlapping_stays(encounters: DataFrame) -> DataFrame:
    """Return the stays that overlap other stays of the same patient, with the overlap count."""
    stays = valid_inpatient_stays(encounters).filter(
        F.col("encounter_date") < F.col("discharge_date")
    )
    return count_overlaps(
        stays.select("encounter_id", "patient_id", "encounter_date", "discharge_date"),
        on="patient_id",
        start="encounter_date",
        end="discharge_date",
        name="overlap_count",
    ).filter(F.col("overlap_count") > 0)
