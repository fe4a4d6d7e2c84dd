"""Business definitions for inpatient stays, patient ages and provider names."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions.dates import date_key, days_between

INPATIENT = "Inpatient"
EMERGENCY = "ER"

# Maximum number of days after discharge for a new admission to count as a readmission.
READMISSION_DAYS = 30

# (inclusive upper bound, label) pairs. Higher and null ages fall into OLDEST_AGE_GROUP.
AGE_GROUPS = ((17, "0-17"), (35, "18-35"), (55, "36-55"), (70, "56-70"))
OLDEST_AGE_GROUP = "70+"


def inpatient_flag(encounter_type: str = "encounter_type") -> Column:
    """Return whether the encounter type is exactly ``Inpatient``; other spellings do not match."""
    return F.col(encounter_type) == INPATIENT


def length_of_stay(
    start: Column | str = "encounter_date", end: Column | str = "discharge_date"
) -> Column:
    """Return the length of stay in nights: null if still open, negative if dates are reversed."""
    return days_between(start, end)


def age_years(date_of_birth: Column | str, as_of: Column | date) -> Column:
    """Return the age in completed years, truncated toward zero.

    In non-leap years, a 29 February birthday falls on 1 March.
    """
    return ((date_key(F.lit(as_of)) - date_key(date_of_birth)) / 10000).cast("int")


def age_group(age: Column) -> Column:
    """Return the age group label used in reports."""
    cases = [F.when(age <= max_age, label) for max_age, label in AGE_GROUPS]
    return F.coalesce(*cases, F.lit(OLDEST_AGE_GROUP))


def provider_full_name(
    first_name: Column | str, last_name: Column | str, credential: Column | str
) -> Column:
    """Concatenate the names and credential with spaces; the result is null if any part is null."""
    return F.concat(first_name, F.lit(" "), last_name, F.lit(" "), credential)
