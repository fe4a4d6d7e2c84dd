"""Checks for duplicate or inconsistent records that the declared constraints do not catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import days_between
from wardstar.functions.logic import all_not_null, true_condition_names
from wardstar.operators.copies import find_duplicates
from wardstar.operators.rows import union_all
from wardstar.operators.versions import CURRENT, END, START
from wardstar.schemas.source import BILLING, ENCOUNTER_PROCEDURES, ENCOUNTERS
from wardstar.schemas.table import Table, Tables


def duplicate_encounters(encounters_df: DataFrame) -> DataFrame:
    """Return encounters that duplicate one with a lower ID and are therefore double-counted.

    Encounters are matched on patient, provider and start time; only the provider may be null.
    ``differences`` lists the other columns in which a duplicate differs from its original.
    """
    non_null_df = encounters_df.filter(all_not_null("patient_id", "encounter_date"))
    duplicates_df = _repeats(
        non_null_df, ENCOUNTERS, ["patient_id", "provider_id", "encounter_date"]
    )
    output_columns = "original_id", "patient_id", "encounter_date", "differences"
    return duplicates_df.select("encounter_id", *output_columns)


def duplicate_claims(billing_df: DataFrame) -> DataFrame:
    """Return claims that duplicate one with a lower ID, with the revenue they overstate.

    Claims are matched on encounter, date and both amounts using null-safe equality.
    ``differences`` shows whether a duplicate's status differs from its original's.
    """
    match_columns = ["encounter_id", "claim_date", "claim_amount", "allowed_amount"]
    duplicates_df = _repeats(billing_df, BILLING, match_columns)
    output_columns = "original_id", "encounter_id", "allowed_amount", "differences"
    return duplicates_df.select("billing_id", *output_columns)


def check_chronology(source: Tables) -> DataFrame:
    """Find encounters before birth, claims before the encounter and procedures outside the stay.

    ``days_off`` is the number of days between the record's date and the nearest valid date.
    """
    encounters_df = source["encounters"]
    patients_df = encounters_df.join(source["patients"], "patient_id")
    claims_df = source["billing"].join(encounters_df, "encounter_id")
    procedures_df = source["encounter_procedures"].join(encounters_df, "encounter_id")
    days_outside_stay = F.greatest(
        days_between("procedure_date", "encounter_date"),
        days_between("discharge_date", "procedure_date"),
    )

    def find_violations(
        df: DataFrame, table: Table, rule: str, days_off: Column
    ) -> DataFrame:
        return df.filter(days_off > 0).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("record_id"),
            F.lit(rule).alias("rule_name"),
            days_off.alias("days_off"),
        )

    days_before_birth = days_between("encounter_date", "date_of_birth")
    return union_all(
        [
            find_violations(patients_df, ENCOUNTERS, "before_birth", days_before_birth),
            find_violations(
                claims_df,
                BILLING,
                "before_visit",
                days_between("claim_date", "encounter_date"),
            ),
            find_violations(
                procedures_df, ENCOUNTER_PROCEDURES, "outside_visit", days_outside_stay
            ),
        ]
    )


def check_versions(dimension_df: DataFrame, table: Table) -> DataFrame:
    """Return SCD Type 2 versions with a gap, overlap, reversed date range or wrong current flag.

    These would cause a point-in-time join to drop or duplicate facts.
    """
    next_start = F.lead(START).over(
        Window.partitionBy(table.natural_key).orderBy(table.key)
    )
    is_valid = (
        F.equal_null(END, "next_start")
        & F.col(CURRENT).eqNullSafe(F.isnull("next_start"))
        & (F.isnull(END) | (F.col(START) <= F.col(END)))
    )
    invalid_df = dimension_df.withColumn("next_start", next_start).filter(~is_valid)
    return invalid_df.select(
        table.key, table.natural_key, START, END, CURRENT, "next_start"
    )


def _repeats(df: DataFrame, table: Table, match_columns: Sequence[str]) -> DataFrame:
    compare_columns = [
        name
        for name in table.columns[1:]
        if name not in (*match_columns, "updated_date")
    ]
    keyed_df = df.withColumn("content", F.struct(*match_columns))
    duplicates_df = find_duplicates(keyed_df, "content", table.key)
    originals_df = df.select(table.key, F.struct(*compare_columns)).toDF(
        "original_id", "was"
    )
    diff_flags = {
        name: ~F.equal_null(name, f"was.{name}") for name in sorted(compare_columns)
    }
    joined_df = duplicates_df.join(originals_df, "original_id")
    return joined_df.withColumn(
        "differences", F.array_join(true_condition_names(diff_flags), ", ")
    )
