"""Patient identity resolution: link registrations that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.copies import find_duplicates
from wardstar.operators.graph import connected_components
from wardstar.operators.ranking import with_group_total
from wardstar.operators.rows import union_all
from wardstar.schemas.table import Tables
from wardstar.sources.scratch import materialize
from wardstar.stays.timeline import closed_inpatient_stays, previous_discharge


def patient_identity_groups(patients: DataFrame) -> DataFrame:
    """Return each patient's master id (the lowest id in its identity group) and group size.

    Two registrations match on MRN, ignoring case and punctuation, or on birth date and names,
    ignoring case and leading or trailing spaces. Matching is transitive. Registrations sharing a
    match key are linked only to the lowest id with that key, rather than pairwise.
    """
    matches = find_duplicates(_build_match_keys(patients), "trait", "patient_id")
    edges = matches.select("original_id", "patient_id").toDF("src", "dst")
    groups = with_group_total(connected_components(edges), "component", "node", "size")
    return patients.join(groups, F.col("patient_id") == F.col("node"), "left").select(
        "patient_id",
        F.coalesce("component", "patient_id").alias("master_patient_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def hidden_readmissions(source: Tables) -> DataFrame:
    """Return stays that count as readmissions only after duplicate registrations are merged."""
    linked_patients = patient_identity_groups(source["patients"]).filter(
        F.col("group_size") > 1
    )
    stays = closed_inpatient_stays(source["encounters"])
    stays = materialize(stays.join(materialize(linked_patients), "patient_id"))
    known_readmissions = previous_discharge(stays).filter("is_readmission")
    merged_stays = previous_discharge(
        stays.withColumn("patient_id", F.col("master_patient_id"))
    )
    hidden = merged_stays.filter("is_readmission").join(
        known_readmissions, "encounter_id", "left_anti"
    )
    return hidden.withColumnRenamed("patient_id", "master_patient_id").drop(
        "is_readmission"
    )


def _build_match_keys(patients: DataFrame) -> DataFrame:
    mrn_keys = patients.select(
        "patient_id", F.lower(F.regexp_replace("mrn", "[^A-Za-z0-9]", "")).alias("mrn")
    ).filter("mrn <> ''")
    name_dob_keys = patients.select(
        "patient_id",
        "date_of_birth",
        *[F.lower(F.trim(name)).alias(name) for name in ("first_name", "last_name")],
    ).filter("date_of_birth IS NOT NULL AND first_name <> '' AND last_name <> ''")
    match_key = F.struct("mrn", "date_of_birth", "first_name", "last_name")
    return union_all([mrn_keys, name_dob_keys]).select(
        "patient_id", match_key.alias("trait")
    )
