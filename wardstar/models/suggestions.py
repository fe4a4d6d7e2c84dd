"""Suggest likely procedures for an encounter to support coding review.

The model is a table of association rules. Each maps an antecedent (a diagnosis and whether it is
primary, stored in ``clue``) to a procedure, scored by smoothed confidence. A procedure takes the
maximum score of the rules matching the encounter. An encounter's top ``k`` procedures are therefore
always in the top ``k`` of some antecedent, so only those rules are stored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import midnight
from wardstar.functions.logic import all_not_null, is_true
from wardstar.operators.skew import repartition_hot_keys
from wardstar.reports.coding import find_hot_encounters
from wardstar.schemas.table import Tables

_ANTECEDENT_TYPE = "struct<diagnosis_id: bigint, is_primary: boolean>"

# Pseudo-count added to the denominator of each rule's confidence, so that a diagnosis seen only
# once or twice cannot outrank one with high support.
_SHRINKAGE = 5


def train_procedure_rules(source: Tables, cutoff_date: date, k: int = 5) -> DataFrame:
    """Learn the top ``k`` rules per antecedent from encounters starting before ``cutoff_date``."""
    encounters = source["encounters"].filter(
        F.col("encounter_date") < midnight(cutoff_date)
    )
    performed = (
        _get_valid_procedure_links(source)
        .groupBy("encounter_id")
        .agg(F.collect_set("procedure_id"))
    )
    train_df = (
        encounters.join(_collect_antecedents(source), "encounter_id", "left")
        .join(performed.toDF("encounter_id", "procedures"), "encounter_id", "left")
        .withColumn("clue", _explode_antecedents())
    )
    train_df = repartition_hot_keys(
        train_df, "encounter_id", find_hot_encounters(source), by="clue"
    )
    # Append a null sentinel, whose count is the total number of encounters with the antecedent.
    procedures = F.array_append(F.coalesce("procedures", F.array()), F.lit(None))
    pairs = train_df.select("clue", F.explode(procedures).alias("procedure_id"))
    antecedent_window = Window.partitionBy("clue")
    score = F.col("count") / (F.max("count").over(antecedent_window) + _SHRINKAGE)
    rules = pairs.groupBy("clue", "procedure_id").count().withColumn("score", score)
    top_rules = _top_k_per_group(rules.filter(all_not_null("procedure_id")), "clue", k)
    return top_rules.select("clue", "procedure_id", "score")


def suggest_procedures(
    rules: DataFrame, encounters: DataFrame, source: Tables, k: int = 5
) -> DataFrame:
    """Suggest ``k`` procedures per encounter with a known diagnosis and flag those performed."""
    candidates = (
        _collect_antecedents(source)
        .join(encounters, "encounter_id", "left_semi")
        .withColumn("clue", _explode_antecedents())
        .join(rules, "clue")
        .groupBy("encounter_id", "procedure_id")
        .agg(F.max("score").alias("score"))
    )
    join_keys = ["encounter_id", "procedure_id"]
    performed = _get_valid_procedure_links(source).select(
        *join_keys, F.lit(True).alias("was_performed")
    )
    return (
        _top_k_per_group(candidates, "encounter_id", k)
        .join(performed.distinct(), join_keys, "left")
        .select("encounter_id", "rank_no", "procedure_id", "was_performed")
        .fillna({"was_performed": False})
    )


def _collect_antecedents(source: Tables) -> DataFrame:
    """Collect the distinct antecedents of each encounter, at most two per known diagnosis."""
    diagnoses = source["encounter_diagnoses"].join(
        source["diagnosis_codes"], "diagnosis_id", "semi"
    )
    antecedent = F.struct(
        "diagnosis_id", is_true(F.col("diagnosis_sequence") == 1)
    ).cast(_ANTECEDENT_TYPE)
    return diagnoses.groupBy("encounter_id").agg(
        F.collect_set(antecedent).alias("clues")
    )


def _explode_antecedents() -> Column:
    """Explode the antecedents plus an empty one that provides fallback rules for unseen diagnoses."""
    fallback = F.struct(F.lit(None), F.lit(None)).cast(_ANTECEDENT_TYPE)
    return F.explode(F.array_append(F.coalesce("clues", F.array()), fallback))


def _get_valid_procedure_links(source: Tables) -> DataFrame:
    return source["encounter_procedures"].join(
        source["procedure_codes"], "procedure_id", "semi"
    )


def _top_k_per_group(scored_df: DataFrame, group_col: str, k: int) -> DataFrame:
    window = Window.partitionBy(group_col).orderBy(F.desc("score"), "procedure_id")
    return scored_df.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= k
    )
