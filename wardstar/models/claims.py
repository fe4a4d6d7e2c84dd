"""Claim models: denial prediction and charge outlier detection."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.clinical import length_of_stay
from wardstar.functions.dates import days_between
from wardstar.functions.logic import all_not_null
from wardstar.functions.numbers import AMOUNT_TYPE, zero_if_null
from wardstar.models.linear import (
    categorical_feature,
    fit_classifier,
    fit_regression,
    log_bucket,
    positive_class_probability,
)
from wardstar.operators.rows import collect_scalar
from wardstar.operators.versions import lookup_key
from wardstar.reports.readmissions import primary_diagnoses
from wardstar.schemas.table import Tables
from wardstar.sources.scratch import materialize
from wardstar.warehouse.facts import child_counts

_SUBMISSION_FEATURES = [
    "visit_type",
    "specialty",
    "department",
    "delay",
    "amount",
    "amount_band",
]
_CHARGE_FEATURES = [
    "visit_type",
    "specialty",
    "diagnosis",
    "nights",
    "procedures",
    "diagnoses",
]

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745

# Floor the standard deviation at 1% for data where charges barely vary.
_MIN_STDDEV = 0.01


def build_submission_features(source: Tables) -> DataFrame:
    """Build features for each paid or denied claim from the data available at submission."""
    is_adjudicated = F.col("claim_status").isin("Paid", "Denied") & all_not_null(
        "claim_date"
    )
    delay = days_between(F.coalesce("discharge_date", "encounter_date"), "claim_date")
    amount = F.col("claim_amount")
    claims = (
        source["billing"]
        .filter(is_adjudicated)
        .join(_build_encounter_features(source), "encounter_id")
    )
    return claims.select(
        "billing_id",
        "claim_date",
        (F.col("claim_status") == "Denied").alias("denied"),
        "visit_type",
        "specialty",
        categorical_feature("department_id").alias("department"),
        categorical_feature(log_bucket(delay)).alias("delay"),
        zero_if_null(log_bucket(amount, 2) / 4).alias("amount"),
        categorical_feature("encounter_type", log_bucket(amount)).alias("amount_band"),
    )


def train_claim_denial(features: DataFrame, cutoff_date: date) -> PipelineModel:
    """Train the denial classifier on claims dated before ``cutoff_date``."""
    train_df = features.filter(F.col("claim_date") < F.lit(cutoff_date))
    return fit_classifier(train_df, "denied", _SUBMISSION_FEATURES, penalty=5.0)


def score_claim_denial(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict the denial probability of each claim."""
    return model.transform(features).select(
        "billing_id", "denied", positive_class_probability()
    )


def build_charge_features(source: Tables) -> DataFrame:
    """Build encounter features for each charge, excluding reversals and zero or null amounts."""
    primary = primary_diagnoses(source["encounter_diagnoses"])
    encounters = child_counts(_build_encounter_features(source), source).join(
        primary, "encounter_id", "left"
    )
    encounter_features = encounters.select(
        "encounter_id",
        "encounter_type",
        "visit_type",
        "specialty",
        categorical_feature("diagnosis_id").alias("diagnosis"),
        categorical_feature("encounter_type", log_bucket(length_of_stay(), 2)).alias(
            "nights"
        ),
        categorical_feature(log_bucket(F.col("procedure_count"), 2)).alias(
            "procedures"
        ),
        categorical_feature(log_bucket(F.col("diagnosis_count"))).alias("diagnoses"),
    )
    charges = source["billing"].select("billing_id", "encounter_id", "claim_amount")
    # Materialize so Spark can split skewed join partitions when an encounter has many claims.
    return charges.filter("claim_amount > 0").join(
        materialize(encounter_features), "encounter_id"
    )


def train_expected_charge(features: DataFrame) -> PipelineModel:
    """Train a regression that predicts the log claim amount from encounter features."""
    return fit_regression(
        features, F.log("claim_amount"), _CHARGE_FEATURES, penalty=10.0
    )


def find_charge_outliers(
    model: PipelineModel, features: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return charges more than ``threshold`` standard deviations from the expected amount.

    Residuals are on the log scale, so 0.1x and 10x the expected charge deviate equally. The
    standard deviation is estimated from the median absolute residual, which is robust to outliers.
    """
    residuals = model.transform(features).select(
        "billing_id",
        "encounter_id",
        "encounter_type",
        "claim_amount",
        F.exp("prediction").try_cast(AMOUNT_TYPE).alias("usual_amount"),
        (F.log("claim_amount") - F.col("prediction")).alias("deviation"),
    )
    residuals = materialize(residuals)
    mad = collect_scalar(
        residuals, F.percentile_approx(F.abs("deviation"), 0.5, accuracy=1000)
    )
    stddev = max((mad or 0) / _NORMAL_MAD, _MIN_STDDEV)
    standardized = residuals.withColumn("deviation", F.col("deviation") / stddev)
    return standardized.filter(F.abs("deviation") > threshold)


def _build_encounter_features(source: Tables) -> DataFrame:
    encounters = lookup_key(
        source["encounters"], source["providers"], "provider_id", ["specialty_id"]
    )
    return encounters.withColumns(
        {
            "visit_type": categorical_feature("encounter_type"),
            "specialty": categorical_feature("specialty_id"),
        }
    )
