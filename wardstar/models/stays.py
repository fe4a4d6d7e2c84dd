"""Inpatient stay models: length of stay and readmission risk."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.clinical import (
    READMISSION_DAYS,
    age_years,
    inpatient_flag,
    length_of_stay,
)
from wardstar.functions.dates import days_between, midnight
from wardstar.functions.logic import is_true
from wardstar.functions.numbers import zero_if_null
from wardstar.models.linear import (
    categorical_feature,
    fit_classifier,
    fit_regression,
    log_bucket,
    positive_class_probability,
)
from wardstar.operators.temporal import asof_join
from wardstar.operators.versions import lookup_key
from wardstar.reports.readmissions import primary_diagnoses
from wardstar.schemas.table import Tables
from wardstar.stays.timeline import to_timeline_events, valid_inpatient_stays

_ADMISSION_FEATURES = ["age", "age_band", "diagnosis", "specialty"]
_DISCHARGE_FEATURES = [
    *_ADMISSION_FEATURES,
    "nights",
    "past_visits",
    "past_stays",
    "time_at_home",
]

# Ages outside this range are assumed to come from invalid birth dates.
_VALID_AGE_RANGE = (0, 110)


def build_admission_features(source: Tables) -> DataFrame:
    """Build the features available at admission and the ``actual_days`` label for each stay."""
    stays = valid_inpatient_stays(source["encounters"])
    stays = lookup_key(stays, source["patients"], "patient_id", ["date_of_birth"])
    stays = lookup_key(stays, source["providers"], "provider_id", ["specialty_id"])
    stays = stays.join(
        primary_diagnoses(source["encounter_diagnoses"]), "encounter_id", "left"
    )
    raw_age = age_years("date_of_birth", F.col("encounter_date"))
    age = F.when(raw_age.between(*_VALID_AGE_RANGE), raw_age)
    return stays.select(
        "encounter_id",
        "encounter_date",
        "discharge_date",
        length_of_stay().alias("actual_days"),
        zero_if_null((age - 50) / 20).alias("age"),
        categorical_feature(F.floor(age / 10)).alias("age_band"),
        categorical_feature("diagnosis_id").alias("diagnosis"),
        categorical_feature("specialty_id").alias("specialty"),
    )


def build_discharge_features(source: Tables) -> DataFrame:
    """Build the features available at discharge and the ``readmitted`` label for each stay.

    Patient history features only include encounters that ended before the stay began.
    """
    encounters = source["encounters"]
    stays = valid_inpatient_stays(encounters)
    start = F.col("encounter_date")
    end = F.col("discharge_date")
    discharge_events = to_timeline_events(
        encounters.filter(start <= end),
        "discharge_date",
        past_visits=F.lit(1),
        past_stays=inpatient_flag().cast("int"),
        last_discharge=F.when(inpatient_flag(), end),
    )
    history = asof_join(
        to_timeline_events(stays, "encounter_date"),
        discharge_events,
        {"past_visits": F.sum, "past_stays": F.sum, "last_discharge": F.max},
        on="patient_id",
    ).select(
        "encounter_id",
        *[
            F.log1p(zero_if_null(name)).alias(name)
            for name in ("past_visits", "past_stays")
        ],
        categorical_feature(log_bucket(days_between("last_discharge", "at"))).alias(
            "time_at_home"
        ),
    )
    labels = asof_join(
        to_timeline_events(stays, "discharge_date"),
        to_timeline_events(stays, "encounter_date", next_stay=start),
        {"next_stay": F.min},
        on="patient_id",
        forward=True,
    ).select(
        "encounter_id",
        is_true(days_between("at", "next_stay") <= READMISSION_DAYS).alias(
            "readmitted"
        ),
    )
    features = (
        build_admission_features(source)
        .join(history, "encounter_id")
        .join(labels, "encounter_id")
    )
    return features.withColumn("nights", F.log1p("actual_days"))


def train_readmission_risk(features: DataFrame, cutoff_date: date) -> PipelineModel:
    """Train on stays discharged before ``cutoff_date``, which should be at least 30 days ago."""
    train_df = features.filter(F.col("discharge_date") < midnight(cutoff_date))
    return fit_classifier(train_df, "readmitted", _DISCHARGE_FEATURES, penalty=5.0)


def score_readmission_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict the readmission probability of each stay."""
    return model.transform(features).select(
        "encounter_id", "readmitted", positive_class_probability()
    )


def train_length_of_stay(features: DataFrame, cutoff_date: date) -> PipelineModel:
    """Train the length-of-stay regression on stays discharged before ``cutoff_date``.

    The target is log-transformed, so the model fits the typical stay and long outliers have little
    influence.
    """
    train_df = features.filter(F.col("discharge_date") < midnight(cutoff_date))
    return fit_regression(
        train_df, F.log1p("actual_days"), _ADMISSION_FEATURES, penalty=1.0
    )


def score_length_of_stay(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict the length of each stay in nights."""
    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_days"
    )
    return model.transform(features).select(
        "encounter_id", "actual_days", predicted_days
    )
