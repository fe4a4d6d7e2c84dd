"""Model entry points that train on historical data, save, reload and score a holdout period."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.models import claims, forecast, segments, stays, suggestions
from wardstar.sources.extract import read_source
from wardstar.sources.scratch import materialize, new_scratch_path
from wardstar.sources.store import Store, publish_table

HELD_OUT_FROM = date(2025, 1, 1)
HELD_OUT_THROUGH = date(2025, 12, 31)


def readmission_risk_model(
    spark: SparkSession,
    source_dir: str,
    train_before: date = date(2024, 12, 1),
    score_through: date = date(2025, 10, 31),
) -> DataFrame:
    """Predict the readmission risk of each discharge in the holdout period.

    The training and holdout periods end early because labels are only known 30 days after discharge.
    """
    features = materialize(
        stays.build_discharge_features(read_source(spark, source_dir))
    )
    model = _save_and_reload(
        spark, stays.train_readmission_risk(features, train_before)
    )
    holdout_df = features.filter(_in_holdout_period("discharge_date", score_through))
    return stays.score_readmission_risk(model, holdout_df)


def length_of_stay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the predicted and actual length of each inpatient stay in the holdout period."""
    features = stays.build_admission_features(read_source(spark, source_dir))
    model = _save_and_reload(spark, stays.train_length_of_stay(features, HELD_OUT_FROM))
    return stays.score_length_of_stay(
        model, features.filter(_in_holdout_period("encounter_date"))
    )


def claim_denial_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the denial risk of each claim in the holdout period."""
    features = claims.build_submission_features(read_source(spark, source_dir))
    model = _save_and_reload(spark, claims.train_claim_denial(features, HELD_OUT_FROM))
    return claims.score_claim_denial(
        model, features.filter(_in_holdout_period("claim_date"))
    )


def unusual_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return claims whose amount is an outlier compared with similar encounters."""
    features = claims.build_charge_features(read_source(spark, source_dir))
    return claims.find_charge_outliers(
        _save_and_reload(spark, claims.train_expected_charge(features)), features
    )


def encounter_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2023, 1, 1),
    last_training_day: date = date(2025, 9, 30),
    days_ahead: int = 28,
) -> DataFrame:
    """Publish and return the daily encounter forecast per department, with actual counts."""
    last_day = last_training_day + timedelta(days=days_ahead)
    source = read_source(spark, source_dir)
    forecast_df = forecast.encounter_volume_forecast(
        source, first_day, last_training_day, last_day
    )
    return publish_table(
        Store.temporary(spark), "encounter_volume_forecast", forecast_df
    )


def procedure_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five procedures per holdout encounter and whether each was performed."""
    source = read_source(spark, source_dir)
    rules = suggestions.train_procedure_rules(source, HELD_OUT_FROM)
    published_rules = publish_table(Store.temporary(spark), "procedure_rules", rules)
    holdout_df = source["encounters"].filter(_in_holdout_period("encounter_date"))
    return suggestions.suggest_procedures(published_rules, holdout_df, source)


def patient_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's utilization metrics and assignment to one of six segments."""
    usage = materialize(segments.build_usage_features(read_source(spark, source_dir)))
    return segments.assign_segments(
        _save_and_reload(spark, segments.train_segments(usage)), usage
    )


def _in_holdout_period(timestamp_col: str, end_date: date = HELD_OUT_THROUGH) -> Column:
    return F.to_date(timestamp_col).between(F.lit(HELD_OUT_FROM), F.lit(end_date))


def _save_and_reload(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    path = new_scratch_path(spark, "model")
    model.save(path)
    return PipelineModel.load(path)
