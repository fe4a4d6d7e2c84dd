"""Cluster patients by care utilization and cost."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.clinical import EMERGENCY, inpatient_flag
from wardstar.functions.numbers import sum_money
from wardstar.models.training import materialize_training_set
from wardstar.schemas.table import Tables
from wardstar.warehouse.facts import billing_totals

_USAGE_FEATURES = (
    "total_encounters",
    "inpatient_encounters",
    "er_encounters",
    "total_revenue",
)


def build_usage_features(source: Tables) -> DataFrame:
    """Aggregate encounter counts and revenue for each known patient with at least one encounter."""
    return (
        source["encounters"]
        .join(billing_totals(source["billing"]), "encounter_id", "left")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_if(inpatient_flag()).alias("inpatient_encounters"),
            F.count_if(F.col("encounter_type") == EMERGENCY).alias("er_encounters"),
            sum_money("total_allowed_amount").alias("total_revenue"),
        )
        .join(source["patients"], "patient_id", "left_semi")
    )


def train_segments(
    usage: DataFrame, num_segments: int = 6, num_runs: int = 3
) -> PipelineModel:
    """Fit a scaler and k-means, keeping the lowest-cost model of ``num_runs`` seeded runs."""
    train_df = materialize_training_set(_with_log_features(usage).select("point"))
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features").fit(
        train_df
    )
    scaled_df = scaler.transform(train_df)
    models = [
        KMeans(k=num_segments, predictionCol="segment", tol=0.01, seed=seed).fit(
            scaled_df
        )
        for seed in range(num_runs)
    ]
    return PipelineModel(
        [scaler, min(models, key=lambda model: model.summary.trainingCost)]
    )


def assign_segments(model: PipelineModel, usage: DataFrame) -> DataFrame:
    """Assign each patient to the ``segment`` with the nearest centroid."""
    return model.transform(_with_log_features(usage)).select(*usage.columns, "segment")


def _with_log_features(usage: DataFrame) -> DataFrame:
    """Add a log-scaled feature vector, so a few high utilizers do not form their own clusters."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _USAGE_FEATURES]
    return usage.withColumn("point", array_to_vector(F.array(*log_features)))
