"""L2-regularized (ridge) linear models on hashed features.

Feature hashing needs no vocabulary, so a null or unseen diagnosis, specialty or type needs no
special handling. Regularization shrinks rare categories toward the mean. Rows with identical
features are aggregated into one weighted row, so solver iterations do not rescan the full data.
"""

import warnings
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.models.training import materialize_training_set
from wardstar.operators.rows import collect_scalar

_HASHED_FEATURES = 2**14
_SOLVER = {"weightCol": "weight", "standardization": False, "tol": 1e-4}

MOST_ITERATIONS = 200


class ConvergenceError(RuntimeWarning):
    """Warning issued when the solver reaches its iteration limit before converging."""


def categorical_feature(*cols: Column | str) -> Column:
    """Combine columns into one categorical feature, treating null as its own category."""
    return F.struct(*cols).cast("string")


def log_bucket(value: Column, buckets_per_doubling: int = 1) -> Column:
    """Bucket a count or amount on a log scale. All negative values go to bucket -1."""
    return F.when(value >= 0, F.floor(F.log2(value + 1) * buckets_per_doubling)).when(
        value < 0, -1
    )


def fit_classifier(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str], penalty: float
) -> PipelineModel:
    """Fit a logistic regression to a boolean label."""
    label = F.col(label_col).cast("double").alias("label")
    weighted_df = train_df.groupBy(label, *feature_cols).agg(
        F.count("*").alias("weight")
    )
    return _fit_pipeline(
        LogisticRegression(family="binomial", **_SOLVER),
        weighted_df,
        feature_cols,
        penalty,
    )


def fit_regression(
    train_df: DataFrame, target: Column, feature_cols: Sequence[str], penalty: float
) -> PipelineModel:
    """Fit a linear regression that outputs a ``prediction`` column."""
    weighted_df = train_df.groupBy(*feature_cols).agg(
        F.avg(target).alias("label"), F.count("*").alias("weight")
    )
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs", **_SOLVER), weighted_df, feature_cols, penalty
    )


def positive_class_probability() -> Column:
    """Return the predicted probability of the positive class as ``risk``."""
    return vector_to_array("probability")[1].alias("risk")


def _fit_pipeline(
    estimator: Estimator,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    penalty: float,
) -> PipelineModel:
    """Hash features and fit. ``penalty`` is relative to the summed loss, so more data weakens it."""
    train_df = materialize_training_set(train_df)
    total_weight = collect_scalar(train_df, F.sum("weight"))
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=feature_cols, outputCol="features"
    )
    estimator = estimator.setRegParam(penalty / total_weight).setMaxIter(
        MOST_ITERATIONS
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= MOST_ITERATIONS:
        message = f"{type(estimator).__name__} had not converged after {MOST_ITERATIONS} iterations"
        warnings.warn(message, ConvergenceError, stacklevel=3)
    return model
