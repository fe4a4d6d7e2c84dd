"""Forecast daily encounter volume per department.

Most departments have too little data to estimate their own yearly seasonality. Trend, seasonality
and weekday effects are therefore fitted at hospital level, and the forecast is allocated to
departments by their historical share for each weekday.
"""

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import days_between
from wardstar.functions.numbers import ratio, zero_if_null
from wardstar.models.training import materialize_training_set
from wardstar.schemas.table import Tables
from wardstar.sources.scratch import materialize

_DAYS_PER_YEAR = 365.25

# Expected encounter count at which a department's own weekday pattern gets 50% weight.
_WEEKDAY_SHRINKAGE = 100


def count_daily_encounters(
    source: Tables, first_day: date, last_day: date
) -> DataFrame:
    """Count encounters per department and day in a date range, filling missing days with 0."""
    start, end = F.lit(first_day), F.lit(last_day)
    day = F.to_date("encounter_date")
    counts = (
        source["encounters"]
        .filter(day.between(start, end))
        .groupBy("department_id", day.alias("calendar_date"))
        .agg(F.count("*").alias("actual_encounters"))
    )
    date_spine = source["departments"].select(
        "department_id", F.explode(F.sequence(start, end)).alias("calendar_date")
    )
    return date_spine.join(counts, date_spine.columns, "left").fillna(
        0, ["actual_encounters"]
    )


def encounter_volume_forecast(
    source: Tables, first_day: date, last_training_day: date, last_day: date
) -> DataFrame:
    """Return forecast and actual encounter counts for the days after the training period."""
    daily_counts = materialize(count_daily_encounters(source, first_day, last_day))
    daily_counts = daily_counts.withColumn("weekday", F.weekday("calendar_date"))
    in_training = F.col("calendar_date") <= F.lit(last_training_day)
    history = daily_counts.filter(in_training)
    features = _build_calendar_features(last_training_day)
    hospital_totals = history.groupBy("calendar_date").agg(
        F.sum("actual_encounters").alias("label")
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            GeneralizedLinearRegression(family="poisson", regParam=1e-4, tol=1e-4),
        ]
    ).fit(materialize_training_set(hospital_totals.withColumns(features)))
    predictions = model.transform(
        daily_counts.filter(~in_training).withColumns(features)
    )
    return predictions.join(
        _compute_weekday_shares(history), ["department_id", "weekday"], "left"
    ).select(
        "department_id",
        "calendar_date",
        "actual_encounters",
        zero_if_null(F.col("prediction") * F.col("share")).alias("forecast"),
    )


def _build_calendar_features(origin: date) -> dict[str, Column]:
    years = days_between(F.lit(origin), "calendar_date") / _DAYS_PER_YEAR
    features = {"trend": years}
    for harmonic in (1, 2):
        angle = 2 * math.pi * harmonic * years
        features |= {f"sin_{harmonic}": F.sin(angle), f"cos_{harmonic}": F.cos(angle)}
    return features | {
        f"weekday_{day}": F.weekday("calendar_date") == day for day in range(1, 7)
    }


def _compute_weekday_shares(history: DataFrame) -> DataFrame:
    observed = F.sum("actual_encounters").alias("seen")
    weekday_counts = history.groupBy("department_id", "weekday").agg(observed)
    department_total = F.sum("seen").over(Window.partitionBy("department_id"))
    weekday_window = Window.partitionBy("weekday")
    overall_share = ratio(
        F.col("of_department"), F.sum("of_department").over(weekday_window)
    )
    expected = overall_share * F.sum("seen").over(weekday_window)
    weekday_factor = (F.col("seen") + _WEEKDAY_SHRINKAGE) / (
        expected + _WEEKDAY_SHRINKAGE
    )
    return weekday_counts.withColumn("of_department", department_total).select(
        "department_id", "weekday", (overall_share * weekday_factor).alias("share")
    )
