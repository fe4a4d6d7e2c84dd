"""Evaluate the models against naive baselines on holdout periods."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir, collect_sorted_rows, run_sql, make_source_tables
from wardstar.models import claims, forecast, linear, queries, stays, suggestions
from wardstar.sources.extract import read_source

STAYS_SQL = """
    FROM encounters
    WHERE encounter_type = 'Inpatient' AND patient_id NOTNULL AND discharge_date >= encounter_date
"""


@pytest.fixture(scope="module")
def large_dir():
    return data_dir("sf0.1")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request):
    return data_dir(request.param)


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def pairs(pdf, *columns):
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


def test_readmission_risk_meets_auc_threshold_on_holdout(spark, large_dir):
    scored_pdf = queries.readmission_risk_model(spark, large_dir).toPandas()
    _, expected = run_sql(
        large_dir,
        f"""
        SELECT encounter_id, EXISTS (
            FROM ({STAYS_SQL}) later
            WHERE later.patient_id = stay.patient_id AND later.encounter_date > stay.discharge_date
              AND later.encounter_date::DATE <= stay.discharge_date::DATE + 30
        )
        FROM ({STAYS_SQL}) stay WHERE discharge_date::DATE BETWEEN '2025-01-01' AND '2025-10-31'
        """,
    )
    assert pairs(scored_pdf, "encounter_id", "readmitted") == sorted(expected)
    assert scored_pdf.risk.between(0, 1).all()
    assert area_under_roc(scored_pdf.readmitted, scored_pdf.risk) >= 0.66


def test_length_of_stay_beats_median_baseline(spark, large_dir):
    scored_pdf = queries.length_of_stay_model(spark, large_dir).toPandas()
    nights_sql = "discharge_date::DATE - encounter_date::DATE"
    _, expected = run_sql(
        large_dir,
        f"SELECT encounter_id, {nights_sql} {STAYS_SQL} AND year(encounter_date) = 2025",
    )
    _, [(median,)] = run_sql(
        large_dir,
        f"SELECT median({nights_sql}) {STAYS_SQL} AND discharge_date < '2025-01-01'",
    )
    assert pairs(scored_pdf, "encounter_id", "actual_days") == sorted(expected)
    assert scored_pdf.predicted_days.between(0, 1000).all()
    mae = (scored_pdf.predicted_days - scored_pdf.actual_days).abs().mean()
    assert mae <= 0.9 * (median - scored_pdf.actual_days).abs().mean()


def test_denial_risk_meets_auc_threshold_on_holdout(spark, sample_dir):
    scored_pdf = queries.claim_denial_model(spark, sample_dir).toPandas()
    _, expected = run_sql(
        sample_dir,
        """
        SELECT billing_id, claim_status = 'Denied' FROM billing JOIN encounters USING (encounter_id)
        WHERE claim_status IN ('Paid', 'Denied') AND year(claim_date) = 2025
        """,
    )
    assert pairs(scored_pdf, "billing_id", "denied") == sorted(expected)
    assert scored_pdf.risk.between(0, 1).all()
    assert area_under_roc(scored_pdf.denied, scored_pdf.risk) >= 0.66


def test_forecast_beats_department_mean_baseline(spark, large_dir):
    forecast_pdf = queries.encounter_volume_forecast(spark, large_dir).toPandas()
    _, department_means = run_sql(
        large_dir,
        """
        SELECT department_id, count() / (DATE '2025-10-01' - DATE '2023-01-01') FROM encounters
        WHERE encounter_date::DATE BETWEEN '2023-01-01' AND '2025-09-30' GROUP BY 1
        """,
    )
    _, [(num_departments, num_encounters)] = run_sql(
        large_dir,
        """
        SELECT (SELECT count() FROM departments), count()
        FROM encounters JOIN departments USING (department_id)
        WHERE encounter_date::DATE BETWEEN '2025-10-01' AND '2025-10-28'
        """,
    )
    assert (len(forecast_pdf), forecast_pdf.actual_encounters.sum()) == (
        28 * num_departments,
        num_encounters,
    )
    assert (forecast_pdf.forecast >= 0).all()
    baseline = forecast_pdf.department_id.map(dict(department_means)).fillna(0)
    mae = (forecast_pdf.forecast - forecast_pdf.actual_encounters).abs().mean()
    assert mae <= 0.95 * (baseline - forecast_pdf.actual_encounters).abs().mean()


def test_suggestions_double_hit_rate_of_popularity_baseline(spark, sample_dir):
    suggestions_pdf = queries.procedure_suggestions(spark, sample_dir).toPandas()
    _, [(num_encounters, baseline_hits)] = run_sql(
        sample_dir,
        """
        WITH done AS (
            SELECT DISTINCT encounter_id, procedure_id, year(encounter_date) AS done_in
            FROM encounter_procedures
            JOIN procedure_codes USING (procedure_id) JOIN encounters USING (encounter_id)
        ),
        common AS (
            SELECT procedure_id FROM done WHERE done_in < 2025
            GROUP BY 1 ORDER BY count() DESC LIMIT 5
        ),
        held_out AS (
            SELECT DISTINCT encounter_id
            FROM encounter_diagnoses
            JOIN diagnosis_codes USING (diagnosis_id) JOIN encounters USING (encounter_id)
            WHERE year(encounter_date) = 2025
        )
        SELECT (SELECT count() FROM held_out), count()
        FROM done JOIN common USING (procedure_id) JOIN held_out USING (encounter_id)
        """,
    )
    assert suggestions_pdf.rank_no.value_counts().to_dict() == dict.fromkeys(
        range(1, 6), num_encounters
    )
    assert not suggestions_pdf.duplicated(["encounter_id", "procedure_id"]).any()
    assert suggestions_pdf.was_performed.sum() >= 2 * baseline_hits


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, sample):
    patients_pdf = queries.patient_segments(spark, data_dir(sample)).toPandas()
    _, expected = run_sql(
        data_dir(sample),
        """
        SELECT patient_id, count(), count() FILTER (encounter_type = 'Inpatient'),
               count() FILTER (encounter_type = 'ER'), coalesce(sum(revenue), 0)
        FROM encounters JOIN patients USING (patient_id)
        LEFT JOIN (SELECT encounter_id, sum(allowed_amount) AS revenue FROM billing GROUP BY 1)
            USING (encounter_id)
        GROUP BY 1
        """,
    )
    assert pairs(patients_pdf, *patients_pdf.columns[:5]) == sorted(expected)
    assert set(patients_pdf.segment) == set(range(6))
    features = np.log1p(patients_pdf.iloc[:, 1:5].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std()
    within_cluster_sse = (
        ((features - features.groupby(patients_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.3 * (features**2).to_numpy().sum()


@pytest.mark.parametrize(
    "query",
    [
        queries.readmission_risk_model,
        queries.claim_denial_model,
        queries.encounter_volume_forecast,
    ],
)
def test_edge_case_rows_get_valid_predictions(spark, awkward_dir, query):
    predictions = query(spark, awkward_dir).toPandas().iloc[:, -1]
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_discharge_features_do_not_leak_future_encounters(spark, awkward_dir):
    source = dict(read_source(spark, awkward_dir))
    cutoff = F.lit("2024-03-11").cast("timestamp_ntz")
    truncated_source = source | {
        "encounters": source["encounters"].where(F.col("encounter_date") <= cutoff)
    }
    full_features, truncated_features = (
        collect_sorted_rows(
            stays.build_discharge_features(tables)
            .where(F.col("discharge_date") <= cutoff)
            .drop("readmitted")
        )
        for tables in (source, truncated_source)
    )
    assert full_features and full_features == truncated_features


def test_charge_outliers_are_relative_to_encounter_type(spark):
    encounters = [(n, 1, None, "Inpatient" if n % 2 else None) for n in range(400)]
    billing = [
        (n, n, str((5000 if n % 2 else 50) * (10 + n % 7) // 10)) for n in range(400)
    ]
    anomalous_claims = [
        (900, 0, "6500"),
        (901, 1, "65"),
        (902, 1, "-6500"),
        (903, 1),
        (904, None, "1"),
    ]
    source = make_source_tables(
        spark, {"encounters": encounters, "billing": billing + anomalous_claims}
    )
    features_df = claims.build_charge_features(source)
    outliers_df = claims.find_charge_outliers(
        claims.train_expected_charge(features_df), features_df
    )
    assert collect_sorted_rows(
        outliers_df.select("billing_id", F.col("deviation") > 0)
    ) == [
        (900, True),
        (901, False),
    ]


def test_unseen_diagnoses_fall_back_to_most_common_procedures(spark):
    source = make_source_tables(
        spark,
        {
            "diagnosis_codes": [(1,), (2,)],
            "procedure_codes": [(7,), (8,), (9,)],
            "encounters": [(n, 1, 1, "ER", f"{2023 + n}-01-01") for n in range(3)],
            "encounter_diagnoses": [(1, 0, 1, 1), (2, 2, 2, None), (3, 2, 99, 1)],
            "encounter_procedures": [
                (1, 0, 7),
                (2, 1, 7),
                (3, 1, 8),
                (4, 2, 8),
                (5, 2, 9),
            ],
        },
    )
    rules = suggestions.train_procedure_rules(source, date(2025, 1, 1))
    holdout_df = source["encounters"].where("encounter_id = 2")
    suggestions_df = suggestions.suggest_procedures(rules, holdout_df, source)
    assert collect_sorted_rows(suggestions_df) == [(2, 1, 7, False), (2, 2, 8, True)]


def test_forecast_learns_weekly_seasonality_and_predicts_zero_for_idle_departments(
    spark,
):
    days = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(420)]
    start_times = [day for day in days for _ in range(1 if day.weekday() >= 5 else 6)]
    encounters = [
        (n, 1, 1, "ER", start, None, 1) for n, start in enumerate([*start_times, None])
    ]
    source = make_source_tables(
        spark, {"departments": [(1,), (2,)], "encounters": encounters}
    )
    rows = forecast.encounter_volume_forecast(
        source, days[0].date(), days[-8].date(), days[-1].date()
    ).collect()
    assert len(rows) == 14
    assert all(
        row.forecast == pytest.approx(row.actual_encounters, abs=0.1) for row in rows
    )


def test_fit_warns_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear, "MOST_ITERATIONS", 1)
    train_df = spark.range(90).selectExpr(
        "string(id % 9) AS kind", "id % 9 < id % 7 AS outcome"
    )
    with pytest.warns(linear.ConvergenceError):
        linear.fit_classifier(train_df, "outcome", ["kind"], penalty=1.0)


def test_empty_training_set_raises(spark):
    with pytest.raises(ValueError, match="nothing to train on"):
        claims.train_claim_denial(
            claims.build_submission_features(make_source_tables(spark, {})), date.max
        )


def test_zero_variance_training_data_yields_predictions(spark):
    source = make_source_tables(
        spark,
        {
            "departments": [(1,)],
            "encounters": [(1, 1, 1, "Inpatient", "2024-01-01", "2024-01-03", 1)],
            "billing": [(1, 1, None, None, "2024-01-05", "Paid")],
        },
    )
    cutoff = date(2025, 1, 1)
    claim_df = claims.build_submission_features(source)
    stay_df = stays.build_admission_features(source)
    risk_df = claims.score_claim_denial(
        claims.train_claim_denial(claim_df, cutoff), claim_df
    )
    stay_length_df = stays.score_length_of_stay(
        stays.train_length_of_stay(stay_df, cutoff), stay_df
    )
    forecast_df = forecast.encounter_volume_forecast(
        source, cutoff, date(2025, 3, 1), date(2025, 3, 2)
    )
    predictions = [df.first()[-1] for df in (risk_df, stay_length_df, forecast_df)]
    assert predictions == pytest.approx([0, 2, 0])
