"""Boundary-value tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from wardstar.functions import clinical, dates, numbers


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def timestamp_lit(text):
    return F.lit(text).cast("timestamp_ntz")


def test_age_group_bounds_are_inclusive_and_null_maps_to_oldest_group(evaluate):
    ages = (-1, 17, 18, 35, 36, 55, 56, 70, 71, None)
    groups = evaluate(*[clinical.age_group(F.lit(age).cast("int")) for age in ages])
    assert " ".join(groups) == "0-17 0-17 18-35 18-35 36-55 36-55 56-70 56-70 70+ 70+"


@pytest.mark.parametrize(
    ("born", "today", "age"),
    [
        (date(2000, 2, 29), date(2018, 2, 28), 17),
        (date(2000, 2, 29), date(2018, 3, 1), 18),
        (date(2026, 12, 30), date(2025, 12, 31), 0),
        (date(2026, 12, 31), date(2025, 12, 31), -1),
    ],
)
def test_age_is_completed_years_truncated_toward_zero(evaluate, born, today, age):
    assert evaluate(clinical.age_years(F.lit(born), today)) == (age,)


def test_length_of_stay_counts_midnights(evaluate):
    admission = timestamp_lit("2024-01-10 23:00")
    discharges = ("2024-01-10 23:59", "2024-01-11 01:00", "2024-01-08 08:00", None)
    assert evaluate(
        *[
            clinical.length_of_stay(admission, timestamp_lit(discharge))
            for discharge in discharges
        ]
    ) == (
        0,
        1,
        -2,
        None,
    )


def test_full_name_is_null_if_any_part_is_null(evaluate):
    names = [
        clinical.provider_full_name(F.lit("A "), F.lit(""), F.lit(credential))
        for credential in ("MD", None)
    ]
    assert evaluate(*names) == ("A   MD", None)


def test_calendar_attributes(evaluate):
    day = F.lit(date(2021, 1, 3))
    parts = dates.date_parts(day) | dates.date_names(day) | dates.week_parts(day)
    assert evaluate(*parts.values()) == (
        2021,
        1,
        1,
        3,
        "January",
        "Sunday",
        7,
        53,
        True,
    )
    assert evaluate(dates.date_key(day), dates.month_label(day)) == (
        20210103,
        "2021-01",
    )


def test_add_days_ignores_session_time_zone_dst_gap(evaluate):
    dst_gap_timestamp = timestamp_lit("2024-03-10 02:30")
    assert evaluate(dates.add_days(dst_gap_timestamp, 30)) == (
        datetime(2024, 4, 9, 2, 30),
    )


def test_percentages_round_half_up_exactly(evaluate):
    rates = [
        numbers.percent(F.lit(part), F.lit(total))
        for part, total in ((23, 160), (0, 0))
    ]
    assert evaluate(*rates) == (Decimal("14.38"), None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_raises_on_overflow_regardless_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    total = numbers.checked_cast(F.col("id") + 10**10, numbers.AMOUNT_TYPE, "total")
    with pytest.raises(SparkRuntimeException, match="total does not fit"):
        session.range(1).select(total).collect()
