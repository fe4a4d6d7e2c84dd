"""Exact arithmetic for monetary amounts and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types for a single claim or encounter amount, and for aggregated totals.
AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"


def zero_if_null(value: Column | str) -> Column:
    """Return the value, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return the exact decimal sum of the amounts, or 0 if all are null."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places.

    Uses decimal division because doubles would round 23 out of 160 to 14.37 instead of 14.38.
    """
    return F.round(
        F.try_divide(numerator.cast("decimal(19,0)") * 100, denominator), 2
    ).cast("decimal(5,2)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def checked_cast(value: Column, sql_type: str, label: str) -> Column:
    """Cast a value and fail the job on overflow or invalid input, regardless of ANSI mode."""
    cast_error = F.raise_error(f"A value of {label} does not fit {sql_type}")
    return F.coalesce(value.try_cast(sql_type), F.when(value.isNotNull(), cast_error))
