"""Helpers for building and combining boolean column expressions."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this gets predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in columns)


def null_safe_isin(column: str, values: Collection) -> Column:
    """Return whether the column is in ``values``, which may include None. Never returns null."""
    in_values = F.col(column).isin([value for value in values if value is not None])
    return (
        F.isnull(column) | in_values
        if None in values
        else F.isnotnull(column) & in_values
    )


def null_safe_equal(left: str, right: str, columns: Iterable[str]) -> Column:
    """Compare two aliased tables or structs on the given columns using null-safe equality."""
    return all_of(F.equal_null(f"{left}.{name}", f"{right}.{name}") for name in columns)


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
