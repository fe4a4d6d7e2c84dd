"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.functions.logic import null_safe_equal


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).limit(0).select(*null_cols)


def collect_scalar(df: DataFrame, aggregate: Column) -> Any:
    """Compute a global aggregate and return it as a Python value."""
    return df.agg(aggregate).first()[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def exclude_existing(
    df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Drop the rows that match ``existing_df`` on ``columns``, using a null-safe anti join."""
    return df.alias("new").join(
        existing_df.alias("stored"),
        null_safe_equal("new", "stored", columns),
        "left_anti",
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Hot keys are reduced before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by ``order_by``. Hot keys are reduced before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    columns = df.columns
    non_key_values = F.struct(*[name for name in columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(non_key_values, F.struct(*order_by)).alias("picked")
    )
    return deduplicated.select(
        *[name if name in keys else f"picked.{name}" for name in columns]
    )
