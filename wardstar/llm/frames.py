"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.operators import joins
from wardstar.sources.scratch import materialize

DOCUMENT_KEY_TYPE = "struct<id: bigint, variant: int>"

# Replaces a null id in a document key, so that it sorts last.
NULL_ID_SENTINEL = 2**63 - 1

_MIN_SALTS = 128

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return a key that identifies a document even if its ``doc_id`` is null or not unique."""
    non_null_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return F.struct(non_null_id.alias("id"), F.hash("text").alias("variant"))


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in shared scratch storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_node_id(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id and materialise the result.

    The ids are nondeterministic, so results must not depend on which row gets which id.
    """
    return stored(df.withColumn("node", F.monotonically_increasing_id()))


def nest_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    return df.select(
        F.struct("*").alias("row"), *[c.alias(name) for name, c in working_cols.items()]
    )


def restore_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unnest the input columns and add the result columns, replacing any with the same name."""
    names = df.schema["row"].dataType.names
    input_cols = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return df.select(
        *(input_cols | {name: F.col(name) for name in result_cols}).values()
    )


def salt_column(df: DataFrame, row_id: Column | str) -> Column:
    """Hash ``row_id`` to a salt, using at least as many salts as there are shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(row_id), F.lit(max(num_partitions, _MIN_SALTS)))


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    having: str = "true",
    **stats: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, using a salted join to avoid skew from large groups.

    Args:
        df: The input, which should be cheap to scan twice.
        keys: Grouping columns, which must not contain nulls.
        row_id: The column to salt by. A group's aggregates are replicated to each of its salts.
        having: A filter on the aggregates. Rows of groups that fail it are dropped.
        stats: Maps each new column name to an aggregate function and its input.
    """
    salted_df = df.withColumn("_salt", salt_column(df, row_id))
    agg_exprs = [
        agg_func(value).alias(name) for name, (agg_func, value) in stats.items()
    ]
    grouped_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    stats_df = grouped_df.filter(having).withColumn("_salt", F.explode("_salt"))
    return salted_df.join(stats_df, [*keys, "_salt"]).select(*df.columns, *stats)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], row_id: Column | str
) -> DataFrame:
    """Inner-join a narrow lookup table that has one row per key.

    A small table is broadcast. A large one uses a salted join, with each lookup row replicated to
    the salts at which its key occurs.
    """
    lookup_df = stored(lookup_df)
    if lookup_df.count() <= joins.BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys))
    salted_df = df.withColumn("_salt", salt_column(df, row_id))
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"]).drop("_salt")
