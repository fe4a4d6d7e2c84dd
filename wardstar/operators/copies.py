"""Duplicate row detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.sources.scratch import materialize


def find_duplicates(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Return rows that share ``key_col`` with a lower id, adding the lowest id as ``original_id``.

    Duplicates are matched only to their original, never pairwise. The originals are materialized
    before the join so Spark can split skewed partitions when many rows share a key.
    """
    originals = (
        df.groupBy(key_col)
        .agg(F.min(id_col).alias("original_id"), F.count("*").alias("_holders"))
        .filter("_holders > 1")
        .drop("_holders")
    )
    matched = df.join(materialize(originals), key_col)
    return matched.filter(F.col(id_col) != F.col("original_id"))
