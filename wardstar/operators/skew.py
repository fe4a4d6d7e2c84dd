"""Handle data skew by detecting hot keys and distributing their rows across tasks."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.logic import null_safe_isin

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 5_000

# Maximum number of hot keys. Any key ranked lower holds less than 0.1% of the rows.
_MOST_HOT_KEYS = 1_000

# Minimum number of occurrences in the sample for a key to be classified as hot.
_SIGHTINGS = 25

# The salt count equals the number of shuffle partitions, clamped to these bounds.
_FEWEST_SALTS, _MOST_SALTS = 32, 1_024

SALT = "_salt"


def hot_keys(rows: DataFrame, key: str) -> list:
    """Detect hot keys by sampling. A missed key affects performance but never correctness."""
    fraction = min(1.0, _SIGHTINGS / HOT_KEY_ROWS)
    sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    frequent = sample_counts.filter(F.col("count") >= fraction * HOT_KEY_ROWS)
    return [row[key] for row in frequent.orderBy(F.desc("count")).take(_MOST_HOT_KEYS)]


def repartition_hot_keys(
    rows: DataFrame, key: str, hot: Collection, by: str
) -> DataFrame:
    """Repartition hot-key rows on the ``by`` column without shuffling the other rows."""
    if not hot:
        return rows
    is_hot = null_safe_isin(key, hot)
    return rows.filter(~is_hot).unionByName(rows.filter(is_hot).repartition(by))


def with_salt(rows: DataFrame, is_hot: Column, by: str) -> DataFrame:
    """Add a salt column, derived from the hash of ``by`` for hot keys and 0 otherwise."""
    return rows.withColumn(
        SALT, F.when(is_hot, F.pmod(F.hash(by), _salt_count(rows))).otherwise(0)
    )


def replicate_hot_keys(rows: DataFrame, is_hot: Column) -> DataFrame:
    """Replicate hot-key rows once for each salt value that ``with_salt`` can produce."""
    max_salt = F.when(is_hot, _salt_count(rows) - 1).otherwise(0)
    return rows.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    hot: Collection,
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted on the left using ``by`` and replicated on the right."""
    if not hot:
        return left.join(right, on, how)
    is_hot = null_safe_isin(on, hot)
    salted_left = with_salt(left, is_hot, by)
    return salted_left.join(replicate_hot_keys(right, is_hot), [on, SALT], how).drop(
        SALT
    )


def _salt_count(rows: DataFrame) -> Column:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.lit(min(max(num_partitions, _FEWEST_SALTS), _MOST_SALTS))
