"""Joins that avoid shuffling a large table.

They only broadcast a fixed-size bitmap or a table whose row count has just been checked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.operators.skew import hot_keys, salted_join
from wardstar.sources.scratch import materialize

# Broadcast threshold in rows. With an id and a short string per row, this is tens of megabytes.
BROADCAST_ROWS = 1_000_000

# 2^28 bits, which gives a 4% false positive rate for ten million keys.
_BITMAP_WORDS = 2**22

# Words allowed per broadcast row, which caps an exact bitmap at roughly _BITMAP_WORDS.
_WORDS_PER_ROW = 4

# Up to this many keys, broadcasting them directly is faster than building a bitmap.
_FEW_KEYS = 2**15

WORD = "_word"

ID_RANGE = "id_range"
_RANGE_BITS, _RANGES = 16, 1_024


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Drop most rows whose ``on`` value is not in ``keys_df``, without shuffling ``df``.

    The keys are mapped to a bounded bitmap that can be broadcast regardless of their count. Bit
    collisions cause false positives, so this is only an optimization ahead of an exact join.
    """
    return _join_bitmap(df, keys_df, on, "left_semi")


def semi_join_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep exactly the rows whose ``on`` is in ``keys_df``, prefiltering to reduce the shuffle."""
    return (
        prefilter_by_keys(df, keys_df, on)
        .join(keys_df, on, "left_semi")
        .select(*df.columns)
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Drop exactly the rows whose ``on`` is in ``keys_df``, which must be cheap to count.

    Large id sets are broadcast as an exact bitmap, so ``df`` is still scanned only once. If that
    is also too large, only the rows that match an approximate bitmap are shuffled.
    """
    keys_df = keys_df.select(on)
    size = keys_df.count()
    if size > _FEW_KEYS and (bitmap := build_id_bitmap(keys_df, on, size)) is not None:
        return df.join(bitmap, bitmap_contains(on), "left_anti")
    if size <= BROADCAST_ROWS:
        return df.join(F.broadcast(keys_df), on, "left_anti").select(*df.columns)
    false_positives = prefilter_by_keys(df, keys_df, on).join(keys_df, on, "left_anti")
    return _join_bitmap(df, keys_df, on, "left_anti").unionByName(false_positives)


def build_id_bitmap(keys_df: DataFrame, on: str, size: int) -> DataFrame | None:
    """Encode ``size`` ids as an exact broadcast bitmap, to be joined on ``bitmap_contains``.

    The bitmap has one row per 64-bit word. Returns None if the ids are not integers or span too
    many words to broadcast.
    """
    if dict(keys_df.dtypes)[on] not in ("int", "bigint"):
        return None
    keys_by_word = keys_df.groupBy(bitmap_word_index(F.col(on)).alias(WORD))
    bitmap = keys_by_word.agg(F.bit_or(bitmap_bit_mask(F.col(on))).alias("_bits"))
    max_words = _WORDS_PER_ROW * BROADCAST_ROWS
    return (
        F.broadcast(bitmap)
        if size <= max_words or bitmap.count() <= max_words
        else None
    )


def bitmap_contains(on: str) -> Column:
    """Return the join condition for ``build_id_bitmap``. Each id matches at most one word."""
    is_set = F.col("_bits").bitwiseAND(bitmap_bit_mask(F.col(on))) != 0
    return (bitmap_word_index(F.col(on)) == F.col(WORD)) & is_set


def bitmap_word_index(value: Column) -> Column:
    """Return the index of the 64-bit bitmap word that contains an integer's bit."""
    return F.shiftright(value.cast("bigint"), 6)


def bitmap_bit_mask(value: Column) -> Column:
    """Return the mask that selects an integer's bit within its word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )


def join_static(
    stream_df: DataFrame, static_df: DataFrame, on: str, row_id: str, history: DataFrame
) -> DataFrame:
    """Inner-join a stream to a narrow lookup table that is materialized once for all batches.

    Spark does not split skewed joins in a stateful stream. If the table is too large to broadcast,
    the hot keys found in the stream's ``history`` are therefore salted by ``row_id``.
    """
    static_df = materialize(static_df)
    if static_df.count() <= BROADCAST_ROWS:
        return stream_df.join(F.broadcast(static_df), on)
    return salted_join(stream_df, static_df, on, hot_keys(history, on), by=row_id)


def with_id_range(df: DataFrame, on: str) -> DataFrame:
    """Add the id range partition column, assigning blocks of consecutive ids round-robin."""
    block_index = F.shiftright(F.col(on), _RANGE_BITS)
    return df.withColumn(ID_RANGE, F.pmod(block_index, F.lit(_RANGES)).cast("int"))


def prune_id_ranges(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Prune a table partitioned by id range to the partitions that can contain the keys."""
    partitions = with_id_range(keys_df, on).select(ID_RANGE).distinct().collect()
    return df.filter(F.col(ID_RANGE).isin([row[ID_RANGE] for row in partitions])).drop(
        ID_RANGE
    )


def _join_bitmap(df: DataFrame, keys_df: DataFrame, on: str, how: str) -> DataFrame:
    # Bigint ids are not hashed, so consecutive ids share a word and the bitmap stays small.
    value = F.col(on) if dict(keys_df.dtypes)[on] == "bigint" else F.xxhash64(on)
    word_index = F.pmod(bitmap_word_index(value), F.lit(_BITMAP_WORDS))
    mask = bitmap_bit_mask(value)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, how)
