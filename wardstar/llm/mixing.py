"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

The budget is split into fixed-size blocks of tokens, where a token is a word. Blocks are allocated
to sources by the highest-quotient method, then to each source's shards in the same way. A shard's
documents are concatenated in a seeded order. Its quota is filled with full passes over the shard,
and the remainder with a contiguous range of blocks from a seeded offset, so at most two documents
per shard are truncated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.numbers import zero_if_null
from wardstar.llm.frames import restore_input_columns, nest_input_columns, join_lookup
from wardstar.llm.words import WHITE_SPACE, WORD_PATTERN


@dataclass(frozen=True)
class MixConfig:
    """Token budget and sampling granularity for a data mix.

    Attributes:
        budget: Size of the mix, as a multiple of the total corpus size.
        max_repeats: Maximum number of times any word of a document may be sampled.
        block_tokens: Tokens per block. A source misses its target by about one block per shard.
        shard_rows: Average number of documents per shard; each shard is sorted by a single task.
        seed: Random seed for shard assignment, order within shards and each shard's start block.
    """

    budget: float = 1.0
    max_repeats: int = 1
    block_tokens: int = 16
    shard_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_repeats, self.block_tokens, self.shard_rows) < 1
        ):
            raise ValueError(
                "The budget must not be negative, and the other sizes at least 1"
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = docs.select("source").distinct()
    return sources.withColumn(
        "weight", F.lit(list(weight_cycle))[source_index % len(weight_cycle)]
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replace ``text`` with ``size``, ``source_size``, ``target`` and ``taken`` (words sampled).

    Targets are proportional to the weights. A source's shortfall is redistributed to the others by
    weight. Null is treated as a regular source, and duplicate rows count as separate documents.
    The plan depends only on ids, texts, sources and the seed.

    Args:
        weights: A ``weight`` per ``source``. Sources without a positive weight are not sampled.
    """
    rows = _prepare_documents(docs, config).withColumn(
        "row", F.col("row").dropFields("text")
    )
    return restore_input_columns(
        _plan_rows(rows, weights, config), "size", "source_size", "target", "taken"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix, with one row per full copy of a document and one for any partial copy.

    In a partial copy, ``text`` contains only the sampled words. Texts with no words are dropped.
    """
    is_full_copy = F.col("extra") == F.col("size")
    spaced_words = F.regexp_extract_all(
        "row.text", F.lit(f"{WORD_PATTERN}[{WHITE_SPACE}]*"), 0
    )
    partial_text = F.array_join(
        F.slice(spaced_words, F.col("skipped") + 1, F.col("extra")), ""
    )
    num_copies = F.col("passes") + (F.col("extra") > 0).cast("int")
    sampled = _plan_rows(_prepare_documents(docs, config), weights, config).filter(
        "taken > 0"
    )
    exploded = sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), num_copies)))
    text = F.when((F.col("copy") <= F.col("passes")) | is_full_copy, F.col("row.text"))
    return restore_input_columns(
        exploded.withColumn("text", text.otherwise(partial_text)), "text"
    )


def apportion_sainte_lague(
    parties: DataFrame,
    group_cols: Sequence[str],
    party_col: str,
    votes: Column,
    seats: Column,
) -> DataFrame:
    """Add each party's seat count as ``quota``, ranking the quotients votes / 1, / 3, / 5, etc.

    The full quotient table is never built. Rounding changes a party's seats by at most one half,
    which bounds the common divisor, so only the seats between the bounds are ranked: about one per
    party. Ties are broken by ascending ``party_col``.

    Args:
        group_cols: Columns that identify each independent apportionment.
        seats: Total number of seats to allocate in the row's group.
    """
    group_window = Window.partitionBy(*group_cols)
    share = zero_if_null(F.try_divide(votes, F.sum(votes).over(group_window)))
    slack = F.count("*").over(group_window) / 2 + 1
    bounds = {
        "_sure": F.greatest(F.floor(share * (seats - slack) + 0.5), F.lit(0)),
        "_most": F.floor(share * (seats + slack) + 0.5),
    }
    quotient = votes / (2 * F.col("_held") + 1)
    rank = F.row_number().over(group_window.orderBy(quotient.desc(), party_col))
    return (
        parties.withColumns(bounds)
        .withColumn("_open", seats - F.sum("_sure").over(group_window))
        .withColumn("_held", F.explode(F.sequence("_sure", "_most")))
        .withColumn("_wins", (rank <= F.col("_open")) & (votes > 0))
        .groupBy(*parties.columns)
        .agg((F.min("_sure") + F.count_if("_wins")).alias("quota"))
    )


def _prepare_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    return nest_input_columns(
        docs,
        origin=F.struct("source"),
        size=zero_if_null(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("bigint"),
        ticket=F.xxhash64(F.lit(config.seed), "doc_id", "text"),
    )


def _plan_rows(rows: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Add each row's full ``passes`` and the ``extra`` words sampled from offset ``skipped``."""
    shard_counts = rows.groupBy("origin").agg(
        F.ceil(F.count("*") / config.shard_rows).alias("shards")
    )
    rows = join_lookup(rows, shard_counts, ["origin"], "ticket")
    rows = rows.withColumn("shard", F.pmod("ticket", "shards"))
    shards = rows.groupBy("origin", "shard").agg(F.sum("size").alias("shard_size"))
    rows = join_lookup(
        rows, _plan_shards(shards, weights, config), ["origin", "shard"], "ticket"
    )

    shard_window = Window.partitionBy("origin", "shard").orderBy("ticket")
    end_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def count_words_before(offset_col: str) -> Column:
        return F.least(F.greatest(F.col(offset_col) - F.col("start"), F.lit(0)), "size")

    return (
        rows.withColumn("start", end_offset - F.col("size"))
        .withColumn("skipped", count_words_before("run_start"))
        .withColumn("extra", count_words_before("run_end") - F.col("skipped"))
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("extra"))
    )


def _plan_shards(shards: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Split each shard's quota into full ``passes`` and a word range for the remainder."""
    source_sizes = shards.groupBy("origin").agg(
        F.sum("shard_size").alias("source_size")
    )
    sources = _with_targets(source_sizes, weights, config)
    sources = apportion_sainte_lague(
        sources, [], "origin", F.col("target"), F.col("blocks")
    )
    shards = shards.join(sources.withColumnRenamed("quota", "source_quota"), "origin")
    size = F.col("shard_size")
    quotas = apportion_sainte_lague(
        shards, ["origin"], "shard", size, F.col("source_quota")
    )

    # An exhausted source also contributes the partial block at the end of each shard.
    is_exhausted = F.col("target") >= config.max_repeats * F.col("source_size")
    quota_tokens = F.when(~is_exhausted, F.col("quota") * config.block_tokens)
    tokens = F.least(quota_tokens, config.max_repeats * size)
    remainder = tokens % F.greatest(size, F.lit(1))
    num_starts = F.floor((size - remainder) / config.block_tokens) + 1
    run_start = (
        F.pmod(F.xxhash64(F.lit(config.seed), "origin", "shard"), num_starts)
        * config.block_tokens
    )
    plan_cols = {
        "passes": F.floor(tokens / F.greatest(size, F.lit(1))),
        "run_start": run_start,
        "run_end": run_start + remainder,
    }
    return quotas.withColumns(plan_cols).select(
        "origin", "shard", "source_size", "target", *plan_cols
    )


def _with_targets(
    source_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's ``target`` and the total number of ``blocks`` in the mix.

    Uses water-filling: sources saturate in ascending order of capacity per unit weight. Each prefix
    of saturated sources implies a level for the rest, and redistribution converges to the highest
    of these levels.
    """
    by_source = weights.groupBy(F.struct("source").alias("origin"))
    weights = by_source.agg(F.sum("weight").alias("weight"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = config.max_repeats * F.col("source_size")
    global_window = Window.partitionBy()
    asc_window = global_window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "origin"
    )
    saturated_tokens = zero_if_null(
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = global_window.orderBy(
        F.try_divide(capacity, weight).desc_nulls_first(), F.desc("origin")
    )
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = config.budget * F.sum("source_size").over(global_window)
    return (
        source_sizes.join(weights, "origin", "left")
        .withColumn(
            "level",
            zero_if_null(F.try_divide(budget - saturated_tokens, remaining_weight)),
        )
        .withColumn(
            "target", F.least(weight * F.max("level").over(global_window), capacity)
        )
        .withColumn(
            "total",
            F.least(budget, F.sum(capacity * F.sign(weight)).over(global_window)),
        )
        .withColumn("blocks", F.round(F.col("total") / config.block_tokens))
        .select("origin", "source_size", "target", "blocks")
    )
