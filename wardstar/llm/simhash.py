"""SimHash fingerprints (Charikar, 2002) and all-pairs search within a Hamming radius.

The search splits the bits into blocks. Fingerprints that differ in at most r bits match in all but
r blocks, so one table per combination of matching blocks finds every such pair (Manku, Jain and Das
Sarma, 2007). Each table is a group-by on its blocks, equivalent to sorting permuted copies.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.arrays import columns_to_numpy, mix_bits
from wardstar.llm.frames import (
    with_node_id,
    restore_input_columns,
    nest_input_columns,
    stored,
)
from wardstar.llm.links import (
    LINK_SUMMARY,
    TILE,
    summarize_links,
    iter_tile_pairs,
    assign_tiles,
    with_link_stats,
    with_exact_duplicate_stats,
)
from wardstar.llm.tasks import Columns, make_arrow_udf, map_groups
from wardstar.llm.words import Words

BITS = 128

# Lookup table from each byte value to the +1 or -1 vote of each of its bits.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1

# Tables are added until a bucket holds at most about 2^5 unrelated fingerprints.
_BUCKET_BITS = 5
_MOST_TABLES = 512

_TEXTS_AT_ONCE = 2**11


def with_fingerprint(
    docs_df: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    term_words: int = 2,
) -> DataFrame:
    """Add the 128-bit SimHash fingerprint of a text column as 32 hexadecimal digits.

    Terms are shingles of ``term_words`` words, with ASCII letters lowercased. Each term is weighted
    by 1 + log(count), so a fingerprint depends only on its own text and is comparable across runs.
    Text that is null or has no words gets an all-zero fingerprint.
    """
    fingerprint_udf = make_arrow_udf(
        partial(_compute_fingerprints, term_words), "binary"
    )
    return docs_df.withColumn(name, F.lower(F.hex(fingerprint_udf(text))))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints. Unrelated texts score about 0.5."""
    halves = zip(_split_fingerprint(left), _split_fingerprint(right), strict=True)
    return 1 - sum(F.bit_count(a.bitwiseXOR(b)) for a, b in halves) / BITS


def with_neighbours(docs_df: DataFrame, radius: int = 6) -> DataFrame:
    """Link all rows whose ``fingerprint`` values are within Hamming distance ``radius``.

    Adds ``n_links``, ``component_id`` (the lowest ``doc_id`` in the row's connected component) and
    ``kept`` (whether the row has that id). Null fingerprints count as all zeros. The result is exact.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must lie between 0 and {BITS - 1}")
    high, low = _split_fingerprint(F.coalesce("fingerprint", F.lit("0" * (BITS // 4))))
    bits = F.struct(high.alias("high"), low.alias("low"))
    nested_df = with_node_id(nest_input_columns(docs_df, id=F.col("doc_id"), bits=bits))
    nodes_df = stored(with_exact_duplicate_stats(nested_df, "bits", "id"))
    distinct_df = nodes_df.filter("node = original").select("node", "copies", "bits.*")

    masks = table_masks(radius, distinct_df.count())
    buckets = F.transform(
        F.lit(masks.tolist()),
        lambda mask, table: F.xxhash64(
            table, F.col("high").bitwiseAND(mask[0]), F.col("low").bitwiseAND(mask[1])
        ),
    )
    entries_df = distinct_df.select("*", F.posexplode(buckets).alias("table", "bucket"))
    tiled_df = assign_tiles(
        entries_df.withColumns({"is_probe": F.lit(True), "is_member": F.lit(True)})
    )

    def compare_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        yield summarize_links(
            batch, _links(batch, offsets, masks.view(np.uint64), radius)
        )

    linked_df = with_link_stats(
        nodes_df, map_groups(tiled_df, TILE, compare_tiles, LINK_SUMMARY), "id"
    )
    return restore_input_columns(linked_df, "n_links", "component_id", "kept")


def table_masks(radius: int, fingerprints: int) -> np.ndarray:
    """Return the bit mask of each table's grouping key, as two signed 64-bit halves.

    Larger inputs use more, smaller blocks. This affects the cost but never which pairs are found.
    """
    n_blocks = radius + 1
    while (
        BITS * (n_blocks - radius) / n_blocks < fingerprints.bit_length() - _BUCKET_BITS
        and math.comb(n_blocks + 1, radius) <= _MOST_TABLES
    ):
        n_blocks += 1
    bit_to_block = np.arange(BITS) * n_blocks // BITS
    masks = [
        np.isin(bit_to_block, blocks)
        for blocks in combinations(range(n_blocks), n_blocks - radius)
    ]
    return np.packbits(masks, axis=1).view(">i8").astype(np.int64)


def _split_fingerprint(fingerprint: Column) -> list[Column]:
    hex_halves = [F.substring(fingerprint, start, 16) for start in (1, 17)]
    return [F.conv(half, 16, -10).cast("bigint") for half in hex_halves]


def _compute_fingerprints(term_words: int, texts: pa.Array) -> list[bytes]:
    fingerprints = []
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        batch = texts[start : start + _TEXTS_AT_ONCE]
        terms, counts, offsets = Words.of(batch).distinct_shingles(term_words)
        # Integer weights sum exactly, so identical texts get identical votes in any batch.
        weights = np.rint(16 * (1 + np.log(counts)))
        row_offset = 256 * np.repeat(np.arange(len(batch)), np.diff(offsets))
        hashes = np.column_stack([terms, mix_bits(terms)]).astype("<u8").view(np.uint8)
        histograms = (
            np.bincount(row_offset + byte, weights, 256 * len(batch))
            for byte in hashes.T
        )
        votes = np.hstack(
            [histogram.reshape(-1, 256) @ _VOTES for histogram in histograms]
        )
        fingerprints += map(bytes, np.packbits(votes > 0, axis=1))
    return fingerprints


def _links(
    batch: pa.RecordBatch, offsets: np.ndarray, masks: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair within the radius exactly once, from the first table where its keys match."""
    node, table = columns_to_numpy(batch, "node", "table")
    high, low = (
        half.view(np.uint64) for half in columns_to_numpy(batch, "high", "low")
    )
    for left, right in iter_tile_pairs(batch, offsets):
        diff_bits = high[left] ^ high[right], low[left] ^ low[right]
        is_near = (sum(map(np.bitwise_count, diff_bits)) <= radius) & (
            node[left] < node[right]
        )
        left, right = left[is_near], right[is_near]
        masked = [half[is_near, None] & mask for half, mask in zip(diff_bits, masks.T)]
        is_first_match = ((masked[0] | masked[1]) == 0).argmax(axis=1) == table[left]
        yield left[is_first_match], right[is_first_match]
