"""Shared similarity join helpers: exact deduplication, tiling and connected components.

Rows are compared only within a bucket. A large bucket is split into blocks, and each pair of blocks
forms a tile of bounded size that any task can process. Tiles emit per-row summaries, so matching
pairs are never materialised as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.arrays import (
    columns_to_numpy,
    lengths_to_offsets,
    ragged_indices,
    run_start_mask,
)
from wardstar.llm.frames import stored, with_group_stats, join_lookup
from wardstar.llm.tasks import Columns
from wardstar.operators.graph import connected_components

TILE = ("bucket", "probe_block", "member_block")
LINK_SUMMARY = "node bigint, links bigint, root bigint"

# Upper bound on the average number of rows on each side of a tile.
BLOCK_ROWS = 1024

_PAIRS_AT_ONCE = 2**16


def with_exact_duplicate_stats(
    nodes: DataFrame, content_col: str, row_id: str
) -> DataFrame:
    """Add the ``original`` node, ``copies`` and ``lowest_id`` of each group of exact duplicates."""
    stats = {
        "original": (F.min, "node"),
        "copies": (F.count, "node"),
        "lowest_id": (F.min, row_id),
    }
    return with_group_stats(nodes, [content_col], "node", **stats)


def assign_tiles(entries: DataFrame, weight: Column | None = None) -> DataFrame:
    """Replicate entries so that each probe-member pair in a bucket appears in exactly one tile.

    Args:
        entries: Narrow rows with ``bucket``, ``node``, ``is_probe`` and ``is_member``. In the
            result, the last two give the row's role in that tile.
        weight: The number of rows an entry counts as when sizing blocks. Defaults to 1.
    """
    weight = F.lit(1) if weight is None else weight
    sized_df = with_group_stats(
        entries,
        ["bucket"],
        "node",
        having="entries > 1 AND probes > 0 AND members > 0",
        entries=(F.sum, F.lit(1)),
        probes=(F.sum, F.when(F.col("is_probe"), weight)),
        members=(F.sum, F.when(F.col("is_member"), weight)),
    )

    def assign_blocks(size_col: str) -> tuple[Column, Column]:
        num_blocks = F.ceil(F.col(size_col) / BLOCK_ROWS)
        return F.pmod(F.hash("node"), num_blocks), F.sequence(F.lit(0), num_blocks - 1)

    def make_tile(probe_block: Column, member_block: Column) -> Column:
        return F.struct(
            probe_block.alias("probe_block"), member_block.alias("member_block")
        )

    probe_block, probe_blocks = assign_blocks("probes")
    member_block, member_blocks = assign_blocks("members")
    probe_tiles = F.transform(
        member_blocks, lambda block: make_tile(probe_block, block)
    )
    member_tiles = F.transform(
        probe_blocks, lambda block: make_tile(block, member_block)
    )
    entry_tiles = F.array_union(
        F.when(F.col("is_probe"), probe_tiles).otherwise(F.array()),
        F.when(F.col("is_member"), member_tiles).otherwise(F.array()),
    )
    role_cols = {
        "is_probe": F.col("is_probe") & (F.col("probe_block") == probe_block),
        "is_member": F.col("is_member") & (F.col("member_block") == member_block),
    }
    tiled_df = sized_df.select("*", F.inline(entry_tiles)).withColumns(role_cols)
    return tiled_df.drop("entries", "probes", "members")


def iter_tile_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's probe-member pairs, in chunks of bounded size."""
    probes, members = map(
        np.flatnonzero, columns_to_numpy(batch, "is_probe", "is_member")
    )
    tile_idx = np.searchsorted(offsets, probes, "right") - 1
    member_offsets = np.searchsorted(members, offsets)
    member_starts = member_offsets[tile_idx]
    pair_counts = np.diff(member_offsets)[tile_idx]
    splits = np.flatnonzero(
        run_start_mask(lengths_to_offsets(pair_counts)[:-1] // _PAIRS_AT_ONCE)
    )
    for chunk in np.split(np.arange(len(probes)), splits[1:]):
        probe_idx, member_idx = ragged_indices(pair_counts[chunk])
        yield probes[chunk][probe_idx], members[
            member_starts[chunk][probe_idx] + member_idx
        ]


class UnionFind:
    """Disjoint sets of a batch's rows. ``roots`` maps each row to the lowest index in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def summarize_links(
    batch: pa.RecordBatch, links: Iterator[tuple[np.ndarray, np.ndarray]]
) -> Columns:
    """Reduce the links among a batch's rows to per-row link counts and a spanning forest."""
    nodes, copies = columns_to_numpy(batch, "node", "copies")
    counts = np.zeros(len(batch), np.int64)
    forest = UnionFind(len(batch))
    for left, right in links:
        np.add.at(counts, left, copies[right])
        np.add.at(counts, right, copies[left])
        forest.join(left, right)
    linked = np.flatnonzero(counts)
    return nodes[linked], counts[linked], nodes[forest.roots[linked]]


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, defaulting to the node itself if none is listed."""
    joined_df = nodes.join(components, "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def with_component_id(nodes: DataFrame, row_id: str) -> DataFrame:
    """Add each ``component``'s lowest id as ``component_id``, and flag that row as ``kept``."""
    labelled_df = with_group_stats(
        nodes, ["component"], "node", component_id=(F.min, row_id)
    )
    return _with_kept_flag(labelled_df, row_id)


def with_link_stats(nodes: DataFrame, summaries: DataFrame, row_id: str) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` from the links between deduplicated rows.

    Args:
        nodes: All rows, as returned by ``with_exact_duplicate_stats``. Exact duplicates count as
            linked to each other.
        summaries: The output of ``summarize_links``.
    """
    summaries = stored(summaries)
    components = connected_components(
        summaries.select("node", "root").toDF("src", "dst")
    )
    link_counts_df = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    distinct_df = nodes.filter("node = original").select("node", "copies", "lowest_id")
    clustered_df = with_component(distinct_df, components).join(
        link_counts_df, "node", "left"
    )
    stats_df = with_group_stats(
        stored(clustered_df), ["component"], "node", component_id=(F.min, "lowest_id")
    ).selectExpr(
        "node AS original", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
    )
    return _with_kept_flag(join_lookup(nodes, stats_df, ["original"], "node"), row_id)


def _with_kept_flag(named: DataFrame, row_id: str) -> DataFrame:
    return named.withColumn("kept", F.col(row_id).eqNullSafe(F.col("component_id")))
