"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Documents whose signatures match in any band are candidates. Signatures are compared one batch of
hashes at a time, and a pair is pruned once the posterior probability that it meets the threshold
is negligible (Satuluri and Parthasarathy, 2012). Remaining pairs are verified on their full
shingle sets.

Only connected components are needed, so pairs that are already connected are never compared. The
first pass compares each document with one central candidate, which resolves a cluster of any size
in linear time. The second pass compares all candidates that are still in different components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.arrays import (
    columns_to_numpy,
    to_list_array,
    lengths_to_offsets,
    pack_rows,
    mix_bits,
    unpack_rows,
)
from wardstar.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    with_node_id,
    restore_input_columns,
    nest_input_columns,
    stored,
    with_group_stats,
)
from wardstar.llm.links import (
    TILE,
    with_component_id,
    iter_tile_pairs,
    assign_tiles,
    with_component,
    with_exact_duplicate_stats,
)
from wardstar.llm.tasks import Columns, map_groups, map_slices
from wardstar.llm.words import Words
from wardstar.operators.graph import connected_components
from wardstar.operators.joins import semi_join_keys, prefilter_by_keys, anti_join_keys

# Signatures store one byte per min-hash, so different min-hashes collide with probability 1/256.
_HASHES, _BATCH, _CHANCE = 288, 32, 1 / 256

# When sizing tiles, a document counts as one row per this many shingles.
_SHINGLES_PER_ROW = 512

_VERIFY_BATCH_SIZE = 128

_SKETCH_SCHEMA = f"doc_id bigint, key {DOCUMENT_KEY_TYPE}, n_shingles bigint, digest binary, signature binary"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and false-negative bound for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of two near-duplicates.
        shingle_words: Number of words per shingle.
        miss_probability: Upper bound on the probability of missing a pair exactly at the
            threshold. It is split evenly between banding and pruning.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The band count and width, using the widest bands that satisfy the miss probability."""
        for band_width in range(_BATCH, 0, -1):
            num_bands = math.log(self.miss_probability / 2) / math.log1p(
                -(self.threshold**band_width)
            )
            if math.ceil(num_bands) * band_width <= _HASHES:
                return math.ceil(num_bands), band_width
        raise ValueError("The threshold is too low for this miss probability")

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        Under a uniform prior, the posterior probability of a match rate of at least p, given m
        matches in n hashes, equals the probability of at most m successes in n + 1 trials at rate
        p. The bound is scaled by 1 - p so that it also limits false negatives among pairs exactly
        at the threshold.
        """
        rate = self.threshold + (1 - self.threshold) * _CHANCE
        bound = self.miss_probability / 2 * (1 - rate) * _BATCH / _HASHES

        def compute_min_matches(trials: int) -> int:
            binomial_pmf = (
                math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
                for m in range(trials)
            )
            return sum(posterior < bound for posterior in accumulate(binomial_pmf))

        return [
            compute_min_matches(num_hashes + 1)
            for num_hashes in range(_BATCH, _HASHES + 1, _BATCH)
        ]

    def is_met(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check Jaccard similarities against the threshold, using integers to avoid rounding."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return ratio.denominator * intersection_size >= ratio.numerator * union_size


def near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in the component, and rows with that id are kept. Shingles
    are compared by their 64-bit hashes. Texts with no words never match. A row with a null id is
    matched like any other, but is kept only if every id in its component is null.
    """
    labeled = with_component_id(_find_duplicate_components(docs, resemblance), "doc_id")
    return labeled.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the lowest id, nulls last.

    Texts with no words are all kept, but rows with the same id and text are still deduplicated.
    """
    nodes = _find_duplicate_components(docs, resemblance)
    duplicate_keys = stored(
        with_group_stats(nodes, ["component"], "node", first=(F.min, "key"))
        .groupBy("key")
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(F.col("key") == F.col("first")).alias("stays"),
        )
        .where("rows > 1 OR NOT stays")
    )
    keyed = nest_input_columns(docs, key=document_key())
    deduplicated = semi_join_keys(
        keyed, duplicate_keys.where("stays").select("key"), "key"
    ).dropDuplicates(["key"])
    return restore_input_columns(
        anti_join_keys(keyed, duplicate_keys, "key").unionByName(deduplicated)
    )


def _find_duplicate_components(
    docs: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    texts = docs.select("doc_id", document_key().alias("key"), "text")
    sketches = with_node_id(
        map_slices(texts, partial(_compute_sketches, resemblance), _SKETCH_SCHEMA)
    )
    non_empty = sketches.where("n_shingles > 0")
    exact_duplicates = with_exact_duplicate_stats(non_empty, "digest", "doc_id").where(
        "node != original"
    )
    exact_duplicates = stored(exact_duplicates.select("node", "original"))
    entries = stored(
        _build_bucket_entries(
            anti_join_keys(non_empty, exact_duplicates, "node"), resemblance
        )
    )

    def merge_components(known_links: DataFrame, candidates: DataFrame) -> DataFrame:
        links = _find_verified_links(stored(candidates), sketches, texts, resemblance)
        return connected_components(links.union(known_links))

    components = merge_components(exact_duplicates, _bucket_by_central_node(entries))
    components = merge_components(
        components,
        _filter_unresolved_buckets(stored(with_component(entries, components))),
    )
    return with_component(
        sketches.select("node", "doc_id", "key", "n_shingles"), components
    )


def _build_bucket_entries(sketches: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Return a row per node and shared LSH bucket; ``centrality`` sums the node's bucket sizes."""
    num_bands, band_width = resemblance.banding
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(num_bands - 1)),
        lambda band: F.xxhash64(
            band, F.substring("signature", band * band_width + 1, band_width)
        ),
    )
    entries = sketches.select("node", F.posexplode(buckets).alias("band", "bucket"))
    collisions = with_group_stats(
        entries, ["bucket"], "node", "size > 1", size=(F.sum, F.lit(1))
    )
    with_shingle_counts = collisions.join(sketches.select("node", "n_shingles"), "node")
    return with_shingle_counts.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("node"))
    )


def _bucket_by_central_node(entries: DataFrame) -> DataFrame:
    """Bucket each node with its most central candidate, which is that bucket's only probe."""
    with_centres = with_group_stats(
        entries,
        ["bucket"],
        "node",
        centre=(F.max, F.struct("centrality", "node", "n_shingles")),
    )
    node_centres = with_centres.groupBy("node", "n_shingles").agg(
        F.max("centre").alias("centre")
    )
    endpoints = F.array(
        F.struct("node", "n_shingles"), F.col("centre").dropFields("centrality")
    )
    pairs = node_centres.where("node != centre.node")
    star_buckets = pairs.select(
        F.col("centre.node").alias("bucket"), F.inline(endpoints)
    ).distinct()
    is_centre = F.col("node") == F.col("bucket")
    role_cols = {"is_probe": is_centre, "is_member": ~is_centre}
    return star_buckets.withColumns(
        role_cols | {"band": F.lit(0), "component": F.col("node")}
    )


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets spanning multiple components; nodes outside the most central one are probes."""
    unresolved = with_group_stats(
        entries,
        ["bucket"],
        "node",
        having="lowest < highest",
        lowest=(F.min, "component"),
        highest=(F.max, "component"),
        centre=(F.max, F.struct("centrality", "component")),
    )
    role_cols = {
        "is_probe": F.col("component") != F.col("centre.component"),
        "is_member": F.lit(True),
    }
    return unresolved.withColumns(role_cols).select(
        "bucket", "band", "node", "n_shingles", "component", *role_cols
    )


def _find_verified_links(
    candidates: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    resemblance: MinHashConfig,
) -> DataFrame:
    """Return verified edges between components.

    A text is shuffled only to tiles where at least one of its pairs passed the signature filter.
    """
    candidates = candidates.withColumn("probes_too", F.col("is_probe"))
    tiled = assign_tiles(
        candidates, weight=F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW)
    )
    with_signatures = tiled.join(sketches.select("node", "key", "signature"), "node")
    schema = (
        "bucket bigint, probe_block bigint, member_block bigint, "
        f"node bigint, component bigint, key {DOCUMENT_KEY_TYPE}, partners array<bigint>"
    )
    filtered = stored(
        map_groups(
            with_signatures, TILE, partial(_filter_candidates, resemblance), schema
        )
    )
    candidate_texts = prefilter_by_keys(
        texts.select("key", "text"), filtered, "key"
    ).dropDuplicates(["key"])
    verify = partial(_verify_candidates, resemblance)
    return map_groups(
        filtered.join(candidate_texts, "key"), TILE, verify, "src bigint, dst bigint"
    )


def _compute_sketches(resemblance: MinHashConfig, batch: pa.RecordBatch) -> Columns:
    shingles, _, offsets = Words.of(batch["text"]).distinct_shingles(
        resemblance.shingle_words
    )
    sizes = np.diff(offsets)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    multipliers = (
        mix_bits(np.arange(1, _HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = shingles.astype(np.uint32) | 1
    starts = offsets[:-1][sizes > 0]
    min_hashes = np.column_stack(
        [np.minimum.reduceat(values * m, starts) for m in multipliers]
    )
    signatures = np.zeros((len(batch), _HASHES), np.uint8)
    signatures[sizes > 0] = mix_bits(min_hashes.astype(np.uint64)) >> 56
    return batch["doc_id"], batch["key"], sizes, digests, pack_rows(signatures)


def _filter_candidates(
    resemblance: MinHashConfig, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Prune pairs by size and signature; yield the remaining rows with each probe's partners."""
    node, component, band, size = columns_to_numpy(
        batch, "node", "component", "band", "n_shingles"
    )
    (is_also_probe,) = columns_to_numpy(batch, "probes_too")
    signatures = unpack_rows(batch["signature"])
    hash_batches = [
        chunk.copy() for chunk in np.split(signatures, _HASHES // _BATCH, axis=1)
    ]
    num_bands, band_width = resemblance.banding
    banded = signatures[:, : num_bands * band_width].copy().view(f"V{band_width}")
    band_values = (
        np.unique(banded, return_inverse=True)[1].reshape(banded.shape).astype(np.int32)
    )
    candidate_pairs = []
    for left, right in iter_tile_pairs(batch, offsets):
        sizes = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
        keep = (component[left] != component[right]) & resemblance.is_met(*sizes)
        keep &= (node[left] < node[right]) | ~is_also_probe[right]
        left = left[keep]
        right = right[keep]
        match_counts = 0
        for hashes, min_matches in zip(
            hash_batches, resemblance.least_agreements, strict=True
        ):
            match_counts += _count_equal(
                hashes.take(left, axis=0), hashes.take(right, axis=0)
            )
            keep = match_counts >= min_matches
            left = left[keep]
            right = right[keep]
            match_counts = match_counts[keep]
        # A pair that collides in several buckets is verified only in the first one.
        is_first = (band_values[left] == band_values[right]).argmax(axis=1) >= band[
            left
        ]
        candidate_pairs.append((left[is_first], right[is_first]))
    left, right = map(np.concatenate, zip(*candidate_pairs, strict=True))
    rows = np.union1d(left, right)
    partners = to_list_array(
        node[right], np.append(np.searchsorted(left, rows), len(left))
    )
    yield *batch.select([*TILE, "node", "component", "key"]).take(
        rows
    ).columns, partners


def _count_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(np.bitwise_count((left == right).view(np.uint64)).T).astype(np.int32)


def _verify_candidates(
    resemblance: MinHashConfig, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Verify pairs by exact Jaccard similarity, skipping those already connected in this batch."""
    node, component = columns_to_numpy(batch, "node", "component")
    shingles, _, set_offsets = Words.of(batch["text"]).distinct_shingles(
        resemblance.shingle_words
    )
    codes, unique_shingles = pd.factorize(shingles)
    shingle_sets = np.split(codes, set_offsets[1:-1])
    sizes = np.diff(set_offsets)
    node_order = np.argsort(node)
    labels = component.copy()
    in_probe = np.zeros(len(unique_shingles), bool)
    for probe, partners in enumerate(batch["partners"]):
        pending = node_order[np.searchsorted(node, partners.values, sorter=node_order)]
        in_probe[shingle_sets[probe]] = True
        while len(pending := pending[labels[pending] != labels[probe]]):
            chunk, pending = pending[:_VERIFY_BATCH_SIZE], pending[_VERIFY_BATCH_SIZE:]
            hits = in_probe.take(np.concatenate([shingle_sets[row] for row in chunk]))
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[chunk])[:-1], dtype=np.int64
            )
            matched = chunk[
                resemblance.is_met(overlap, sizes[probe] + sizes[chunk] - overlap)
            ]
            if len(matched):
                labels_to_merge = np.append(labels[matched], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        in_probe[shingle_sets[probe]] = False
    changed = labels != component
    yield component[changed], labels[changed]
