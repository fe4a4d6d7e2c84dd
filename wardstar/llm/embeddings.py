"""Find near-duplicate embeddings with an inverted index of product-quantised residuals (IVF-PQ).

Each distinct vector is a member of its nearest inverted list and probes its few nearest lists.
Within a list, distances from probes to members' PQ codes are summed from lookup tables. A pair is
pruned only if that distance is too large even after allowing for the member's quantisation error,
so quantisation causes no false negatives. The remaining candidates are reranked by exact cosine
similarity. Only the choice of lists to probe is approximate.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.arrays import columns_to_numpy, to_list_array, pack_rows, unpack_rows
from wardstar.llm.frames import with_node_id, stored
from wardstar.llm.links import (
    LINK_SUMMARY,
    TILE,
    summarize_links,
    assign_tiles,
    with_link_stats,
    with_exact_duplicate_stats,
)
from wardstar.llm.quantizer import InvertedIndex
from wardstar.llm.tasks import Columns, map_groups, map_partitions
from wardstar.operators.joins import anti_join_keys

# Allows for rounding error in distances, which the index computes in single precision.
_ROUNDING_TOLERANCE = 1e-4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Link each ``embedding`` to those found with a cosine similarity of at least ``threshold``.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked to each other. A row with a
    null id is kept only if every id in its connected component is null.

    Args:
        recall: Target recall for pairs exactly at the threshold. Recall is higher for more similar
            pairs, and identical vectors are always found.
        sample_rows: Maximum number of vectors used to train the codebooks. All vectors are indexed.

    Returns:
        One row per input row, with ``vec_id``, ``n_links``, ``component_id`` (the lowest id in its
        connected component) and ``kept`` (whether the row has that id).
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must lie above 0, and not above 1")
    is_valid = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: F.abs(x) < math.inf
    )
    digest = F.when(
        is_valid, F.array(*[F.xxhash64(F.lit(salt), "embedding") for salt in (0, 1)])
    )
    hashed_df = with_node_id(
        vectors.select("vec_id", "embedding", digest.alias("digest"))
    )
    dedup_key = F.coalesce("digest", F.array("node")).alias("content")
    nodes = stored(
        with_exact_duplicate_stats(
            hashed_df.select("node", "vec_id", dedup_key), "content", "vec_id"
        )
    )
    valid_df = hashed_df.filter("digest IS NOT NULL")
    distinct_df = anti_join_keys(valid_df, nodes.filter("node != original"), "node")
    summaries = vectors.sparkSession.createDataFrame([], LINK_SUMMARY)
    if num_vectors := distinct_df.count():
        sample = _sample_unit_vectors(distinct_df, num_vectors, sample_rows)
        index = InvertedIndex.fit(
            sample, math.isqrt(num_vectors), threshold, recall, seed
        )
        summaries = _search_index(
            distinct_df.join(nodes.select("node", "copies"), "node"), index, threshold
        )
    linked_df = with_link_stats(nodes.drop("content"), summaries, "vec_id")
    return linked_df.select("vec_id", "n_links", "component_id", "kept")


def _sample_unit_vectors(
    distinct_df: DataFrame, num_vectors: int, sample_rows: int
) -> np.ndarray:
    """Sample vectors by digest hash and return those of the most common dimension, normalised."""
    sample_key = F.pmod(F.xxhash64("digest"), F.lit(num_vectors))
    sampled_df = distinct_df.filter(sample_key < 2 * sample_rows + 64).orderBy(
        sample_key, "digest"
    )
    embeddings = (
        sampled_df.select("embedding").limit(sample_rows).toArrow()[0].combine_chunks()
    )
    dims = embeddings.value_lengths()
    return _l2_normalize(
        _to_scaled_matrix(embeddings.filter(pc.equal(dims, pc.mode(dims)[0]["mode"])))
    )


def _search_index(
    distinct_df: DataFrame, index: InvertedIndex, threshold: float
) -> DataFrame:
    shared_index = distinct_df.sparkSession.sparkContext.broadcast(index)
    vector_type = distinct_df.schema["embedding"].dataType.simpleString()
    schema = (
        f"node bigint, copies bigint, embedding {vector_type}, "
        "lists array<bigint>, codes binary, error float"
    )
    vectors_df = distinct_df.select("node", "copies", "embedding")
    encoded_df = stored(
        map_partitions(vectors_df, partial(_encode_vectors, shared_index), schema)
    )
    entries = encoded_df.select(
        "*", F.posexplode("lists").alias("rank", "list")
    ).select(
        "node",
        "list",
        (F.shiftleft(F.size("embedding").cast("bigint"), 32) + F.col("list")).alias(
            "bucket"
        ),
        F.lit(True).alias("is_probe"),
        (F.col("rank") == 0).alias("is_member"),
    )

    def search_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        links = (
            start + _find_links_in_tile(batch[start:end], shared_index.value, threshold)
            for start, end in pairwise(offsets)
        )
        yield summarize_links(batch, links)

    return map_groups(
        assign_tiles(entries).join(encoded_df, "node"), TILE, search_tiles, LINK_SUMMARY
    )


def _encode_vectors(
    shared_index: Broadcast, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    index = shared_index.value
    for input_batch in slices:
        dims = input_batch["embedding"].value_lengths()
        for batch in (input_batch.filter(pc.equal(dims, dim)) for dim in dims.unique()):
            vectors = index.project(
                _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            )
            lists = index.nearest_lists(vectors)
            residuals = vectors - index.centres(lists[:, 0])
            codes = index.residual.encode(residuals)
            errors = np.linalg.norm(residuals - index.residual.decode(codes), axis=1)
            probed_lists = to_list_array(
                lists.ravel(), np.arange(len(batch) + 1) * lists.shape[1]
            )
            yield *batch.columns, probed_lists, pack_rows(
                codes.astype(np.uint8)
            ), errors


def _find_links_in_tile(
    tile: pa.RecordBatch, index: InvertedIndex, threshold: float
) -> np.ndarray:
    """Return the row indices of linked probe-member pairs as an array of shape (2, n)."""
    node, error, probed_list = columns_to_numpy(tile, "node", "error", "list")
    probes, members = map(
        np.flatnonzero, columns_to_numpy(tile, "is_probe", "is_member")
    )
    vectors = _to_scaled_matrix(tile["embedding"])

    residuals = index.project(_l2_normalize(vectors[probes])) - index.centres(
        probed_list[:1]
    )
    codes = unpack_rows(tile["codes"])[members].T
    sq_dists = sum(
        table[code] for table, code in zip(index.residual.tables(residuals), codes)
    )
    max_sq_dists = (
        math.sqrt(2 - 2 * threshold) + error[members, None]
    ) ** 2 + _ROUNDING_TOLERANCE
    is_candidate = sq_dists <= max_sq_dists

    has_probe = is_candidate.any(axis=1)
    has_member = is_candidate.any(axis=0)
    members = members[has_probe]
    probes = probes[has_member]
    sq_norms = (vectors**2).sum(axis=1)
    cosines = vectors[members] @ vectors[probes].T
    cosines /= np.sqrt(np.outer(sq_norms[members], sq_norms[probes]))
    member, probe = np.nonzero(
        is_candidate[has_probe][:, has_member] & (cosines >= threshold)
    )
    left, right = probes[probe], members[member]

    # Vectors that probe each other's lists find the same link twice, so only the lower node id
    # reports it.
    lists = tile["lists"].flatten().to_numpy().reshape(len(tile), -1)
    is_mutual = np.logical_or.reduce(
        [list_ids[right] == lists[left, 0] for list_ids in lists.T]
    )
    return np.array([left, right])[:, (node[left] < node[right]) | ~is_mutual]


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Return a float64 matrix, each row scaled by a power of two so squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
