"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa

from tests.llm.corpus import reference_components
from tests.support import assert_matches_sql, data_dir, sort_rows, collect_sorted_rows
from wardstar.llm import queries, sql
from wardstar.llm.embeddings import find_near_duplicate_vectors


def table(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors, "node": ids})
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    noise = l2_normalize(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * noise


def brute_force_adjacency(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(5)
    base = l2_normalize(rng.standard_normal((2_500, 64)))
    above = random_vectors_at_cosine(rng, base[:2_000], 0.9501)
    below = random_vectors_at_cosine(rng, base[2_000:], 0.9499)
    vectors = np.vstack([base, 7 * above, below])
    result_df = find_near_duplicate_vectors(
        table(spark, list(enumerate(vectors))), sample_rows=1_000
    )
    counts = np.array(
        [n_links for _, n_links in collect_sorted_rows(result_df, "vec_id", "n_links")]
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (counts <= expected).all()
    assert counts.sum() >= 0.97 * expected.sum()


def test_link_counts_are_exact_for_dense_cluster(as_if_large, small_tiles):
    rng = np.random.default_rng(6)
    cluster = random_vectors_at_cosine(rng, l2_normalize(np.ones((80, 20))), 0.97)
    vectors = np.vstack(
        [cluster, cluster[:10], cluster[:10], rng.standard_normal((50, 20))]
    )
    adjacency = brute_force_adjacency(vectors)
    component_ids = reference_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    result_df = find_near_duplicate_vectors(
        table(as_if_large, list(enumerate(vectors))), recall=1
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    linked_rows = [
        (1, [1e200, 1e200]),
        (2, [1e-200, 1e-200]),
        *[(3, [2.0, 2.1])] * 2,
        (None, [1.0, 1.0]),
    ]
    isolated_rows = [
        (4, [1.0, 1.0, 0.0]),
        (5, [-1.0, -1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(table(spark, linked_rows + isolated_rows))
    ) == sort_rows(
        [
            *((n, 4, 1, n == 1) for n, _ in linked_rows),
            *((n, 0, n, True) for n, _ in isolated_rows),
        ]
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.01")
    result_df = queries.near_duplicate_embeddings(spark, sf_dir)
    assert_matches_sql(result_df, sf_dir, sql.NEAR_DUPLICATE_EMBEDDINGS)
