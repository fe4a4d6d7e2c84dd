"""Test graph operators on known graphs, and provider communities on the sample data."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.support import data_dir, collect_sorted_rows, run_sql
from wardstar.networks.queries import provider_communities
from wardstar.networks.sql import HANDOVERS
from wardstar.operators.graph import (
    detect_communities,
    connected_components,
    find_roots,
    page_rank,
)


def make_edges_df(spark, pairs):
    return spark.createDataFrame(
        [(*pair, 1) for pair in pairs], "src long, dst long, weight long"
    )


def test_find_roots_resolves_long_path(spark):
    path_df = spark.range(1000).selectExpr("id AS node", "nullif(id - 1, -1) AS parent")
    assert collect_sorted_rows(find_roots(path_df)) == [
        (node, 0, node) for node in range(1000)
    ]


def test_connected_components_of_shuffled_path_and_star_with_max_id_hub(spark):
    path_nodes = random.Random(3).sample(range(200), 200)
    star_edges = [(999, leaf) for leaf in range(500, 600)]
    components_df = connected_components(
        make_edges_df(spark, [*pairwise(path_nodes), *star_edges, *star_edges, (7, 7)])
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(200)),
        *((node, 500) for node in [*range(500, 600), 999]),
    ]


def test_detect_communities_separates_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 50, 10)]
    clique_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    ring_edges = [(start, (start + 11) % 50) for start in range(0, 50, 10)]
    communities_df = detect_communities(make_edges_df(spark, clique_edges + ring_edges))
    assert collect_sorted_rows(communities_df) == [
        (node, clique[0]) for clique in cliques for node in clique
    ]


def test_graphs_without_edges(spark):
    empty_edges_df = make_edges_df(spark, [])
    assert connected_components(empty_edges_df).isEmpty()
    assert detect_communities(empty_edges_df).isEmpty()
    scores_df = page_rank(spark.range(4).toDF("node"), empty_edges_df, iterations=2)
    assert collect_sorted_rows(scores_df) == [(node, 0.25) for node in range(4)]


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_provider_communities_meet_modularity_threshold(spark, sample):
    providers = provider_communities(spark, data_dir(sample)).collect()
    community_by_provider = {row.provider_id: row.community_id for row in providers}
    _, edges = run_sql(data_dir(sample), HANDOVERS)
    degrees, volumes = Counter(), Counter()
    for src, dst, weight in edges:
        degrees.update({src: weight, dst: weight})
    for row in providers:
        assert row.handovers == degrees[row.provider_id]
        assert (
            community_by_provider[row.community_id]
            == row.community_id
            <= row.provider_id
        )
        volumes[row.community_id] += row.handovers
    internal_weight = sum(
        2 * weight
        for src, dst, weight in edges
        if community_by_provider[src] == community_by_provider[dst]
    )
    expected_fraction = sum(
        (volume / degrees.total()) ** 2 for volume in volumes.values()
    )
    assert internal_weight / degrees.total() - expected_fraction >= 0.4
