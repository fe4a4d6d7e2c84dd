"""Tests for MinHash near-duplicate detection against brute-force pairwise comparison."""

import math
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_components,
    random_text,
    split,
    words,
)
from tests.support import assert_matches_sql, data_dir, sort_rows, collect_sorted_rows
from wardstar.llm import queries, sql
from wardstar.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates


def shingles(text):
    tokens = split(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def test_connected_components_match_brute_force(as_if_large, small_tiles, draw):
    base_text = random_text(draw, 200)
    chain_words = words(draw, 400)
    long_text = random_text(draw, 40_000)
    boundary_words = [f"w{n}" for n in range(104)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 30,
        base_text.upper().replace("É", "é").replace(" ", "\n"),
        # Variants near the threshold, so that many match only each other or nothing at all.
        *(replace_random_words(draw, base_text, draw.randint(1, 6)) for _ in range(60)),
        *(
            replace_random_words(draw, variant, 1)
            for variant in [replace_random_words(draw, base_text, 4) for _ in range(5)]
            * 3
        ),
        # A transitive chain whose first and last documents do not overlap.
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)),
        # Threshold boundary: the prefix shares exactly 85 of 100 shingles, the suffix only 84.
        *(
            " ".join(part)
            for part in (boundary_words, boundary_words[:89], boundary_words[16:])
        ),
        long_text,
        replace_random_words(draw, long_text, 100),
        *(random_text(draw, draw.randint(1, 80)) for _ in range(40)),
    ]
    rows = list(zip(draw.sample(range(-(2**61), 2**61), len(texts)), texts))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 85 * (len(a) + len(b) - overlap)
    ]
    component_ids = reference_components(shingle_sets, edges)
    result_df = near_duplicates(
        documents(as_if_large, rows, node="own"), MinHashConfig(0.85)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, draw):
    text_a, text_b, text_c, text_d = (random_text(draw, 100) for _ in range(4))
    expected_rows = [
        (1, text_a),
        (2, text_b),
        (2, text_c),
        (None, text_d),
        (5, None),
        (6, None),
        (7, ""),
    ]
    duplicate_rows = [
        (1, text_a),
        (None, text_a),
        (3, replace_random_words(draw, text_b, 1)),
        (None, text_d),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows, key="own", row="own")
    )
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        (*row, "own", "own") for row in expected_rows
    )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
def test_banding_and_pruning_stay_within_miss_probability(threshold):
    config = MinHashConfig(threshold, miss_probability=1e-4)
    num_bands, rows_per_band = config.banding
    match_prob = threshold + (1 - threshold) / 256
    prune_prob = sum(
        math.comb(32 * batch, m) * match_prob**m * (1 - match_prob) ** (32 * batch - m)
        for batch, min_matches in enumerate(config.least_agreements, 1)
        for m in range(min_matches)
    )
    assert 1e-6 < (1 - threshold**rows_per_band) ** num_bands + prune_prob < 1e-4


def test_query_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.01")
    result_df = queries.near_duplicate_documents(spark, sf_dir)
    assert_matches_sql(result_df, sf_dir, sql.NEAR_DUPLICATE_DOCUMENTS)
