"""Tests for SimHash fingerprints and neighbour search against brute-force references."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_components,
    random_text,
)
from tests.support import collect_sorted_rows
from wardstar.llm import simhash
from wardstar.llm.arrays import mix_bits
from wardstar.llm.simhash import (
    fingerprint_similarity,
    table_masks,
    with_fingerprint,
    with_neighbours,
)
from wardstar.llm.words import Words


def voted(text):
    votes = [0] * 128
    for term, count in Counter(
        Words.of(pa.array([text], pa.string())).shingles(2)[0]
    ).items():
        term_hash = int.from_bytes(
            term.tobytes() + mix_bits(np.array([term])).tobytes()
        )
        for bit in range(128):
            votes[bit] += round(16 * (1 + math.log(count))) * (
                1 if term_hash >> bit & 1 else -1
            )
    return f"{sum(2**bit for bit, vote in enumerate(votes) if vote > 0):032x}"


def test_fingerprints_match_weighted_reference_implementation(spark, draw):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        random_text(draw, 3_000),
        "on and " * 40 + random_text(draw, 9),
    ]
    result_df = with_fingerprint(documents(spark, enumerate(texts), fingerprint="own"))
    assert collect_sorted_rows(result_df, "doc_id", "fingerprint") == list(
        enumerate(map(voted, texts))
    )


def test_similarity_decreases_with_edit_count(spark, draw):
    text = random_text(draw, 1_000)
    versions = [
        (num_edits, replace_random_words(draw, text, num_edits))
        for num_edits in (0, 10, 250, 1_000)
    ]
    result_df = with_fingerprint(documents(spark, versions))
    similarity = fingerprint_similarity(F.col("fingerprint"), F.lit(voted(text)))
    identical, few_edits, many_edits, unrelated = (
        value
        for _, value in collect_sorted_rows(result_df.select("doc_id", similarity))
    )
    assert 1 == identical > few_edits > 0.85 > many_edits > unrelated > 0.35


@pytest.mark.parametrize("bucket_bits", [5, -20], ids=["7 tables", "28 tables"])
def test_finds_all_pairs_within_hamming_radius(
    as_if_large, small_tiles, monkeypatch, draw, bucket_bits
):
    monkeypatch.setattr(simhash, "_BUCKET_BITS", bucket_bits)
    centres = [0, 2**128 - 1, *(draw.getrandbits(128) for _ in range(3))]
    fingerprints = [
        draw.choice(centres)
        ^ sum(2**bit for bit in draw.sample(range(128), draw.randint(0, 7)))
        for _ in range(250)
    ]
    pairs = combinations(range(250), 2)
    edges = [
        (i, j) for i, j in pairs if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 6
    ]
    component_ids = reference_components(range(250), edges)
    neighbour_counts = Counter(np.ravel(edges))
    rows = [
        (n, f"{bits:032x}" if bits else None) for n, bits in enumerate(fingerprints)
    ]
    docs = documents(as_if_large, rows, node="own").withColumnRenamed(
        "text", "fingerprint"
    )
    assert collect_sorted_rows(with_neighbours(docs, radius=6).drop("fingerprint")) == [
        (n, "own", neighbour_counts[n], component_ids[n], component_ids[n] == n)
        for n in range(250)
    ]


def test_bucket_key_width_scales_with_corpus_size():
    masks = table_masks(radius=6, fingerprints=30 * 10**9)
    assert (len(masks), np.bitwise_count(masks.view(np.uint64)).sum(axis=1).min()) == (
        28,
        32,
    )


def test_empty_input(spark):
    assert with_neighbours(with_fingerprint(documents(spark, []))).collect() == []
