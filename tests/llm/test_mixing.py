"""Tests for Sainte-Lague apportionment and for mixing sources to their target sizes."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, split
from tests.support import get_physical_plan, collect_sorted_rows
from wardstar.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
    apportion_sainte_lague,
)

SCHEMA = "doc_id bigint, text string, source string"
MIX = MixConfig(budget=1.5, max_repeats=2, block_tokens=8, shard_rows=20)
WEIGHTS = {"B": 3, "a": 1, "b": 2, "é": 3, "𠮷": 1, None: 2}


@pytest.fixture
def rows(draw):
    sources = ["a"] * 150 + ["B", "b", None] * 30 + ["é"] * 3
    rows = [
        (n, random_text(draw, draw.randint(1, 90)), source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [(None, text, "b") for text in EDGE_CASE_TEXTS]
    return [
        *rows,
        *edge_case_rows,
        *rows[:3],
        (900, random_text(draw, 5_000), "a"),
        (901, "", "𠮷"),
    ]


def reference_allocation(sizes, budget):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped_weight = sum(
            WEIGHTS[source] for source in sizes if source not in capped
        )
        remaining_budget = budget - sum(capped.values())
        targets = {
            source: remaining_budget * WEIGHTS[source] / uncapped_weight
            for source in sizes
        } | capped
        newly_capped = {
            source: 2 * size
            for source, size in sizes.items()
            if targets[source] > 2 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_apportionment_matches_highest_quotient_method(spark, draw):
    parties, expected = [], []
    for contest, seats in enumerate([0, 1, 2, 7, 50, 1_001, 12]):
        votes = [5] * 5 if seats == 12 else [1, *draw.choices([0, 3, 9, 40, 977], k=8)]
        seats_won = [0] * len(votes)
        for _ in range(seats):
            seats_won[
                max(range(len(votes)), key=lambda n: votes[n] / (2 * seats_won[n] + 1))
            ] += 1
        parties += [(contest, party, vote, seats) for party, vote in enumerate(votes)]
        expected += [(contest, party, count) for party, count in enumerate(seats_won)]
    parties_df = spark.createDataFrame(
        parties, "contest int, party int, votes int, seats int"
    )
    quotas_df = apportion_sainte_lague(
        parties_df, ["contest"], "party", F.col("votes"), F.col("seats")
    )
    assert collect_sorted_rows(quotas_df, "contest", "party", "quota") == expected


def test_each_source_is_within_tolerance_of_redistributed_target(as_if_large, rows):
    docs = as_if_large.createDataFrame(rows, SCHEMA).withColumn("shard", F.col("text"))
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    assert dict(weights.collect()) == WEIGHTS
    plan_rows = plan_mix(docs, weights, MIX).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        assert row.size == len(split(row.shard))
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_allocation(sizes, 1.5 * sizes.total())
    assert len(plan_rows) == len(rows)
    assert {row.source: row.source_size for row in plan_rows} == dict(sizes)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=MIX.block_tokens)


def test_mix_matches_plan_and_depends_on_seed_not_partitioning(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs, weights, MIX).collect():
        planned_counts[row.doc_id] += row.taken
    for row in mix_documents(docs.repartition(5), weights, MIX).collect():
        actual_counts[row.doc_id] += len(split(row.text))
        assert any(row.doc_id == n and row.text in (text or "") for n, text, _ in rows)
    assert actual_counts == planned_counts
    reseeded_plan_df = plan_mix(docs, weights, MixConfig(1.5, 2, 8, 20, seed=1)).filter(
        "doc_id BETWEEN 3 AND 149"
    )
    assert any(
        row.taken != planned_counts[row.doc_id] for row in reseeded_plan_df.collect()
    )


def test_excludes_unweighted_sources_and_caps_others_at_max_repeats(spark):
    docs = spark.createDataFrame(
        [(1, "a b c", "x"), (2, "d e", "y"), (3, "f", "z")], SCHEMA
    )
    weights = spark.createDataFrame(
        [("x", 1.0), ("y", -1.0)], "source string, weight double"
    )
    plan_df = plan_mix(docs, weights, MixConfig(budget=5, max_repeats=2))
    assert collect_sorted_rows(plan_df, "doc_id", "target", "taken") == [
        (1, 6, 6),
        (2, 0, 0),
        (3, 0, 0),
    ]
    physical_plan = get_physical_plan(plan_df.select("doc_id", "taken"))
    assert not re.search(r"EvalPython|InArrow|Cartesian", physical_plan)
    assert not re.search(r"\) Exchange\nInput.*text#|text, text#", physical_plan)


def test_empty_input(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_documents(docs, assign_cyclic_weights(docs, (1,)), MIX).collect() == []
