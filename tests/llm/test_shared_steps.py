"""Tests for the helpers shared by several corpus operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, reference_components, random_text, split
from tests.support import collect_sorted_rows
from wardstar.llm.frames import (
    restore_input_columns,
    nest_input_columns,
    with_group_stats,
    join_lookup,
)
from wardstar.llm.links import TILE, UnionFind, assign_tiles
from wardstar.llm.tasks import map_groups
from wardstar.llm.words import Words
from wardstar.operators import joins


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_hashes_are_equal_iff_words_are_equal(draw, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "b a",
        "x" * 9,
        "x" * 8 + "\0",
        random_text(draw, 3000),
    ]
    hashes, offsets = Words.of(pa.array(["skipped", *texts])[1:]).shingles(size)
    expected = [
        [
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in map(split, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


def test_union_find_computes_connected_components(draw):
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)]
    union_find = UnionFind(300)
    for batch in np.array_split(np.array(edges), 3):
        union_find.join(*batch.T)
    assert dict(enumerate(union_find.roots)) == reference_components(range(300), edges)


def test_tiling_yields_each_probe_member_pair_once_and_bounds_tile_size(
    spark, small_tiles
):
    entries_df = spark.range(90).selectExpr(
        "id AS node",
        "least(id div 2, 5) AS bucket",
        "id % 3 > 0 is_probe",
        "id % 4 > 0 is_member",
    )
    tiled_df = assign_tiles(entries_df)

    def collect_candidate_pairs(df, join_keys):
        probes_df = df.where("is_probe").selectExpr(*join_keys, "node AS probe")
        pairs_df = probes_df.join(df.where("is_member"), list(join_keys)).where(
            "probe != node"
        )
        return collect_sorted_rows(pairs_df, "probe", "node")

    assert collect_candidate_pairs(tiled_df, TILE) == collect_candidate_pairs(
        entries_df, ["bucket"]
    )
    assert max(Counter(collect_sorted_rows(tiled_df, *TILE)).values()) < 35


def test_group_stats_spread_hot_key_across_partitions(as_if_large):
    df = as_if_large.range(9_000).withColumn("team", F.col("id") < 8_990)
    stats_df = with_group_stats(
        df, ["team"], "id", size=(F.sum, F.lit(1)), first=(F.min, "id")
    )
    result_pdf = stats_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert set(zip(result_pdf["size"], result_pdf["first"])) == {
        (8_990, 0),
        (10, 8_990),
    }
    assert result_pdf.task.value_counts().max() < 4_600


@pytest.mark.parametrize("limit", [0, 100], ids=["too long to broadcast", "short"])
def test_lookup_join_result_is_same_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    df = spark.range(50).withColumn("key", F.least("id", F.lit(3)))
    lookup_df = spark.range(1, 9).selectExpr("id AS key", "-id AS value")
    result_rows = collect_sorted_rows(
        join_lookup(df, lookup_df, ["key"], "id"), "id", "value"
    )
    assert result_rows == [(n, -min(n, 3)) for n in range(1, 50)]


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(500).selectExpr("bigint(sqrt(id)) AS root")

    def count_group_rows(batch, offsets):
        yield batch["root"].take(offsets[:-1]), np.diff(offsets)

    result_df = map_groups(df, ["root"], count_group_rows, "root bigint, size bigint")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.groupBy("root").count()
    )


def test_restores_input_columns_with_arbitrary_names(spark):
    df = spark.sql("SELECT 1 AS row, 2 AS `a.b`, 3 AS Size, 4 AS other")
    nested_df = nest_input_columns(df, size=F.lit(9), other=F.lit(0))
    assert restore_input_columns(nested_df, "size").first().asDict() == {
        "row": 1,
        "a.b": 2,
        "size": 9,
        "other": 4,
    }
