"""Test skew-aware operators against plain Python results on data with a hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, collect_sorted_rows
from wardstar.operators import joins
from wardstar.operators.itemsets import frequent_itemsets
from wardstar.operators.keys import assign_surrogate_keys
from wardstar.operators.running import aggregate_preceding_rows
from wardstar.operators.skew import hot_keys, replicate_hot_keys
from wardstar.operators.temporal import asof_join


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_for_hot_and_regular_keys(as_if_large, draw, descending):
    rows = [
        (draw.choice([1, 1, None, place % 9]), place, draw.choice([None, -3, 5]))
        for place in draw.sample(range(-500, 500), 200)
    ]
    df = as_if_large.createDataFrame(rows, "team int, place int, points bigint")
    assert hot_keys(df, "team") == [1, None]
    sort_col = F.desc("place") if descending else "place"
    result_df = aggregate_preceding_rows(
        df, {"points": F.sum}, key="team", order_by=[sort_col]
    )
    expected, totals = [], {}
    for team, place, points in sorted(rows, key=lambda row: row[1], reverse=descending):
        expected.append((team, place, totals.get(team)))
        if points is not None:
            totals[team] = totals.get(team, 0) + points
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_hot_key_is_split_across_partitions_when_all_rows_tie(as_if_large):
    tied_df = as_if_large.range(20_000).withColumns(
        dict.fromkeys(["key", "at", "n"], F.lit(1))
    )
    result_df = aggregate_preceding_rows(
        tied_df, {"n": F.sum}, key="key", order_by=["at"]
    )
    result_pdf = result_df.select("n", F.spark_partition_id().alias("task")).toPandas()
    assert sorted(result_pdf.n.fillna(0)) == list(range(20_000))
    assert result_pdf.task.value_counts().max() < 10_000


@pytest.mark.parametrize(
    "spread", ["id * 3", "xxhash64(id)"], ids=["dense", "all 64 bits"]
)
@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_in_id_order_for_any_partitioning(
    spark, spread, partitions
):
    df = spark.range(40_000, numPartitions=partitions).select(
        F.expr(spread).alias("id")
    )
    keyed_pdf = assign_surrogate_keys(df, ["id"], "key", after=10).toPandas()
    assert list(keyed_pdf.sort_values("id").key) == list(range(11, 40_011))


def test_assign_surrogate_keys_handles_empty_input(spark):
    assert assign_surrogate_keys(spark.range(0), ["id"], "key").collect() == []


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_is_strict_and_never_matches_nulls(as_if_large, draw, forward):
    timestamps = [
        None,
        *(datetime(1969, 12, 31) + timedelta(minutes=150 * n) for n in range(20)),
    ]
    rows = [
        (n, draw.choice([1, 1, 2, None]), draw.choice(timestamps)) for n in range(120)
    ]
    events = [
        (draw.choice([1, 1, 3, None]), draw.choice(timestamps), 1) for _ in range(60)
    ]
    result_df = asof_join(
        as_if_large.createDataFrame(rows, "id int, key int, at timestamp_ntz"),
        as_if_large.createDataFrame(events, "key int, at timestamp_ntz, events int"),
        {"events": F.sum},
        on="key",
        at="at",
        forward=forward,
    )

    def count_matching_events(key, at):
        event_times = [
            time
            for event_key, time, _ in events
            if key and at and time and event_key == key
        ]
        return sum(time > at if forward else time < at for time in event_times) or None

    assert collect_sorted_rows(result_df) == [
        (n, key, at, count_matching_events(key, at)) for n, key, at in rows
    ]


def test_frequent_itemsets_match_brute_force_counts(spark, draw):
    baskets = [draw.sample("abcdefgh", draw.randint(0, 7)) for _ in range(60)]
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 8)
        for subset in combinations(sorted(basket), size)
    )
    baskets_df = spark.createDataFrame(
        list(enumerate(baskets)), "basket int, items array<string>"
    )
    actual = {
        tuple(items): count
        for items, count in frequent_itemsets(baskets_df, 6).collect()
    }
    assert actual == {
        subset: count for subset, count in subset_counts.items() if count >= 6
    }


def test_frequent_itemsets_handles_basket_with_every_frequent_item(spark):
    items_col = F.when(F.col("id") == 700, F.sequence(F.lit(0), F.lit(699))).otherwise(
        F.array("id")
    )
    baskets_df = spark.range(701).select(
        F.col("id").alias("basket"), items_col.alias("items")
    )
    assert frequent_itemsets(baskets_df, 2).count() == 700


@pytest.mark.parametrize("limit", [0, 100], ids=["too large to broadcast", "small"])
def test_join_static_returns_same_rows_with_and_without_broadcast(
    as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    df = as_if_large.range(300).withColumn("key", F.least("id", F.lit(9)))
    keys_df = as_if_large.range(5, 20).select(F.col("id").alias("key"))
    expected = collect_sorted_rows(df.where("key >= 5"))
    assert (
        collect_sorted_rows(
            joins.join_static(df, keys_df, "key", "id", df), "id", "key"
        )
        == expected
    )


def test_only_hot_keys_are_replicated_per_salt(spark):
    replicated_df = replicate_hot_keys(spark.range(100), F.col("id") == 7)
    assert Counter(row.id for row in replicated_df.collect()) == dict.fromkeys(
        range(100), 1
    ) | {7: 32}


@pytest.mark.parametrize("key", ["id - 100", "xxhash64(id)", "concat('type ', id)"])
def test_prefilter_keeps_all_matches_with_few_false_positives(spark, key):
    df = spark.range(20_000).withColumn("key", F.expr(key))
    filtered_df = joins.prefilter_by_keys(df, df.where("id < 5000"), "key")
    assert filtered_df.where("id < 5000").count() == 5000
    assert filtered_df.count() < 5010


def test_semi_and_anti_joins_are_exact_despite_bitmap_collisions(as_if_large):
    key_col = F.when(F.col("id") > 0, F.shiftleft("id", 28))
    df = as_if_large.range(50).withColumn("key", key_col)
    keys_df = df.where("id < 10")
    assert collect_sorted_rows(joins.semi_join_keys(df, keys_df, "key"), "id") == [
        (n,) for n in range(1, 10)
    ]
    assert collect_sorted_rows(joins.anti_join_keys(df, keys_df, "key"), "id") == [
        (n,) for n in (0, *range(10, 50))
    ]
