"""Test skew handling with automatic broadcast joins and adaptive query execution disabled."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from wardstar.operators import graph
from wardstar.operators.skew import hot_keys
from wardstar.sources.scratch import IterationState
from wardstar.warehouse.facts import resolve_encounters

NUM_ROWS = 60_000


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }.items():
        session.conf.set(name, value)
    return session


def largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_encounters(spark, hot_key):
    """Build encounters where a third of the rows use the hot key as patient and provider ID."""
    skewed_id_sql = f"if(id % 3 = 0, {hot_key}, id)"
    return spark.range(NUM_ROWS).selectExpr(
        "xxhash64(id) AS encounter_id",
        f"{skewed_id_sql} AS patient_id",
        f"{skewed_id_sql} AS provider_id",
        "id AS department_id",
        "timestamp_ntz '2024-01-01' AS encounter_date",
    )


@pytest.mark.parametrize("hot", ["1", "NULL"])
@pytest.mark.parametrize(
    ("large", "at_start"), [("patient", False), ("provider", False), ("provider", True)]
)
def test_dimension_lookups_split_hot_key_across_partitions(plain, large, at_start, hot):
    def make_dimension(entity):
        dim_df = plain.range(NUM_ROWS).withColumns(
            dict.fromkeys(
                [f"{entity}_id", f"{entity}_key", "specialty_id"], F.col("id")
            )
            | {"effective_start_date": F.expr("date '2020-01-01'")}
            | {
                "effective_end_date": F.lit(None).cast("date"),
                "is_current": F.lit(True),
            }
            | {"specialty_name": F.lit("Alpha")}
        )
        return dim_df if entity == large else F.broadcast(dim_df)

    entities = ("patient", "provider", "specialty", "department")
    dimensions = {f"dim_{entity}": make_dimension(entity) for entity in entities}
    resolved_df = resolve_encounters(
        make_skewed_encounters(plain, hot), dimensions, provider_at_start=at_start
    )
    assert resolved_df.count() == NUM_ROWS
    assert largest_partition_share(resolved_df) < 0.12


def test_detect_communities_splits_hub_node_across_partitions(plain, monkeypatch):
    partition_shares = []
    original_join = graph.salted_join

    def salted_join_spy(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        partition_shares.append(largest_partition_share(joined_df))
        return joined_df

    monkeypatch.setattr(graph, "salted_join", salted_join_spy)
    star_edges_df = plain.range(1, NUM_ROWS // 3).selectExpr(
        "0L AS src", "id AS dst", "1L AS weight"
    )
    assert hot_keys(star_edges_df, "src") == [0]
    graph.detect_communities(star_edges_df, min_gain=2)
    assert len(partition_shares) == 2 and max(partition_shares) < 0.15


@pytest.mark.parametrize(
    ("src", "adaptive"), [("id", "true"), ("id * (id % 2)", "false")]
)
def test_page_rank_shuffles_only_scores_in_each_iteration(
    plain, monkeypatch, src, adaptive
):
    plain.conf.set("spark.sql.adaptive.enabled", adaptive)
    plans = []
    original_materialize = IterationState.materialize

    def materialize_spy(state, df):
        plans.append(get_physical_plan(df))
        return original_materialize(state, df)

    monkeypatch.setattr(IterationState, "materialize", materialize_spy)
    edges_df = plain.range(NUM_ROWS - 1).selectExpr(
        f"{src} AS src", "id + 1 AS dst", "1L AS weight"
    )
    scores_df = graph.page_rank(
        plain.range(NUM_ROWS).toDF("node"), edges_df, iterations=2
    )
    assert scores_df.groupBy().sum("score").first()[0] == pytest.approx(1)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*: \[(.*)\]\nArguments: .*ENSURE", plans[-1]
    )
    assert shuffle_inputs and not any(
        "passed_on" in columns for columns in shuffle_inputs
    )
