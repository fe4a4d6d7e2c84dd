"""Test table publishing, upserts, schema enforcement and the scratch table lifecycle."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wardstar.schemas.table import Field, Table, conform_schema
from wardstar.session import run_concurrently
from wardstar.sources.scratch import (
    IterationState,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from wardstar.sources.store import (
    full_refresh,
    insert_select,
    publish_table,
    list_superseded_folders,
)

CHARGES = Table(
    "charges", (Field("id", "bigint"), Field("amount", "decimal(12,2)", default=0))
)


def values(spark, ids, value):
    ids_df = spark.range(1).select(F.explode(F.lit(list(ids))).alias("id"))
    return ids_df.select(
        (F.col("id") % 3).alias("part"), "id", F.lit(value).alias("value")
    )


def test_draft_is_published_atomically(spark, store):
    draft = store.begin()
    draft.replace_all({"first": spark.range(1), "second": spark.range(2)})
    draft.properties["mark"] = "today"
    assert draft["second"].count() == 2
    assert not store.read()
    draft.publish()
    assert sorted(store.read()) == ["first", "second"]
    assert store.read().properties == {"mark": "today"}


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    snapshot_df = publish_table(store, "ids", spark.range(3))
    publish_table(store, "ids", snapshot_df.filter("id > 1"))
    assert (
        snapshot_df.count(),
        store.read()["ids"].count(),
        store.read(1)["ids"].count(),
    ) == (3, 1, 3)


def test_publish_fails_on_concurrent_write_conflict(spark, store):
    stale_draft = store.begin()
    publish_table(store, "ids", spark.range(3))
    stale_draft.replace("ids", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert store.read()["ids"].count() == 3


def test_latest_upsert_wins_and_compaction_skips_unchanged_partitions(spark, store):
    draft = store.begin()
    draft.replace("t", values(spark, range(4), "loaded"), partition_by=["part"])
    initial_snapshot = draft.publish()
    draft = initial_snapshot.edit()
    draft.upsert("t", values(spark, [0, 3, 6], "first"), "id")
    draft.upsert(
        "t", values(spark, [3], "second").withColumn("note", F.lit("extra")), "id"
    )
    upserted_snapshot = draft.publish()
    draft = store.begin()
    draft.compact("t")
    expected = [(0, "first"), (1, "loaded"), (2, "loaded"), (3, "second"), (6, "first")]
    assert (
        collect_sorted_rows(upserted_snapshot["t"], "id", "value")
        == collect_sorted_rows(draft["t"], "id", "value")
        == expected
    )
    assert draft["t"].columns == ["part", "id", "value"]
    assert len(set(draft.paths("t")) & set(initial_snapshot.paths("t"))) == 2


def test_paths_raises_until_pending_upserts_are_compacted(spark, store):
    draft = store.begin()
    draft.replace("t", values(spark, range(3), "loaded"))
    draft.upsert(
        "t", values(spark, [1], "new"), "id", removed=values(spark, [2], "loaded")
    )
    with pytest.raises(ValueError, match="pending upserts"):
        draft.paths("t")
    draft.compact_all()
    parquet_df = spark.read.parquet(*draft.paths("t"))
    assert collect_sorted_rows(parquet_df, "id", "value") == [(0, "loaded"), (1, "new")]


def test_deleted_key_can_be_appended_again(spark, store):
    draft = store.begin()
    draft.replace("t", values(spark, [0, 1], "loaded"))
    draft.upsert("t", draft["t"].limit(0), "id", removed=draft["t"].filter("id = 1"))
    draft.append("t", values(spark, [1], "again"))
    assert collect_sorted_rows(draft["t"], "id", "value") == [
        (0, "loaded"),
        (1, "again"),
    ]


def test_table_is_compacted_only_when_upserts_exceed_size_ratio(spark, store):
    def make_df(num_rows):
        return spark.range(num_rows, numPartitions=1).withColumn(
            "value", F.xxhash64("id")
        )

    draft = store.begin()
    draft.replace("t", make_df(20_000))
    for num_rows, expected_pending in ((0, 0), (10, 1), (5_000, 0)):
        draft.upsert("t", make_df(num_rows), "id")
        draft.compact_all(after_upserts=None)
        assert draft.files["t"].pending_upserts == expected_pending


def test_appends_are_compacted_at_pending_write_limit(spark, store, monkeypatch):
    monkeypatch.setattr("wardstar.sources.store.MOST_PENDING_WRITES", 3)
    for row_id in range(5):
        table_df = insert_select(spark.range(row_id, row_id + 1), CHARGES, store)
    assert collect_sorted_rows(table_df, "id") == [(row_id,) for row_id in range(5)]
    assert len(store.read().paths(CHARGES.name)) == 3


def test_file_count_depends_on_partition_size_not_task_count(spark, store):
    draft = store.begin()
    repartitioned_df = values(spark, range(300), "x").repartition(32, "id")
    draft.replace("t", repartitioned_df, partition_by=["part"], cluster_by="id")
    assert len(draft["t"].inputFiles()) == 3


def test_iteration_state_deletes_previous_table(spark):
    state = IterationState(spark)
    first_df = state.materialize(spark.range(3))
    old_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert state.materialize(first_df.filter("id > 0")).count() == 2
    assert not old_file.exists()


def test_empty_partitioned_table_preserves_schema(spark, store):
    empty_df = values(spark, [1], "x").filter("id < 0")
    draft = store.begin()
    draft.replace("t", empty_df, partition_by=["part"])
    draft.publish()
    assert store.read()["t"].dtypes == empty_df.dtypes
    assert store.read()["t"].isEmpty()


def test_append_rejects_schema_mismatch(spark, store):
    publish_table(store, "ids", spark.range(1))
    with pytest.raises(ValueError, match="id:bigint"):
        store.begin().append("ids", spark.range(1).selectExpr("string(id) AS id"))


def test_superseded_folders_exclude_retained_versions_and_open_drafts(spark, store):
    for num_rows in (1, 2, 3):
        publish_table(store, "ids", spark.range(num_rows))
    store.begin().replace("ids", spark.range(4))
    assert list_superseded_folders(store, keep_versions=2) == store.read(1).paths("ids")


def test_missing_column_uses_default_and_explicit_null_is_preserved(spark, store):
    insert_select(spark.sql("SELECT 1 AS id"), CHARGES, store)
    table_df = insert_select(
        spark.sql("SELECT NULL AS amount, '2' AS id"), CHARGES, store
    )
    assert collect_sorted_rows(table_df) == [(1, Decimal(0)), (2, None)]
    assert collect_sorted_rows(
        full_refresh(spark.sql("SELECT 3 AS id"), CHARGES, store), "id"
    ) == [(3,)]


def test_batch_with_overflow_or_unknown_column_is_rejected(spark, store):
    with pytest.raises(SparkRuntimeException, match="amount does not fit"):
        insert_select(
            spark.range(1).selectExpr("id", "id + 1e10BD AS amount"), CHARGES, store
        )
    with pytest.raises(ValueError, match="no column amuont"):
        conform_schema(spark.sql("SELECT 1 AS amuont"), CHARGES)
    assert not store.read()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists()
    assert not any(path.exists() for path in scoped_paths)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_scratch_root(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_scratch_root(make_fake_session({}))
