"""Test data movement when reading, diffing and compacting stored tables, using synthetic data."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted_rows


def test_upserts_as_large_as_base_table_are_not_broadcast(spark, store):
    def make_df(start, value):
        ids_df = spark.range(start, start + 60_000).select(F.xxhash64("id").alias("id"))
        return ids_df.withColumn("value", F.lit(value))

    draft = store.begin()
    draft.replace("t", make_df(0, "old"))
    draft.upsert("t", make_df(50_000, "new"), "id")
    assert "Broadcast" not in get_physical_plan(draft["t"])
    assert collect_sorted_rows(draft["t"].groupBy("value").count()) == [
        ("new", 60_000),
        ("old", 50_000),
    ]


def test_written_since_tracks_changed_keys_across_compaction(spark, store):
    draft = store.begin()
    draft.replace_all({"t": spark.range(10), "u": spark.range(10)})
    before = draft.publish()
    draft = before.edit()
    draft.upsert("t", spark.range(9, 11).toDF("id"), "id", removed=spark.range(1))
    draft.compact("t")
    draft.replace("u", spark.range(2))
    after = draft.publish()
    assert collect_sorted_rows(after.written_since(before, "t")) == [(0,), (9,), (10,)]
    assert collect_sorted_rows(after.written_since(before, "u")) == [(0,), (1,)]
    assert collect_sorted_rows(
        store.read().written_since(before, "t")
    ) == collect_sorted_rows(after["t"])


def test_compaction_shuffles_only_upserted_rows(spark, store, monkeypatch):
    def make_df(num_rows, value):
        return spark.range(num_rows).withColumns(
            {"value": F.lit(value), "part": F.col("id") % 2}
        )

    def save_spy(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, *args)

    draft = store.begin()
    plans = []
    original_save = DataFrameWriter.save
    draft.replace("t", make_df(100, "old"), partition_by=["part"], cluster_by="id")
    draft.upsert("t", make_df(10, "new"), "id")
    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    draft.compact("t")
    assert plans[0].index("- Union") < plans[0].index("- Exchange")
    assert collect_sorted_rows(draft["t"].groupBy("value").count()) == [
        ("new", 10),
        ("old", 90),
    ]
