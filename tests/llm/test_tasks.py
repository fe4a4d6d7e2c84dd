"""Tests for Python worker memory usage. All text is synthetic."""

import gc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents
from wardstar.llm.queries import PIECE_MODEL
from wardstar.llm.sentence_pieces import encode_pieces
from wardstar.llm.tasks import SLICE_BYTES, make_arrow_udf, map_partitions, map_slices
from wardstar.llm.word_cache import tokenizer_file_path

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_ROWS = 6_000


@pytest.fixture
def session(spark):
    """Yield the session with any Arrow batch size limit from earlier tests unset."""
    previous_limit = spark.conf.get(MAX_BATCH_BYTES_CONF, None)
    spark.conf.unset(MAX_BATCH_BYTES_CONF)
    yield spark
    spark.conf.unset(MAX_BATCH_BYTES_CONF)
    if previous_limit is not None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, previous_limit)


@pytest.fixture
def long_partition(session):
    """Return a DataFrame with 24 MB of text in a single partition."""
    docs = documents(
        session, ((doc_id, "word ") for doc_id in range(NUM_ROWS))
    ).coalesce(1)
    return docs.selectExpr("doc_id", "repeat(text, 800) AS text")


def test_map_slices_bounds_retained_buffer_size(long_partition):
    def get_buffer_sizes(batch):
        return batch["doc_id"], np.full(len(batch), batch.get_total_buffer_size())

    rows = map_slices(
        long_partition, get_buffer_sizes, "doc_id bigint, held bigint"
    ).collect()
    assert [row.doc_id for row in rows] == list(range(NUM_ROWS))
    assert max(row.held for row in rows) <= 2 * SLICE_BYTES


def test_arrow_udf_bounds_retained_buffer_size(long_partition):
    def get_buffer_sizes(ids, texts):
        sizes = np.full(len(texts), texts.get_total_buffer_size())
        return pa.StructArray.from_arrays([ids, sizes], ["id", "held"])

    size_col = make_arrow_udf(get_buffer_sizes, "struct<id: bigint, held: bigint>")(
        "doc_id", "text"
    )
    rows = long_partition.select("doc_id", size_col.alias("seen")).collect()
    assert [(row.doc_id, row.seen.id) for row in rows] == [
        (n, n) for n in range(NUM_ROWS)
    ]
    assert max(row.seen.held for row in rows) <= 2 * SLICE_BYTES


def test_map_partitions_merges_small_batches_up_to_requested_slice_size(
    session, long_partition
):
    def get_slice_sizes(slices):
        return (
            (batch["doc_id"], np.full(len(batch), batch.nbytes)) for batch in slices
        )

    session.conf.set(MAX_BATCH_BYTES_CONF, "64k")
    rows = map_partitions(
        long_partition, get_slice_sizes, "doc_id bigint, size bigint", 2**22
    ).collect()
    assert [row.doc_id for row in rows] == list(range(NUM_ROWS))
    assert 2**21 < max(row.size for row in rows) <= 2**22
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == "64k"


def test_map_slices_caps_row_count_for_small_rows(session):
    df = session.range(35_000, numPartitions=1)
    rows = map_slices(df, lambda batch: [[len(batch)]], "size bigint").collect()
    assert [row.size for row in rows] == [10_000, 10_000, 10_000, 5_000]


def test_row_larger_than_slice_limit_is_not_split(session):
    texts = ["a", "b" * 3 * SLICE_BYTES, None, "c"]
    docs = documents(session, enumerate(texts)).coalesce(1)
    rows = map_slices(
        docs, lambda batch: batch.columns, "doc_id bigint, text string"
    ).collect()
    assert rows == list(enumerate(texts))


def test_reused_workers_release_sentencepiece_model(spark):
    def count_loaded_models(batch):
        gc.collect()
        return [[sum(type(obj).__name__ == "_Vocabulary" for obj in gc.get_objects())]]

    docs = spark.range(16, numPartitions=16).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    assert all(
        row.lossless
        for row in encode_pieces(docs, tokenizer_file_path(PIECE_MODEL)).collect()
    )
    assert [
        row.models
        for row in map_slices(docs, count_loaded_models, "models bigint").collect()
    ] == [0] * 16
