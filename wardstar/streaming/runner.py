"""Read a landing folder as a stream, and apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardstar.operators.joins import ID_RANGE
from wardstar.schemas.table import Table, Tables
from wardstar.session import run_concurrently
from wardstar.sources.scratch import scratch_scope
from wardstar.sources.store import MOST_PENDING_WRITES, Draft, Store


@dataclass(frozen=True)
class Schedule:
    """Trigger and compaction settings for a streaming query.

    Attributes:
        every: The trigger interval, such as ``"5 minutes"``. If unset, the query processes all
            available data and stops.
        compact_after: The number of upserts after which a table is compacted. Until then a batch
            writes only the changed rows, which are merged on read.
    """

    every: str | None = None
    compact_after: int = MOST_PENDING_WRITES


AVAILABLE_NOW = Schedule()


def read_landing(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the table's declared schema.

    ``files_per_batch`` limits the size of a micro-batch. Remaining files go into later batches.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(table.ddl).parquet(folder)


def start_versioned_query(
    stream: DataFrame,
    store: Store,
    initial_tables: Tables,
    update_fn: Callable[[Draft, DataFrame], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that publishes one version of the store for each micro-batch.

    Each version records its batch id, which makes writes idempotent: if the query stops after
    publishing but before Spark commits the batch, the replayed batch changes nothing. The Spark
    checkpoint is kept inside the store, so neither can be paired with another stream's.

    Args:
        initial_tables: The tables to initialize the store with, ignored once it has a version.
            Tables with an id range column are partitioned by it.
        update_fn: Applies one micro-batch to the draft of the next version.
    """
    latest = store.read()
    if not latest.version:
        initial_draft = latest.edit()

        def initialize_table(name: str) -> None:
            df = initial_tables[name]
            initial_draft.replace(
                name, df, partition_by=[ID_RANGE] if ID_RANGE in df.columns else []
            )

        run_concurrently(
            store.spark, [partial(initialize_table, name) for name in initial_tables]
        )
        latest = initial_draft.publish()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal latest
        if batch_id <= int(latest.properties.get("batch_id", -1)):
            # Evaluate the replayed batch anyway, as Spark only saves state for computed batches.
            batch.write.format("noop").mode("append").save()
            return
        draft = latest.edit()
        with scratch_scope(store.spark):
            update_fn(draft, batch)
        draft.compact_all(schedule.compact_after)
        draft.properties["batch_id"] = str(batch_id)
        latest = draft.publish()

    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
