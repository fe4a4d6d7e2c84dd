"""Change log streams that maintain a table mirror, the provider history and the full warehouse."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.operators.joins import semi_join_keys
from wardstar.operators.rows import last_per_key, empty_dataframe
from wardstar.plans.change_batch import refresh_from_changes
from wardstar.plans.refresh import PatientMode
from wardstar.schemas.source import PROVIDERS
from wardstar.schemas.table import Table, Tables
from wardstar.sources.change_log import filter_table_changes, get_latest_changes
from wardstar.sources.store import Draft, Store
from wardstar.streaming.runner import AVAILABLE_NOW, Schedule, start_versioned_query
from wardstar.warehouse.dimensions import PROVIDER_TRACKED_COLUMNS
from wardstar.warehouse.history import provider_history

PROVIDER_HISTORY = "provider_history"
PROVIDER_CHANGES = "provider_changes"


def stream_mirror(
    changes: DataFrame,
    table: Table,
    extract: DataFrame,
    store: Store,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a mirror of a source table, with the ``last_change_id`` of each record.

    Spark's state store holds the latest change per key, so an older change that arrives out of
    order cannot overwrite it, and no micro-batch has to read the mirror.
    """
    latest_changes = get_latest_changes(changes, table).withColumnRenamed(
        "change_id", "last_change_id"
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert(table.name, batch_df, table.key)

    initial_tables = {
        table.name: extract.withColumn("last_change_id", F.lit(None).cast("bigint"))
    }
    return start_versioned_query(
        latest_changes, store, initial_tables, process_batch, schedule, "update"
    )


def stream_provider_history(
    changes: DataFrame,
    providers: DataFrame,
    load_date: date,
    store: Store,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the SCD Type 2 provider history, including late-arriving changes.

    A late change can split a version or make a later one redundant. Each provider's last change per
    day is therefore stored, and the history of every provider in a batch is rebuilt from that log.
    """
    provider_changes = filter_table_changes(changes, PROVIDERS).select(
        "change_id",
        "source_table",
        "updated_date",
        "provider_id",
        *PROVIDER_TRACKED_COLUMNS,
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        daily_changes = last_per_key(
            batch_df, ["provider_id", "updated_date"], ["change_id"]
        )
        new_changes = draft.append(PROVIDER_CHANGES, daily_changes)
        extract, change_log = (
            semi_join_keys(df, new_changes, "provider_id")
            for df in (providers, draft[PROVIDER_CHANGES])
        )
        draft.upsert(
            PROVIDER_HISTORY,
            provider_history(extract, change_log, load_date),
            "provider_id",
        )

    initial_history = provider_history(
        providers, empty_dataframe(store.spark, provider_changes.schema), load_date
    )
    return start_versioned_query(
        provider_changes,
        store,
        {PROVIDER_HISTORY: initial_history},
        process_batch,
        schedule,
    )


def stream_warehouse_refresh(
    changes: DataFrame,
    extract: Tables,
    store: Store,
    schedule: Schedule = AVAILABLE_NOW,
    today: Callable[[], date] = date.today,
    patient_mode: PatientMode = "history",
) -> StreamingQuery:
    """Refresh a loaded warehouse from each batch of the change log; see ``refresh_from_changes``.

    A batch that fails validation is not published and stops the stream.

    Args:
        extract: The source tables that the warehouse was loaded from.
        today: Returns the latest allowed run date. Called once per batch.
    """
    if not store.versions():
        raise ValueError(f"No full load has been published in {store.root}")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        refresh_from_changes(draft, extract, batch_df, today(), patient_mode)

    return start_versioned_query(changes, store, {}, process_batch, schedule)
