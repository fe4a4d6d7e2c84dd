"""Streaming jobs for claim ingestion, billing totals per encounter and unbilled encounters."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.functions.logic import all_not_null, is_true
from wardstar.functions.numbers import sum_money
from wardstar.operators.joins import (
    ID_RANGE,
    prune_id_ranges,
    semi_join_keys,
    with_id_range,
)
from wardstar.operators.rows import (
    last_per_key,
    collect_scalar,
    empty_dataframe,
    exclude_existing,
    union_all,
)
from wardstar.plans.csv_import import MALFORMED, QUARANTINE
from wardstar.schemas.source import BILLING
from wardstar.schemas.table import Tables
from wardstar.sources.change_log import filter_table_changes
from wardstar.sources.csv_format import WELL_FORMED, parse_lines
from wardstar.sources.delivery import number_lines, scan_lines
from wardstar.sources.scratch import materialize
from wardstar.sources.store import Draft, Store
from wardstar.streaming.runner import AVAILABLE_NOW, Schedule, start_versioned_query

CLAIMS = "claims"
BILLING_TOTALS = "billing_totals"
BILLING_STATUS = "billing_status"

# Number of days after discharge within which an encounter should have its first claim.
BILLING_DEADLINE_DAYS = 30


def stream_csv_claims(
    input_dir: str, store: Store, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest claim CSV files as they arrive, quarantining malformed lines and dropping duplicates.

    A line is a duplicate if all six of its values match an existing claim.
    """
    raw_lines = scan_lines(store.spark.readStream, input_dir)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        lines = number_lines(batch_df, input_dir).filter(F.col("line_no") != 1)
        parsed = materialize(parse_lines(lines, BILLING))
        claims = parsed.filter(WELL_FORMED).select(*BILLING.columns).distinct()
        # IDs are mostly increasing, so this lower bound lets the scan skip most existing files.
        existing_claims = draft[CLAIMS].filter(
            F.col("billing_id") >= collect_scalar(parsed, F.min("billing_id"))
        )
        draft.append(CLAIMS, exclude_existing(claims, existing_claims, BILLING.columns))
        malformed = parsed.filter(~F.col(WELL_FORMED)).withColumn(
            "verdict", F.lit(MALFORMED)
        )
        draft.append(
            QUARANTINE, malformed.select("file_name", "line_no", "verdict", "raw_line")
        )

    schema = parse_lines(raw_lines, BILLING).select(*BILLING.columns).schema
    return start_versioned_query(
        raw_lines,
        store,
        {CLAIMS: empty_dataframe(store.spark, schema)},
        process_batch,
        schedule,
    )


def stream_billing_totals(
    changes: DataFrame,
    billing: DataFrame,
    store: Store,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep each encounter's billing totals current from new, late and corrected claims.

    A changed claim withdraws what it contributed before and adds what it contributes now. The other
    claims of its encounter are not summed again, however many there are, and a batch reads only
    the id ranges that it touches.
    """
    columns = [
        "billing_id",
        "encounter_id",
        "claim_amount",
        "allowed_amount",
        "change_id",
    ]

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        incoming_claims = materialize(
            last_per_key(batch_df, ["billing_id"], ["change_id"])
        )
        previous_claims = materialize(
            _lookup_by_keys(draft[CLAIMS], incoming_claims, "billing_id")
        )
        latest_claims = last_per_key(
            previous_claims.unionByName(incoming_claims), ["billing_id"], ["change_id"]
        )
        upserted_claims = draft.upsert(
            CLAIMS, with_id_range(latest_claims, "billing_id"), "billing_id"
        )
        deltas = _to_billing_deltas(upserted_claims, 1).unionByName(
            _to_billing_deltas(previous_claims, -1)
        )
        totals = _sum_billing_deltas(
            _lookup_by_keys(draft[BILLING_TOTALS], deltas, "encounter_id").unionByName(
                deltas
            )
        )
        draft.upsert(
            BILLING_TOTALS, with_id_range(totals, "encounter_id"), "encounter_id"
        )

    claims = billing.withColumn("change_id", F.lit(None).cast("bigint")).select(
        *columns
    )
    initial_tables = {
        CLAIMS: with_id_range(claims, "billing_id"),
        BILLING_TOTALS: with_id_range(
            _sum_billing_deltas(_to_billing_deltas(claims, 1)), "encounter_id"
        ),
    }
    return start_versioned_query(
        filter_table_changes(changes, BILLING).select(*columns),
        store,
        initial_tables,
        process_batch,
        schedule,
    )


def read_billing_totals(tables: Tables) -> DataFrame:
    """Read the billing totals, excluding encounters whose claims have all been reassigned."""
    return tables[BILLING_TOTALS].filter(F.col("billing_count") > 0).drop(ID_RANGE)


def stream_unbilled_encounters(
    encounters: DataFrame,
    claims: DataFrame,
    store: Store,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each encounter's billing deadline and first claim date from two streams.

    A stream-stream join would have to keep every claim in state. Aggregating the union keeps only
    two dates per encounter and is independent of arrival order.
    """
    due_date = F.date_add(F.to_date("discharge_date"), BILLING_DEADLINE_DAYS).alias(
        "due_date"
    )
    deadlines = encounters.select("encounter_id", due_date)
    claim_dates = claims.select("encounter_id", "claim_date")
    status = (
        union_all(
            df.filter(all_not_null(*df.columns)) for df in (deadlines, claim_dates)
        )
        .groupBy("encounter_id")
        .agg(
            F.max("due_date").alias("due_date"),
            F.min("claim_date").alias("first_claim_date"),
        )
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert(BILLING_STATUS, batch_df, "encounter_id")

    initial_tables = {BILLING_STATUS: empty_dataframe(store.spark, status.schema)}
    return start_versioned_query(
        status, store, initial_tables, process_batch, schedule, "update"
    )


def read_unbilled_encounters(tables: Tables, as_of: date) -> DataFrame:
    """Read the encounters due by ``as_of`` that have no claim dated on or before their deadline."""
    billed_on_time = is_true(F.col("first_claim_date") <= F.col("due_date"))
    return tables[BILLING_STATUS].filter(
        (F.col("due_date") <= F.lit(as_of)) & ~billed_on_time
    )


def _lookup_by_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    return semi_join_keys(prune_id_ranges(df, keys_df, on), keys_df, on)


def _to_billing_deltas(claims: DataFrame, sign: int) -> DataFrame:
    return claims.filter(all_not_null("encounter_id")).select(
        "encounter_id",
        F.lit(sign).alias("billing_count"),
        (sign * F.col("claim_amount")).alias("total_claim_amount"),
        (sign * F.col("allowed_amount")).alias("total_allowed_amount"),
    )


def _sum_billing_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("encounter_id").agg(
        F.sum("billing_count").alias("billing_count"),
        *[
            sum_money(name).alias(name)
            for name in ("total_claim_amount", "total_allowed_amount")
        ],
    )
