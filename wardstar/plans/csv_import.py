"""Import a CSV delivery into the typed source tables, enforcing key constraints.

Each non-header line is rejected with the first reason that applies:

* ``malformed``: it cannot be parsed as a valid record of its table.
* ``duplicate_key``: an earlier well-formed line, ordered by file name and line number, has the same
  primary key or unique key.
* ``missing_parent``: a foreign key matches no loaded row, so rejections cascade to child tables.

All other lines are loaded. Rejected lines are quarantined unchanged.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.logic import all_not_null, is_true
from wardstar.operators.rows import first_per_key, union_all
from wardstar.quality.error_log import as_findings, error_log
from wardstar.schemas.source import SOURCE_TABLES
from wardstar.schemas.table import Table, Tables
from wardstar.session import run_concurrently
from wardstar.sources.csv_format import WELL_FORMED, get_delivery_schema, parse_lines
from wardstar.sources.delivery import read_delivery
from wardstar.sources.scratch import materialize, scratch_scope
from wardstar.sources.store import Snapshot, Store

IMPORT_JOB = "source_csv_import"
QUARANTINE = "csv_quarantine"
SUMMARY = "csv_import_summary"

MALFORMED = "malformed"
DUPLICATE_KEY = "duplicate_key"
MISSING_PARENT = "missing_parent"

_LINE_KEY = ["file_name", "line_no"]
_ALL_TABLES = tuple(SOURCE_TABLES.values())


def csv_ingest(
    delivery_dir: str,
    store: Store,
    tables: Sequence[Table] = _ALL_TABLES,
    received_on: date | None = None,
) -> Snapshot:
    """Import a directory of CSV files; see ``import_lines``."""
    with scratch_scope(store.spark):
        return import_lines(
            read_delivery(store.spark, delivery_dir), store, tables, received_on
        )


def import_lines(
    lines_df: DataFrame,
    store: Store,
    tables: Sequence[Table] = _ALL_TABLES,
    received_on: date | None = None,
) -> Snapshot:
    """Atomically publish the given tables, their ancestors, the quarantine table and a summary.

    Tables from a previous import are overwritten, so the import is idempotent.

    Args:
        received_on: The ``updated_date`` to assign to patients and encounters, since deliveries
            do not include one. When set, the next refresh picks up all of these rows.
    """
    tables = _with_ancestors(tables)
    is_data_line = (F.col("line_no") != 1) & F.col("source_table").isin(
        [t.name for t in tables]
    )
    draft = store.begin()
    with scratch_scope(store.spark):
        data_lines_df = materialize(
            lines_df.filter(is_data_line).select(
                *_LINE_KEY, "raw_line", "source_table"
            ),
            partition_by=["source_table"],
        )
        candidates = _validate_lines(data_lines_df, tables)
        valid_tables = {
            t.name: _select_valid_records(candidates[t.name], t, received_on)
            for t in tables
        }
        rejected_dfs = (
            _find_rejected_lines(data_lines_df, table, candidates[table.name])
            for table in tables
        )
        draft.replace_all({QUARANTINE: union_all(rejected_dfs), **valid_tables})
        draft.replace(SUMMARY, _build_import_summary(data_lines_df, draft, tables))
    return draft.publish()


def log_quarantine(
    imported_tables: Tables, warehouse_store: Store, run_date: date
) -> DataFrame:
    """Add an import's rejected lines to the warehouse error log and return the full log."""
    reject_reason = F.col("verdict")
    message = F.concat(F.lit("Line rejected: "), reject_reason)
    finding_cols = F.col("source_table"), F.col("line_no"), reject_reason, message
    findings_df = as_findings(
        imported_tables[QUARANTINE], *finding_cols, location=F.col("file_name")
    )
    return error_log(findings_df, warehouse_store, IMPORT_JOB, run_date)


def _validate_lines(lines_df: DataFrame, tables: Sequence[Table]) -> Tables:
    """Return each table's well-formed, deduplicated records, flagged for foreign key validity."""
    candidates = {}

    def validate_table(table: Table) -> None:
        deduped_df = _deduplicate_by_primary_key(
            parse_lines(_filter_table_lines(lines_df, table), table), table
        )
        candidates[table.name] = materialize(
            _check_foreign_keys(deduped_df, table, candidates)
        )

    for _, tables_at_depth in groupby(
        sorted(tables, key=_dependency_depth), key=_dependency_depth
    ):
        run_concurrently(
            lines_df.sparkSession,
            [partial(validate_table, table) for table in tables_at_depth],
        )
    return candidates


def _filter_table_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    return lines_df.filter(F.col("source_table") == table.name)


def _with_ancestors(tables: Iterable[Table]) -> list[Table]:
    lineages = (
        [*_with_ancestors(field.references for field in table.foreign_keys), table]
        for table in tables
    )
    return list(dict.fromkeys(table for lineage in lineages for table in lineage))


def _dependency_depth(table: Table) -> int:
    return max(
        (_dependency_depth(field.references) + 1 for field in table.foreign_keys),
        default=0,
    )


def _deduplicate_by_primary_key(parsed_df: DataFrame, table: Table) -> DataFrame:
    df = parsed_df.filter(WELL_FORMED).select(
        *_LINE_KEY, *get_delivery_schema(table).columns
    )
    df = first_per_key(df, [table.key], _LINE_KEY)
    for unique_cols in table.unique:
        # Nulls never violate a unique constraint, so keep such rows distinct by their primary key.
        df = df.withColumn(
            "exempt", F.when(~all_not_null(*unique_cols), F.col(table.key))
        )
        df = first_per_key(df, [*unique_cols, "exempt"], _LINE_KEY).drop("exempt")
    return df


def _check_foreign_keys(df: DataFrame, table: Table, candidates: Tables) -> DataFrame:
    df = df.withColumn("has_parents", F.lit(True))
    for field in table.foreign_keys:
        parent = field.references
        valid_parents_df = candidates[parent.name].filter("has_parents")
        parent_keys_df = valid_parents_df.select(
            F.col(parent.key).alias(field.name), F.lit(True).alias("found")
        )
        has_parents = F.col("has_parents") & (
            F.isnull(field.name) | F.isnotnull("found")
        )
        df = df.join(parent_keys_df, field.name, "left").withColumn(
            "has_parents", has_parents
        )
        df = df.drop("found")
    return df


def _select_valid_records(
    candidates_df: DataFrame, table: Table, received_on: date | None
) -> DataFrame:
    dated_df = candidates_df.withColumn("updated_date", F.lit(received_on).cast("date"))
    return dated_df.filter("has_parents").select(*table.columns)


def _find_rejected_lines(
    lines_df: DataFrame, table: Table, candidates_df: DataFrame
) -> DataFrame:
    """Return the rejected lines, joining on file name and line number to avoid hot-key skew."""
    fk_status_df = candidates_df.select(*_LINE_KEY, "has_parents")
    joined_df = _filter_table_lines(lines_df, table).join(
        fk_status_df, _LINE_KEY, "left"
    )
    reject_reason = (
        F.when(~F.col(WELL_FORMED), MALFORMED)
        .when(F.isnull("has_parents"), DUPLICATE_KEY)
        .otherwise(MISSING_PARENT)
    )
    rejected_df = parse_lines(joined_df.filter(~is_true(F.col("has_parents"))), table)
    return rejected_df.select(
        "source_table", *_LINE_KEY, reject_reason.alias("verdict"), "raw_line"
    )


def _build_import_summary(
    data_lines_df: DataFrame, imported_tables: Tables, tables: Sequence[Table]
) -> DataFrame:
    """Count each table's input, quarantined and loaded rows independently of each other."""
    table_names = [table.name for table in tables]
    all_tables_df = data_lines_df.sparkSession.range(1).select(
        F.explode(F.lit(table_names)), F.lit(None)
    )
    counter_dfs = [
        all_tables_df,
        data_lines_df.select("source_table", F.lit("data_lines")),
        imported_tables[QUARANTINE].select("source_table", "verdict"),
        *(
            imported_tables[name].select(F.lit(name), F.lit("loaded"))
            for name in table_names
        ),
    ]
    counter_names = ("data_lines", MALFORMED, DUPLICATE_KEY, MISSING_PARENT, "loaded")
    return (
        union_all(df.toDF("table_name", "counter") for df in counter_dfs)
        .groupBy("table_name")
        .agg(
            *[
                F.count_if(F.col("counter") == name).alias(name)
                for name in counter_names
            ]
        )
    )
