"""Export warehouse tables as CSV files and verify that the round trip is lossless."""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.rows import union_all
from wardstar.schemas.star import BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES, FACT_ENCOUNTERS
from wardstar.schemas.table import Table, Tables
from wardstar.session import run_concurrently
from wardstar.sources.csv_format import LOSSLESS_CSV
from wardstar.sources.files import SharedPath
from wardstar.sources.store import Snapshot

EXPORTED_TABLES = (FACT_ENCOUNTERS, BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES)

# Identifies a directory as export output. Readers ignore files with a leading underscore.
_MARKER_FILE = "_WARDSTAR_EXPORT"


def export_warehouse(
    warehouse: Snapshot, target_dir: str, tables: Sequence[Table] = EXPORTED_TABLES
) -> Tables:
    """Export each table as portable CSV to ``<target_dir>/<table>/`` and read it back.

    All tables are written to a staging directory before being moved into place. Previous exports
    are archived under ``_previous`` rather than deleted.

    Raises:
        FileExistsError: If a table's directory exists but was not created by an export.
    """

    def build_path(*parts: str) -> SharedPath:
        return SharedPath(warehouse.spark, "/".join([target_dir, *parts]))

    table_names = [table.name for table in tables]
    run_id = uuid4().hex
    for name in table_names:
        if build_path(name).exists() and not build_path(name, _MARKER_FILE).exists():
            raise FileExistsError(f"{build_path(name)} was not written by an export")

    def stage_table(name: str) -> None:
        writer = warehouse[name].write.options(**LOSSLESS_CSV.write_options)
        writer.csv(str(build_path("_pending", f"{name}-{run_id}")))
        build_path("_pending", f"{name}-{run_id}", _MARKER_FILE).create_text(
            f"version {warehouse.version}\n"
        )

    run_concurrently(
        warehouse.spark, [partial(stage_table, name) for name in table_names]
    )
    for name in table_names:
        if build_path(name).exists():
            build_path(name).move_to(build_path("_previous", f"{name}-{run_id}"))
        build_path("_pending", f"{name}-{run_id}").move_to(build_path(name))
    return read_export(warehouse.spark, target_dir, tables)


def read_export(
    spark: SparkSession, export_dir: str, tables: Sequence[Table] = EXPORTED_TABLES
) -> Tables:
    """Read exported tables using their declared schemas."""
    reader = spark.read.options(**LOSSLESS_CSV.read_options)
    return {
        table.name: reader.csv(f"{export_dir}/{table.name}", table.ddl)
        for table in tables
    }


def verify_export(exported_tables: Tables, warehouse: Tables) -> DataFrame:
    """Count exported rows and rows that differ from the warehouse, per table and year.

    Checksums over all columns are compared first, which avoids shuffling the rows. A table is only
    compared row by row if its checksums differ.
    """
    fact_df = warehouse[FACT_ENCOUNTERS.name]

    def flag_changed_rows(table: Table) -> DataFrame:
        exported_df = exported_tables[table.name]
        stored_df = warehouse[table.name]
        if _compute_checksum(exported_df, table) == _compute_checksum(stored_df, table):
            return exported_df.withColumn("changed", F.lit(False))
        row_struct = F.struct(*table.columns)
        joined_df = exported_df.join(
            stored_df.select(table.key, row_struct.alias("stored")), table.key, "left"
        )
        return joined_df.withColumn("changed", ~row_struct.eqNullSafe(F.col("stored")))

    def aggregate_by_year(table: Table) -> DataFrame:
        count_exprs = F.count("*").alias("row_count"), F.count_if("changed").alias(
            "changed_rows"
        )
        if table is FACT_ENCOUNTERS:
            revenue_expr = F.sum("total_allowed_amount").alias("total_allowed_amount")
            totals_df = (
                flag_changed_rows(table)
                .groupBy("encounter_year")
                .agg(*count_exprs, revenue_expr)
            )
        else:
            totals_df = (
                flag_changed_rows(table)
                .groupBy("encounter_key")
                .agg(*count_exprs)
                .join(
                    fact_df.select("encounter_key", "encounter_year"),
                    "encounter_key",
                    "left",
                )
                .groupBy("encounter_year")
                .agg(
                    *[F.sum(name).alias(name) for name in ("row_count", "changed_rows")]
                )
            )
        return totals_df.withColumn("table_name", F.lit(table.name))

    tasks = [partial(aggregate_by_year, table) for table in EXPORTED_TABLES]
    return union_all(run_concurrently(fact_df.sparkSession, tasks)).select(
        "table_name",
        "encounter_year",
        "row_count",
        "total_allowed_amount",
        "changed_rows",
    )


def _compute_checksum(df: DataFrame, table: Table) -> tuple:
    """Return an order-independent checksum: the row count and four sums of 32-bit hash chunks."""
    # xxhash64 ignores nulls, so include a null mask in the hash.
    hash_input_df = df.select(
        F.struct(*table.columns), F.array(*map(F.isnull, table.columns))
    )
    hashes_df = hash_input_df.toDF("row", "nulls").select(
        F.xxhash64("row", "nulls").alias("one"),
        F.xxhash64("nulls", "row").alias("other"),
    )
    chunk_sums = [
        F.sum(F.shiftright(F.shiftleft(name, shift), 32))
        for name in hashes_df.columns
        for shift in (0, 32)
    ]
    return tuple(hashes_df.agg(F.count("*"), *chunk_sums).first())
