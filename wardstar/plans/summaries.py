"""Control totals for loads and refreshes, computed from the published tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.logic import null_safe_equal
from wardstar.functions.numbers import TOTAL_TYPE, sum_money
from wardstar.operators.joins import prefilter_by_keys
from wardstar.operators.keys import get_max_key
from wardstar.operators.rows import union_all
from wardstar.plans.runs import get_last_run
from wardstar.schemas.star import FACT_ENCOUNTERS, STAR_TABLES
from wardstar.schemas.table import Table, Tables
from wardstar.sources.store import Snapshot, Store

# Warehouse table -> the source table it is loaded from.
_SOURCE_BY_TABLE = {
    "dim_specialty": "specialties",
    "dim_department": "departments",
    "dim_diagnosis": "diagnosis_codes",
    "dim_procedure": "procedure_codes",
    "dim_patient": "patients",
    "dim_provider": "providers",
    "fact_encounters": "encounters",
    "bridge_encounter_diagnoses": "encounter_diagnoses",
    "bridge_encounter_procedures": "encounter_procedures",
}

# Row count column -> table, for the tables that grow with every refresh.
_TABLE_BY_COUNT_COLUMN = {
    "patient_versions": "dim_patient",
    "provider_versions": "dim_provider",
    "facts": "fact_encounters",
    "diagnosis_links": "bridge_encounter_diagnoses",
    "procedure_links": "bridge_encounter_procedures",
}


def summarize_load(source: Tables, warehouse: Tables) -> DataFrame:
    """Return source row, loaded row and distinct key counts per table, plus total fact revenue."""

    def summarize_table(table: Table) -> DataFrame:
        source_name = _SOURCE_BY_TABLE.get(table.name)
        source_rows = (
            _row_count(source[source_name])
            if source_name
            else F.lit(None).cast("bigint")
        )
        counts_df = warehouse[table.name].agg(
            F.count("*").alias("row_count"),
            F.count_distinct(table.key).alias("distinct_keys"),
            _revenue_column(table),
        )
        return counts_df.select(
            _table_name_column(table), source_rows.alias("source_rows"), "*"
        )

    return union_all(map(summarize_table, STAR_TABLES))


def summarize_refresh(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return before, after, inserted, updated and removed row counts for each table.

    A row counts as updated if any column other than ``last_updated`` differs. If the refresh was
    append-only (all earlier files are still in use and none is patched), no row can differ, so the
    comparison is skipped. Otherwise the old and new rows are compared for every key written.
    """

    def summarize_table(table: Table) -> DataFrame:
        old_df = before[table.name]
        new_df = after[table.name]
        if after.only_appends_to(before, table.name):
            updated_count = F.lit(0).cast("bigint")
        else:
            compare_columns = [
                name for name in table.columns[1:] if name != "last_updated"
            ]
            written_df = after.written_since(before, table.name)
            rewritten_df = written_df.filter(
                F.col(table.key) <= get_max_key(old_df, table.key)
            )
            old_rows, new_rows = (
                prefilter_by_keys(df, rewritten_df, table.key)
                for df in (old_df, new_df)
            )
            joined_df = new_rows.alias("new").join(old_rows.alias("old"), table.key)
            updated_count = _row_count(
                joined_df.filter(~null_safe_equal("new", "old", compare_columns))
            )
        inserted_count = _row_count(
            new_df.filter(F.col(table.key) > get_max_key(old_df, table.key))
        )
        return new_df.agg(
            F.count("*").alias("rows_after"), _revenue_column(table)
        ).select(
            _table_name_column(table),
            _row_count(old_df).alias("rows_before"),
            inserted_count.alias("rows_inserted"),
            updated_count.alias("rows_updated"),
            (_row_count(old_df) + inserted_count - F.col("rows_after")).alias(
                "rows_removed"
            ),
            "*",
        )

    return union_all(map(summarize_table, STAR_TABLES))


def get_refresh_history(store: Store) -> DataFrame:
    """Return each refresh's run date, starting high-water mark, row counts and total revenue."""

    def summarize_snapshot(snapshot: Snapshot) -> DataFrame:
        revenue_df = snapshot[FACT_ENCOUNTERS.name].agg(
            _revenue_column(FACT_ENCOUNTERS)
        )
        return revenue_df.select(
            F.lit(get_last_run(snapshot).run_date).alias("run_date"),
            F.lit(get_last_run(snapshot).refreshed_from)
            .cast("date")
            .alias("high_water_mark"),
            *[
                _row_count(snapshot[name]).alias(column)
                for column, name in _TABLE_BY_COUNT_COLUMN.items()
            ],
            "*",
        )

    runs_df = union_all(
        summarize_snapshot(store.read(version)) for version in store.versions()
    )
    return runs_df.filter(F.isnotnull("high_water_mark"))


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def _row_count(df: DataFrame) -> Column:
    return df.select(F.count("*")).scalar()


def _revenue_column(table: Table) -> Column:
    name = "total_allowed_amount"
    return (
        sum_money(name) if table is FACT_ENCOUNTERS else F.lit(None).cast(TOTAL_TYPE)
    ).alias(name)
