"""Shared test helpers."""

import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardstar.schemas.source import CSV_LINES, SOURCE_CHANGES, SOURCE_TABLES
from wardstar.schemas.table import Table, Tables
from wardstar.session import build_session
from wardstar.sources.extract import LazySource

ALL_TABLES = {
    **SOURCE_TABLES,
    SOURCE_CHANGES.name: SOURCE_CHANGES,
    CSV_LINES.name: CSV_LINES,
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# Maps each schema type to its Arrow type and a parser for test values written as strings.
_ARROW_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(12,2)": (pa.decimal128(12, 2), Decimal),
}


def start_session() -> SparkSession:
    """Start a local session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_arrow_table(table: Table, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table with the given schema from tuples or dicts. Omitted fields are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    columns = {}
    for field in table.fields:
        arrow_type, parse = _ARROW_TYPES[field.type]
        values = (record.get(field.name) for record in records)
        parsed = [parse(value) if isinstance(value, str) else value for value in values]
        columns[field.name] = pa.array(parsed, arrow_type)
    return pa.table(columns)


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame with the given table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def make_source_tables(spark: SparkSession, rows_by_table: dict[str, list]) -> Tables:
    """Build the ten source tables. Omitted tables are empty."""
    return LazySource(
        lambda table: make_df(spark, table, rows_by_table.get(table.name, []))
    )


def data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(source_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB on a directory of Parquet tables; return Spark-style dtypes and rows."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(sql)
        dtypes = [(column[0], str(column[1]).lower()) for column in result.description]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ], result.fetchall()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain nulls, using doubles only as tie-breakers."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(0,) if isinstance(v, float | None) else (1, v) for v in row]
        return exact_key, [v if isinstance(v, float) else 0.0 for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows(df.select(*columns or "*").collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_sql(
    df: DataFrame, source_dir: str, sql: str, allow_empty: bool = False
) -> None:
    """Assert that column names, types and rows match DuckDB, with a tolerance for doubles only."""
    expected_dtypes, expected = run_sql(source_dir, sql)
    assert expected or allow_empty, "Two empty results prove nothing"
    assert df.dtypes == expected_dtypes
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9)
    return value == wanted
