"""Read an extract directory with one ``<table>.parquet`` file or directory per source table."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from wardstar.schemas.source import SOURCE_TABLES
from wardstar.schemas.table import Table, Tables


class LazySource(Mapping[str, DataFrame]):
    """Lazy, cached mapping of the ten source tables, so a job loads only the tables it uses."""

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._open_table = cache(load_table)
        self._opening = {name: Lock() for name in SOURCE_TABLES}

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening[name]:
            return self._open_table(SOURCE_TABLES[name])

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)


def read_table(spark: SparkSession, table: Table, source_dir: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{source_dir}/{table.name}.parquet")


def read_source(spark: SparkSession, source_dir: str) -> Tables:
    """Return the source tables of an extract, keyed by name."""
    return LazySource(lambda table: read_table(spark, table, source_dir))
