"""Classes for defining table schemas, and a helper to conform DataFrames to them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.numbers import checked_cast

# DataFrames keyed by table name: a source extract, a stored warehouse or a plain dict.
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        length: Maximum string length, in code points.
        required: Whether a null value is a constraint violation.
        default: Value to use when a batch omits the column.
        references: The referenced table, if the column is a foreign key.
    """

    name: str
    type: str
    length: int | None = None
    required: bool = False
    default: object = None
    references: "Table | None" = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    Parquet does not enforce constraints, so imports and audits read them from this definition.

    Attributes:
        unique: Column sets with a unique constraint, in addition to the primary key.
        natural_key: The column that identifies a warehouse row in the source system.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    natural_key: str | None = None

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The column names in declared order."""
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table."""
        return [field for field in self.fields if field.references]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


def conform_schema(batch: DataFrame, table: Table) -> DataFrame:
    """Align a batch with a table schema by column name and cast it to the declared types.

    Missing columns are filled with their defaults, while explicit nulls are preserved. A value
    that cannot be cast to its declared type fails the job.

    Raises:
        ValueError: If the batch has a column that is not in the table schema.
    """
    input_types = dict(batch.dtypes)
    unknown_cols = sorted(input_types.keys() - set(table.columns))
    if unknown_cols:
        raise ValueError(f"{table.name} has no column {', '.join(unknown_cols)}")

    def conform_column(field: Field) -> Column:
        if field.name not in input_types:
            return F.lit(field.default).cast(field.type)
        if input_types[field.name] == field.type:
            return F.col(field.name)
        return checked_cast(F.col(field.name), field.type, field.name)

    return batch.select(
        *[conform_column(field).alias(field.name) for field in table.fields]
    )
