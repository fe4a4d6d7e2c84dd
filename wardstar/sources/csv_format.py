"""The CSV dialect used for deliveries and exports.

Fields are comma-separated and may be enclosed in double quotes, with embedded quotes doubled.
Whitespace is not trimmed. Spark's CSV reader tolerates stray quotes, missing fields and loosely
formatted numbers, so each input line is first validated against a regex built from its schema.
"""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.logic import all_of
from wardstar.functions.numbers import AMOUNT_TYPE
from wardstar.schemas.table import Field, Table
from wardstar.sources.store import FileFormat

WELL_FORMED = "well_formed"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Regex for the accepted format of each data type.
_VALUE_PATTERNS = {
    "int": r"-?\d++",
    "bigint": r"-?\d++",
    AMOUNT_TYPE: r"-?\d{1,10}(?:\.\d{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on strings of any length.
_TEXT_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_DIALECT = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILE_OPTIONS = _DIALECT | {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Exports write null as an empty field and the empty string as "". The reader only distinguishes
# them if nullValue is non-empty, so it is set to a random sentinel that no file will contain.
# Values may span lines, which makes files non-splittable, so the records per file are capped.
LOSSLESS_CSV = FileFormat(
    "csv",
    write_options=_FILE_OPTIONS | {"maxRecordsPerFile": "1000000"},
    read_options=_FILE_OPTIONS
    | {"mode": "FAILFAST", "multiLine": "true", "nullValue": uuid4().hex},
)


def get_delivery_schema(table: Table) -> Table:
    """Return a source table's schema for CSV deliveries, which omit ``updated_date``."""
    return replace(
        table, fields=tuple(f for f in table.fields if f.name != "updated_date")
    )


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each ``raw_line`` into typed columns and add a ``well_formed`` flag.

    Empty fields, quoted or not, become null. A line is malformed if it has the wrong field count,
    invalid quoting, a value of the wrong type, a string over its length limit or no primary key.
    """
    fields = get_delivery_schema(table).fields
    line = F.col("raw_line")
    matched_line = F.when(
        line.rlike(rf"\A{','.join(map(_field_pattern, fields))}\z"), line
    )
    raw_fields = F.from_csv(
        matched_line, ", ".join(f"{field.name} string" for field in fields), _DIALECT
    )
    # Using a generator parses each line once, instead of again for every filter on its fields.
    parsed = lines.select("*", F.inline(F.array(raw_fields)))

    def is_valid(field: Field) -> Column:
        raw_value = F.col(field.name)
        if field.length:
            return raw_value.isNull() | (F.length(raw_value) <= field.length)
        return raw_value.isNull() | raw_value.try_cast(field.type).isNotNull()

    well_formed = F.isnotnull(table.key) & all_of(map(is_valid, fields))
    typed_cols = {
        field.name: F.col(field.name).try_cast(field.type) for field in fields
    }
    return parsed.withColumns(typed_cols | {WELL_FORMED: well_formed})


def _field_pattern(field: Field) -> str:
    if field.type == "string":
        return _TEXT_FIELD_PATTERN
    value_pattern = f"(?:{_VALUE_PATTERNS[field.type]})?"
    return f'(?:{value_pattern}|"{value_pattern}")'
