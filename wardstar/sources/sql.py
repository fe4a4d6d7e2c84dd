"""Change log semantics in plain DuckDB SQL, for reuse in other packages' queries."""

from wardstar.schemas.source import SOURCE_TABLES


def updated_tables_sql(
    prefix: str = "updated_", changes_table: str = "source_changes"
) -> str:
    """Return a ``<prefix><table>`` CTE for each source table with its latest changes applied."""
    return ",".join(f"""
{prefix}{name} AS (
    SELECT {", ".join(table.columns)}
    FROM (
        SELECT * FROM {name}
        UNION ALL BY NAME
        SELECT * FROM {changes_table} WHERE source_table = '{name}' AND {table.key} IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY change_id DESC NULLS LAST) = 1
)""" for name, table in SOURCE_TABLES.items())
