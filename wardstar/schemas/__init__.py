"""Table schemas: column types, keys, length limits and defaults."""
