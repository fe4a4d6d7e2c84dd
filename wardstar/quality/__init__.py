"""Data quality checks for source and warehouse tables, load validation rules and the error log."""
