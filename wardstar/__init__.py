"""Wardstar: a hospital encounter data warehouse built on PySpark.

Loads a hospital's normalized tables into a star schema, refreshes it incrementally, runs data
quality checks, and reports on volume, coding, readmissions and revenue.
"""

__version__ = "0.1.0"
