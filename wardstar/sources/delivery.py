"""Read a directory of CSV files as numbered lines, so rejected lines can be traced to their source.

The table is inferred from the path prefix: ``billing.csv``, ``billing_0007.csv`` and
``billing/2026/march.csv`` all map to ``billing``. A large file may arrive in chunks, each under
``source_table=<table>/file_name=<name>/first_line=<number>/``. Their lines are reported with the
original file's name and line numbers.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardstar.functions.numbers import zero_if_null
from wardstar.sources.files import SharedPath
from wardstar.sources.scratch import materialize

# Alternative table names used by upstream systems.
_TABLE_ALIASES = {"diagnoses": "diagnosis_codes", "procedures": "procedure_codes"}

_CHUNK_PATH_PATTERN = (
    r"(?:^|/)source_table=([^/]*)/file_name=([^/]*)/first_line=(-?\d+)/"
)


def read_delivery(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Return ``source_table``, ``file_name``, ``line_no`` and ``raw_line`` for every line."""
    return number_lines(scan_lines(spark.read, delivery_dir), delivery_dir)


def scan_lines(
    reader: DataFrameReader | DataStreamReader, delivery_dir: str
) -> DataFrame:
    """Read LF- or CRLF-terminated lines, each with its file URI and input split offset."""
    return reader.text(delivery_dir, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.regexp_replace("value", r"\r\z", "").alias("raw_line"),
    )


def number_lines(lines: DataFrame, delivery_dir: str) -> DataFrame:
    """Assign 1-based line numbers within each file, even when it is read by multiple tasks.

    Each task numbers its own lines, then each split is offset by the line counts of earlier splits.
    The per-task numbers are materialized first, because a rescan might split the files differently.
    """
    path = _relative_path(
        F.col("uri"), SharedPath(lines.sparkSession, delivery_dir).depth()
    )
    chunk_table, chunk_file, first_line = (
        F.nullif(F.regexp_extract(path, _CHUNK_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    table = F.coalesce(
        chunk_table, F.regexp_extract(path, r"^([^/]*?)(?:_\d+)?(?:/|\.csv)", 1)
    )
    labelled = lines.withColumn("source_table", table).replace(
        _TABLE_ALIASES, subset="source_table"
    )
    indexed = materialize(
        labelled.withColumn("counter", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("uri").orderBy("split"))
    chunk_offset = zero_if_null(first_line.cast("bigint") - 1)
    split_offsets = (
        indexed.groupBy("source_table", "uri", "split")
        .agg(F.count("*").alias("lines"), F.max("counter").alias("last_counter"))
        .withColumns(
            {
                "file_name": _percent_decode(
                    F.coalesce(_percent_decode(chunk_file), path)
                ),
                "offset": chunk_offset + cumulative_lines - F.col("last_counter"),
            }
        )
    )
    line_no = (F.col("counter") + F.col("offset")).alias("line_no")
    numbered = indexed.join(
        materialize(split_offsets), ["source_table", "uri", "split"]
    )
    return numbered.select("source_table", "file_name", line_no, "raw_line")


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _relative_path(uri: Column, base_depth: int) -> Column:
    return F.regexp_replace(uri, rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{base_depth}}}/", "")
