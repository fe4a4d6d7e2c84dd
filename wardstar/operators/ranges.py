"""Co-partition tables by id range, so joining, numbering and writing them share one shuffle."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.logic import all_not_null
from wardstar.operators.rows import union_all

RANGE = "_range"

# Target row count for a sort or aggregation task. Adaptive query execution sizes partitions by
# compressed bytes, so it would put many millions of narrow rows in one task.
TASK_ROWS = 400_000

# Below this row count, a separate task is not worth the overhead.
_FEWEST_TASK_ROWS = 2**14

_SAMPLED_PER_RANGE = 100


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count (at least two) that uses the available cores and bounds rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _FEWEST_TASK_ROWS)
    )
    return max(math.ceil(rows / TASK_ROWS), parallelism, 2)


@dataclass(frozen=True)
class IdRanges:
    """Contiguous ranges of an integer column. Nulls belong to the first range.

    Attributes:
        starts: The inclusive lower bound of each range except the first.
    """

    on: str
    starts: Sequence[int]

    @classmethod
    def of(cls, on: str, *tables: DataFrame) -> "IdRanges":
        """Compute ranges with roughly equal row counts. The tables must be cheap to scan.

        The boundaries come from a sample, which affects only partitioning and never the results.
        """
        ids = union_all(df.select(on) for df in tables)
        row_count = ids.count()
        num_ranges = estimate_task_count(ids.sparkSession, row_count)
        fraction = min(1.0, _SAMPLED_PER_RANGE * num_ranges / max(row_count, 1))
        sampled_rows = ids.sample(fraction, seed=0).filter(all_not_null(on)).collect()
        sample = sorted(row[on] for row in sampled_rows) or [0]
        return cls(
            on, [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]
        )

    @property
    def count(self) -> int:
        """The number of ranges."""
        return len(self.starts) + 1

    @property
    def spreads_evenly(self) -> bool:
        """Whether there are multiple boundaries and no id is skewed enough to repeat as one."""
        return 1 < len(self.starts) == len(set(self.starts))

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's range index, found by binary search."""
        starts = _bigint_array_literal(self.starts)
        rows = rows.withColumn(RANGE, F.lit(0))
        for power in reversed(range(len(self.starts).bit_length())):
            candidate = F.col(RANGE) + 2**power
            meets_bound = F.get(starts, candidate - 1) <= F.col(self.on)
            rows = rows.withColumn(
                RANGE, F.when(meets_bound, candidate).otherwise(F.col(RANGE))
            )
        return rows

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition into one partition per range.

        Joins and aggregations whose keys include the range column need no further shuffle.
        """
        return self.label(rows).repartitionById(self.count, F.col(RANGE))


def row_number_in_range(*order_by: str) -> Column:
    """Return the 1-based row number within each range."""
    return F.row_number().over(Window.partitionBy(RANGE).orderBy(*order_by))


def compute_range_offset(labelled_df: DataFrame) -> Column:
    """Count rows per range and return each row's offset, the total size of the preceding ranges."""
    sizes = dict(labelled_df.groupBy(RANGE).count().collect())
    preceding_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    return _bigint_array_literal([0, *accumulate(preceding_sizes)])[F.col(RANGE)]


def _bigint_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")
