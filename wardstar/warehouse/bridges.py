"""Bridge tables for the many-to-many links from facts to diagnoses and procedures."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.logic import all_of
from wardstar.operators.joins import prefilter_by_keys
from wardstar.operators.keys import get_max_key, assign_keys_by_range
from wardstar.operators.ranges import (
    RANGE,
    IdRanges,
    row_number_in_range,
    compute_range_offset,
    estimate_task_count,
)
from wardstar.operators.rows import exclude_existing
from wardstar.schemas.source import ENCOUNTER_DIAGNOSES, ENCOUNTER_PROCEDURES
from wardstar.schemas.star import (
    BRIDGE_DIAGNOSES,
    BRIDGE_PROCEDURES,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
)
from wardstar.schemas.table import Table, Tables
from wardstar.sources.change_log import changed_since
from wardstar.sources.scratch import materialize


@dataclass(frozen=True)
class Bridge:
    """A bridge table together with the source link table and dimension it is built from.

    Attributes:
        detail: The column that distinguishes an encounter's links to the same code. It is
            compared with null-safe equality.
    """

    table: Table
    links: Table
    dimension: Table
    detail: str

    def all_rows(self, source: Tables, warehouse: Tables) -> DataFrame:
        """Return each distinct link between a fact and a known code.

        Links and facts are co-partitioned by encounter id range, so each task joins, deduplicates
        and assigns keys to a bounded range. If one encounter is skewed enough to fill a range, its
        links are also partitioned by code.
        """
        links = source[self.links.name]
        fact = warehouse["fact_encounters"]
        key = self.table.key
        ranges = IdRanges.of("encounter_id", links, fact)
        if not ranges.spreads_evenly:
            return self._keyed(
                self._known_links(links, fact, warehouse), 0, ranges.count
            )
        distinct_links = ranges.deal(links.select(*self._identity)).distinct()
        resolved = self._known_links(
            distinct_links, ranges.deal(fact), warehouse, ["encounter_id", RANGE]
        )
        row_number = row_number_in_range(
            *self._identity, "encounter_key", self.dimension.key
        )
        numbered = materialize(resolved.withColumn(key, row_number), dense=True)
        keyed = numbered.withColumn(key, compute_range_offset(numbered) + F.col(key))
        return keyed.select(*self.table.columns)

    def new_rows(self, source: Tables, warehouse: Tables, mark: date) -> DataFrame:
        """Return the links missing from the bridge for facts loaded since the high-water mark."""
        stored = warehouse[self.table.name]
        loaded_facts = changed_since(warehouse["fact_encounters"], ["load_date"], mark)
        recent_facts = materialize(loaded_facts.select("encounter_id", "encounter_key"))
        # Later loads get higher keys, so this bound lets the scan skip the older bridge files.
        min_recent_key = recent_facts.select(F.min("encounter_key")).scalar()
        links = prefilter_by_keys(source[self.links.name], recent_facts, "encounter_id")
        missing = exclude_existing(
            self._known_links(links, recent_facts, warehouse),
            stored.filter(F.col("encounter_key") >= min_recent_key),
            self._identity,
        )
        return self._keyed(materialize(missing), get_max_key(stored, self.table.key))

    def corrections(
        self, source: Tables, warehouse: Tables, encounters: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Reconcile the bridge with the source and return the rows to insert and to delete.

        Args:
            encounters: The ids of the encounters to compare. Defaults to all encounters.
        """
        tables = (
            source[self.links.name],
            warehouse["fact_encounters"],
            warehouse[self.table.name],
        )
        max_key = get_max_key(tables[-1], self.table.key)
        code_id, join_keys = self.dimension.natural_key, ["encounter_id"]
        if encounters is not None:
            tables = (
                prefilter_by_keys(df, encounters, "encounter_id") for df in tables
            )
        elif (ranges := IdRanges.of("encounter_id", *tables)).spreads_evenly:
            tables, join_keys = map(ranges.deal, tables), [*join_keys, RANGE]
        links, fact, stored = tables
        expected = self._known_links(links, fact, warehouse, join_keys, "left")
        has_fact = F.isnotnull("new.encounter_key")
        keys_match = all_of(
            F.col(f"new.{name}") == F.col(f"old.{name}")
            for name in (*join_keys, code_id)
        )
        keys_match &= F.equal_null(f"new.{self.detail}", f"old.{self.detail}")
        is_missing = has_fact & F.isnull(f"old.{self.table.key}")
        value_cols = self.table.columns[1:]
        differences = (
            expected.alias("new")
            .join(stored.alias("old"), keys_match & has_fact, "full")
            .filter(is_missing | F.isnull("new.encounter_id"))
            .select(
                f"old.{self.table.key}",
                *[
                    F.coalesce(f"new.{name}", f"old.{name}").alias(name)
                    for name in value_cols
                ],
            )
        )
        if encounters is not None:
            differences = differences.join(
                encounters.hint("merge"), "encounter_id", "left_semi"
            )
        differences = materialize(differences.select(*self.table.columns))
        missing = differences.filter(F.isnull(self.table.key)).select(*value_cols)
        return self._keyed(missing, max_key), differences.filter(
            F.isnotnull(self.table.key)
        )

    @property
    def _identity(self) -> list[str]:
        return ["encounter_id", self.dimension.natural_key, self.detail]

    def _known_links(
        self,
        links: DataFrame,
        facts: DataFrame,
        warehouse: Tables,
        on: Sequence[str] = ("encounter_id",),
        how: str = "inner",
    ) -> DataFrame:
        code_id = self.dimension.natural_key
        fact_keys = facts.select(*on, "encounter_key")
        return (
            links.select(*on, code_id, self.detail)
            .filter(F.isnotnull("encounter_id"))
            .join(fact_keys.hint("merge") if RANGE in on else fact_keys, list(on), how)
            .join(
                warehouse[self.dimension.name].select(code_id, self.dimension.key),
                code_id,
            )
        )

    def _keyed(
        self, links: DataFrame, after: Column | int, tasks: int | None = None
    ) -> DataFrame:
        """Deduplicate links and assign surrogate keys, using one range shuffle for both.

        Args:
            tasks: The number of range partitions. By default it is estimated from the row count.
        """
        tasks = tasks or estimate_task_count(links.sparkSession, links.count())
        distinct_links = links.repartitionByRange(tasks, *self._identity).distinct()
        keyed = assign_keys_by_range(
            distinct_links, self._identity, self.table.key, after
        )
        return keyed.select(*self.table.columns)


DIAGNOSES = Bridge(
    BRIDGE_DIAGNOSES, ENCOUNTER_DIAGNOSES, DIM_DIAGNOSIS, "diagnosis_sequence"
)
PROCEDURES = Bridge(
    BRIDGE_PROCEDURES, ENCOUNTER_PROCEDURES, DIM_PROCEDURE, "procedure_date"
)
BRIDGES = (DIAGNOSES, PROCEDURES)
