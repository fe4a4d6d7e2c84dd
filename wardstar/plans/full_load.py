"""Run a full load of the star schema from the source tables."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from wardstar.defaults import CALENDAR_END, CALENDAR_START
from wardstar.plans.runs import record_run
from wardstar.quality import load_rules
from wardstar.quality.error_log import error_log, skipped_findings
from wardstar.schemas.star import DIMENSIONS, FACT_DIMENSIONS
from wardstar.schemas.table import Table, Tables
from wardstar.session import run_concurrently
from wardstar.sources.scratch import materialize, scratch_scope
from wardstar.sources.store import Draft, Snapshot, Store
from wardstar.warehouse import dimensions, facts
from wardstar.warehouse.bridges import BRIDGES, Bridge

LOAD_JOB = "load_fact_encounters"

# Date-range queries and upserts touch only the relevant partitions. Partition by month for very
# large fact tables.
BY_YEAR = ("encounter_year",)
BY_MONTH = ("encounter_year", "encounter_month")


def build_warehouse(
    source: Tables,
    store: Store,
    run_date: date,
    *,
    calendar: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
    partition_by: Sequence[str] = BY_YEAR,
) -> Snapshot:
    """Overwrite all eleven tables: dimensions first, then the fact table, then the bridges.

    The source is assumed to be complete through the end of the run date, so the high-water mark
    for the first refresh is set to the following day.

    Raises:
        LoadValidationError: If a fact row has no patient. Readers still see the previous snapshot.
    """
    draft = store.begin()
    record_run(draft, run_date, high_water_mark=run_date + timedelta(days=1))
    with scratch_scope(store.spark):
        load_dimensions(draft, source, run_date, calendar=calendar)
        rejected_df = load_fact(draft, source, run_date, partition_by=partition_by)
        finish_load(
            draft, rejected_df, partial(load_bridges, draft, source), LOAD_JOB, run_date
        )
    return draft.publish()


def build_mart(
    source: Tables,
    store: Store,
    run_date: date,
    measures: Sequence[facts.Measure] = (),
    bridges: Sequence[Bridge] = (),
) -> Snapshot:
    """Publish a data mart containing only the given fact measures and bridge tables.

    A single-purpose mart avoids reading the link and claim tables that it does not need.
    """
    draft = store.begin()
    required_dimensions = [*FACT_DIMENSIONS, *(bridge.dimension for bridge in bridges)]
    with scratch_scope(store.spark):
        load_dimensions(draft, source, run_date, required_dimensions)
        load_fact(draft, source, run_date, measures)
        load_bridges(draft, source, bridges)
    return draft.publish()


def load_dimensions(
    draft: Draft,
    source: Tables,
    run_date: date,
    tables: Sequence[Table] = DIMENSIONS,
    calendar: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
) -> None:
    """Overwrite the given dimensions. They are independent, so they load concurrently."""
    builders = {
        "dim_date": lambda: dimensions.dim_date(draft.spark, *calendar),
        "dim_specialty": lambda: dimensions.dim_specialty(source["specialties"]),
        "dim_department": lambda: dimensions.dim_department(source["departments"]),
        "dim_encounter_type": lambda: dimensions.dim_encounter_type(
            source["encounters"]
        ),
        "dim_diagnosis": lambda: dimensions.dim_diagnosis(source["diagnosis_codes"]),
        "dim_procedure": lambda: dimensions.dim_procedure(source["procedure_codes"]),
        "dim_patient": lambda: dimensions.dim_patient(source["patients"], run_date),
        "dim_provider": lambda: dimensions.dim_provider(source, run_date),
    }

    def load_dimension(name: str) -> None:
        draft.replace(name, builders[name]())

    run_concurrently(
        draft.spark, [partial(load_dimension, table.name) for table in tables]
    )


def load_fact(
    draft: Draft,
    source: Tables,
    run_date: date,
    measures: Sequence[facts.Measure] = facts.ALL_MEASURES,
    partition_by: Sequence[str] = BY_YEAR,
) -> DataFrame:
    """Overwrite the fact table using the draft's dimension keys; return the rejected encounters."""
    resolved_df = materialize(
        facts.resolve_encounters(source["encounters"], draft), dense=True
    )
    valid_df = facts.filter_valid_encounters(resolved_df)
    fact_df = facts.fact_encounters(valid_df, source, draft, run_date, measures)
    # Partitioning more finely than by year would split each key range into too many files.
    keep_layout = len(partition_by) <= len(BY_YEAR)
    draft.replace("fact_encounters", fact_df, partition_by, "encounter_id", keep_layout)
    return facts.rejected_encounters(resolved_df)


def load_bridges(
    draft: Draft, source: Tables, bridges: Sequence[Bridge] = BRIDGES
) -> None:
    """Overwrite the given bridge tables using the keys of the draft's fact table."""

    def load_bridge(bridge: Bridge) -> None:
        draft.replace(bridge.table.name, bridge.all_rows(source, draft))

    run_concurrently(draft.spark, [partial(load_bridge, bridge) for bridge in bridges])


def log_findings(draft: Draft, rejected: DataFrame, job: str, run_date: date) -> None:
    """Log a run's rejected encounters and any warnings for the fact rows it wrote."""
    written_df = load_rules.filter_written_on(draft["fact_encounters"], run_date)
    findings_df = skipped_findings(rejected).unionByName(
        load_rules.build_review_findings(written_df)
    )
    error_log(findings_df, draft.store, job, run_date)


def finish_load(
    draft: Draft,
    rejected: DataFrame,
    write_bridges: Callable[[], None],
    job: str,
    run_date: date,
    only_upserts: bool = False,
) -> None:
    """Write bridges, log findings and validate concurrently, once the fact table is written.

    Raises:
        LoadValidationError: If a fact row has no patient. Each such row is logged as critical.
    """
    fact_df = load_rules.get_facts_to_validate(
        draft, run_date if only_upserts else None
    )
    *_, validation_result = run_concurrently(
        draft.spark,
        [
            write_bridges,
            partial(log_findings, draft, rejected, job, run_date),
            partial(load_rules.validate, draft, fact_df, job, run_date),
        ],
    )
    if not validation_result.passed:
        error_log(
            load_rules.build_violation_findings(fact_df), draft.store, job, run_date
        )
        message = (
            f"{job} of {run_date} was not published: {validation_result.violations}"
        )
        raise load_rules.LoadValidationError(message)
