"""Run metadata stored with each published warehouse version."""

from dataclasses import asdict, dataclass, fields
from datetime import date

from wardstar.sources.store import Draft, Snapshot


@dataclass(frozen=True)
class RunMetadata:
    """The dates recorded for a load, refresh or repair run.

    Attributes:
        high_water_mark: The earliest change date that has not been processed yet.
        refreshed_from: For a refresh, the high-water mark that it started from.
    """

    run_date: date
    high_water_mark: date
    refreshed_from: date | None


def get_last_run(warehouse: Snapshot) -> RunMetadata:
    """Return the metadata of the run that published this warehouse version.

    Raises:
        ValueError: If the warehouse has never been loaded.
    """
    if "run_date" not in warehouse.properties:
        raise ValueError(f"No full load has been published in {warehouse.store.root}")
    iso_dates = (warehouse.properties[field.name] for field in fields(RunMetadata))
    return RunMetadata(
        *(date.fromisoformat(value) if value else None for value in iso_dates)
    )


def record_run(
    draft: Draft,
    run_date: date,
    high_water_mark: date,
    refreshed_from: date | None = None,
) -> None:
    """Store run metadata in the draft's properties, to be published together with its tables."""
    metadata = RunMetadata(run_date, high_water_mark, refreshed_from)
    draft.properties |= {
        name: value.isoformat() if value else ""
        for name, value in asdict(metadata).items()
    }


def check_run_date(warehouse: Snapshot, run_date: date) -> None:
    """Reject a run dated before the last run, which would end SCD2 versions before they start."""
    last_run_date = get_last_run(warehouse).run_date
    if run_date < last_run_date:
        raise ValueError(
            f"The run date {run_date} lies before the last run on {last_run_date}"
        )
