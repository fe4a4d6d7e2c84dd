"""Generator for a small synthetic hospital dataset that is dense in edge cases.

Ids span the full 64-bit range, and foreign keys are skewed so that a third reference the same parent
row. Timestamps fall on a coarse grid around a daylight saving time transition, so ties and exact
boundary values are frequent. All names, medical record numbers and malformed CSV lines are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import ALL_TABLES, make_arrow_table
from wardstar.schemas.source import SOURCE_TABLES
from wardstar.schemas.table import Field, Table
from wardstar.sources.csv_format import get_delivery_schema

_ROW_COUNTS = dict(
    zip(SOURCE_TABLES, (5, 3, 8, 8, 30, 12, 400, 700, 500, 500), strict=True)
)

_NAMES = [
    "Ana",
    " ana ",
    "ANA",
    "Bo, Jr",
    'C "D"',
    "Zoë",
    "Zoë",
    "𠮷田",
    "",
    "x" * 101,
]
_CODES = ["001", "01", "1", "A:1", "a:1", "", "Ω", "TOO-LONG-CODE"]
_TEXT_VALUES = {
    "encounter_type": ["Inpatient"] * 9
    + ["ER", "Outpatient", "inpatient", "Inpatient ", ""],
    "claim_status": ["Paid", "Paid", "Denied", "paid", ""],
    "gender": ["F", "M", "𠮷", "XX"],
    "mrn": ["m-1", "M1", "--", "", *(f"M{number}" for number in range(2, 40))],
    "icd10_code": _CODES,
    "cpt_code": _CODES,
}
_DATE_VALUES = {
    "date_of_birth": [
        "1955-12-31",
        "1954-12-31",
        "2008-01-01",
        "2008-02-29",
        "2027-06-01",
    ],
    "updated_date": ["2025-11-30", "2025-12-01", "2025-12-31"],
    "procedure_date": ["2024-03-10", "2024-03-11"],
    "claim_date": [
        "2024-01-31",
        "2024-04-09",
        "2025-12-31",
        "2026-01-01",
        "2026-03-01",
    ],
}
_CHANGE_DATES = [
    "2025-12-30",
    "2026-01-01",
    "2026-01-31",
    "2026-02-01",
    "2026-03-01",
    "2026-03-31",
]

# The first timestamp does not exist in New York, where it falls in the daylight saving time gap.
_BASE_TIMESTAMPS = [datetime(2024, 3, 10, 2, 30)] * 6 + [
    datetime(2026, 4, 1),
    datetime(2019, 12, 31),
]


class _HospitalDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = {
            name: self._ids(size + size // 3) for name, size in _ROW_COUNTS.items()
        }

    def _ids(self, count: int) -> list[int]:
        ids = [-(2**63), 2**63 - 1, 0, *range(65530, 65530 + count // 2)]
        ids += [self.random.getrandbits(62) for _ in range(count - len(ids))]
        return self.random.sample(ids, len(ids))

    def _value(self, field: Field, record: dict):
        choice = self.random.choice
        if self.random.random() < 0.04:
            return None
        if field.references:
            parent_table = field.references.name
            existing_ids = self.ids[parent_table][: _ROW_COUNTS[parent_table]]
            return choice(
                choice([existing_ids[:1], existing_ids, self.ids[parent_table]])
            )
        if field.name == "encounter_date":
            return (
                choice(_BASE_TIMESTAMPS)
                + timedelta(days=self.random.randint(-6, 6) * 10)
                + self._hours()
            )
        if field.name == "discharge_date":
            start = record["encounter_date"] or _BASE_TIMESTAMPS[0]
            return (
                start + timedelta(days=choice([-10, 0, 0, 10, 10, 20])) + self._hours()
            )
        if field.type == "date":
            return date.fromisoformat(choice(_DATE_VALUES[field.name]))
        if field.type == "string":
            return choice(_TEXT_VALUES.get(field.name, _NAMES))
        if field.type == "int":
            return choice([-1, 0, 1, 1, 2])
        return Decimal(
            choice(["0.00", "0.01", "-70.10", "70.10", "100.00", "12345.67"])
        )

    def _hours(self) -> timedelta:
        return timedelta(hours=self.random.choice([0, 0, 0, 1, 23]))

    def record(self, table: Table, key: int | None) -> dict:
        record = {table.key: key}
        for field in table.fields[1:]:
            record[field.name] = self._value(field, record)
        return record

    def changes(self, snapshot: dict[str, list[dict]]) -> list[dict]:
        change_log = [{"source_table": "wards", "patient_id": self.ids["patients"][0]}]
        for name, table in SOURCE_TABLES.items():
            keys = self.random.choices(
                [*self.ids[name], None], k=_ROW_COUNTS[name] // 2 + 4
            )
            upserts = [
                self.record(table, key) for key in [*keys, *self.ids[name][:1] * 6]
            ]
            for upsert in upserts[::10]:
                upsert["encounter_type"] = "Home visit"
            unchanged = self.random.choices(snapshot[name], k=4)
            change_log += [
                record | {"source_table": name} for record in upserts + unchanged
            ]
        self.random.shuffle(change_log)
        for change_id, change in enumerate(change_log):
            change |= {
                "change_id": change_id,
                "updated_date": self.random.choice(_CHANGE_DATES),
            }
        return self.random.sample(change_log, len(change_log)) + self.random.sample(
            change_log, 40
        )

    def csv_lines(self) -> list[tuple]:
        lines = [("wards", "wards.csv", 1, "ward_id"), ("wards", "wards.csv", 2, "1")]
        for name, table in SOURCE_TABLES.items():
            table = get_delivery_schema(table)
            for file_name in (f"{name} é+.csv", f"{name}_10.csv", f"{name}_9.csv"):
                keys = self.random.choices(self.ids[name], k=_ROW_COUNTS[name] // 2 + 8)
                file_lines = [
                    ",".join(table.columns),
                    *(self._line(table, key) for key in keys),
                ]
                lines += [
                    (name, file_name, line_number, text)
                    for line_number, text in enumerate(file_lines, 1)
                ]
        self.random.shuffle(lines)
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    def _line(self, table: Table, key: int) -> str:
        def format_field(value) -> str:
            text = "" if value is None else str(value)
            should_quote = "," in text or '"' in text or self.random.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        line = ",".join(map(format_field, self.record(table, key).values()))
        if self.random.random() < 0.85:
            return line
        offset = self.random.randrange(len(line) + 1)
        injected_char = self.random.choice('", 9.-\\#')
        return self.random.choice(
            ["", line[:offset], line[:offset] + injected_char + line[offset:]]
        )


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> None:
    """Write the ten source tables, a change log and the raw lines of a CSV delivery as Parquet."""
    generator = _HospitalDataGenerator(seed)
    rows_by_table = {
        name: [
            generator.record(table, key)
            for key in generator.ids[name][: _ROW_COUNTS[name]]
        ]
        for name, table in SOURCE_TABLES.items()
    }
    rows_by_table |= {
        "source_changes": generator.changes(rows_by_table),
        "csv_lines": generator.csv_lines(),
    }
    for name, table in ALL_TABLES.items():
        pq.write_table(
            make_arrow_table(table, rows_by_table[name]), output_dir / f"{name}.parquet"
        )
