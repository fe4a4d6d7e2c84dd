"""Tests for CSV import and export. Malformed lines and edge-case strings are synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, make_df
from wardstar.plans.csv_export import export_warehouse
from wardstar.plans.csv_import import QUARANTINE, SUMMARY, csv_ingest
from wardstar.schemas.source import BILLING, ENCOUNTERS, PATIENTS, PROVIDERS
from wardstar.sources.csv_format import parse_lines
from wardstar.sources.delivery import read_delivery
from wardstar.sources.store import publish_table


def parse_csv_lines(spark, table, lines):
    lines_df = spark.range(1).select(F.explode(F.lit(list(lines))).alias("raw_line"))
    records = parse_lines(lines_df, table).collect()
    return {row.raw_line: row[1:-1] if row.well_formed else None for row in records}


def write_files(directory, files):
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def test_strings_are_preserved_and_length_is_measured_in_code_points(spark):
    expected = {
        '1," a ","b,""c""",2024-02-29,𠮷,""': (
            1,
            " a ",
            'b,"c"',
            date(2024, 2, 29),
            "𠮷",
            None,
        ),
        '"-007", \t,\\,,,#': (-7, " \t", "\\", None, None, "#"),
        '2,"""",null,,,"\\"': (2, '"', "null", None, None, "\\"),
        '3,"""""","a"",""b",,,"""x"': (3, '""', 'a","b', None, None, '"x'),
        "4,\0,a\rb,,, ": (4, "\0", "a\rb", None, None, " "),
        "1,a,b,,é,m": None,
        '1,"' + 'x""' * 50_000 + '",b,,,': None,
        '1,a"b,c,,,': None,
        '1,"a"b,c,,,': None,
        '1, "a",c,,,': None,
        '1,"a,c,,,': None,
        "1,a,b,,": None,
        "1,a,b,,,,": None,
        ",a,b,,,": None,
        "": None,
    }
    assert parse_csv_lines(spark, PATIENTS, expected) == expected


@pytest.mark.parametrize(
    ("table", "line", "good", "bad"),
    [
        (
            BILLING,
            "1,{},,,,",
            {"9223372036854775807": 2**63 - 1, "-0": 0},
            ["9223372036854775808", "+1", " 1", "1.0", "1e3", "١", "-"],
        ),
        (
            BILLING,
            "1,,{},,,",
            {"-9999999999.99": Decimal("-9999999999.99"), '"5.5"': Decimal("5.50")},
            ["10000000000", "1.", ".5", "1.005", "NaN", '"1,000"'],
        ),
        (
            BILLING,
            "1,,,,{},",
            {"1999-12-31": date(1999, 12, 31)},
            ["2023-02-29", "2024-1-05", "0000-01-01", "2024-01-05 00:00:00", "today"],
        ),
        (
            ENCOUNTERS,
            "1,,,,{},,",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
            ],
        ),
    ],
    ids=["integers", "amounts", "dates", "timestamps"],
)
def test_values_must_match_column_type(spark, table, line, good, bad):
    column_index = line.split(",").index("{}")
    records = parse_csv_lines(spark, table, map(line.format, [*good, *bad]))
    assert {text: records[line.format(text)][column_index] for text in good} == good
    assert [text for text in bad if records[line.format(text)]] == []


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [str(line_no) if line_no % 50 else "" for line_no in range(1, 3001)]
    table_by_file = {
        "billing/a b+é%.csv": "billing",
        "diagnoses_07.csv": "diagnosis_codes",
    }
    delivery_dir = write_files(tmp_path / "in box", dict.fromkeys(table_by_file, lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    assert collect_sorted_rows(read_delivery(session, delivery_dir)) == [
        (table, file_name, line_no, line)
        for file_name, table in table_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_file_chunks_keep_original_file_name_and_line_numbers(spark, tmp_path):
    partition_dir = "source_table=billing/file_name=2026%2Fmarch+é.csv"
    chunks = {
        f"{partition_dir}/first_line=1/a.txt": ["header", "x"],
        f"{partition_dir}/first_line=900/a.txt": ["y"],
    }
    assert collect_sorted_rows(read_delivery(spark, write_files(tmp_path, chunks))) == [
        ("billing", "2026/march+é.csv", line_no, line)
        for line_no, line in ((1, "header"), (2, "x"), (900, "y"))
    ]


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "patients.csv.gz").write_bytes(gzip.compress(b"header\r\nrecord\r\n"))
    lines_df = read_delivery(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "source_table", "raw_line") == [
        ("patients", "header"),
        ("patients", "record"),
    ]


def test_rejections_cascade_and_import_is_idempotent(tmp_path, store):
    files = {
        "specialties.csv": ["header", "1,Alpha,A", "2,Beta,FAR-TOO-LONG"],
        "providers_10.csv": ["header", "1,a,b,MD,1,", "2,a,b,MD,2,"],
        "providers_9.csv": ["header", "2,a,b,MD,1,"],
        "patients.csv": [
            "header",
            "1,,,,,M",
            "1,,,,,N",
            "2,,,,,M",
            "3,,,,,N",
            "4,,,,,",
            "5,,,,,",
        ],
        "encounters.csv": ["header", "1,1,1,,,,", "2,1,2,,,,", "3,2,1,,,,", "4,,,,,,"],
        "billing.csv": ["header", "1,1,,,,", "2,2,,,,", "header"],
        "wards.csv": ["header", "1"],
    }
    delivery_dir = write_files(tmp_path / "delivery", files)
    first_run = csv_ingest(delivery_dir, store)
    second_run = csv_ingest(delivery_dir, store, received_on=date.max)
    assert collect_sorted_rows(
        second_run[QUARANTINE], "file_name", "line_no", "verdict"
    ) == [
        ("billing.csv", 3, "missing_parent"),
        ("billing.csv", 4, "malformed"),
        ("encounters.csv", 3, "missing_parent"),
        ("encounters.csv", 4, "missing_parent"),
        ("patients.csv", 3, "duplicate_key"),
        ("patients.csv", 4, "duplicate_key"),
        ("providers_10.csv", 3, "missing_parent"),
        ("providers_9.csv", 2, "duplicate_key"),
        ("specialties.csv", 3, "malformed"),
    ]
    summary = collect_sorted_rows(second_run[SUMMARY])
    assert {("patients", 6, 0, 2, 0, 4), ("departments", 0, 0, 0, 0, 0)} < set(summary)
    assert summary == collect_sorted_rows(first_run[SUMMARY])
    assert collect_sorted_rows(second_run[ENCOUNTERS.name], "updated_date") == [
        (date.max,),
        (date.max,),
    ]
    assert collect_sorted_rows(second_run[PROVIDERS.name]) == [
        (1, "a", "b", "MD", 1, None)
    ]


def test_export_round_trips_and_overwrites_previous_export(spark, store, tmp_path):
    texts = [
        None,
        "",
        " ",
        '""',
        'a,"b"',
        "\\",
        "\\N",
        "null",
        "#",
        "a\nb",
        "a\r\nb\r",
        "𠮷 é ",
    ]
    timestamp = "2024-03-10 02:30:00.000001"
    rows = [
        (n, None, -1, text, timestamp, None, 1, "1999-12-31")
        for n, text in enumerate(texts)
    ]
    stored_df = publish_table(store, ENCOUNTERS.name, make_df(spark, ENCOUNTERS, rows))
    for _ in range(2):
        exported_tables = export_warehouse(
            store.read(), str(tmp_path / "export"), [ENCOUNTERS]
        )
    assert collect_sorted_rows(exported_tables[ENCOUNTERS.name]) == collect_sorted_rows(
        stored_df
    )


def test_standard_csv_reader_sees_only_latest_export(spark, store, tmp_path):
    for ids in ([1, 2, 3], [4, 5]):
        publish_table(store, BILLING.name, make_df(spark, BILLING, [(n,) for n in ids]))
        export_warehouse(store.read(), str(tmp_path / "export"), [BILLING])
    csv_df = spark.read.csv(str(tmp_path / "export" / BILLING.name), header=True)
    assert collect_sorted_rows(csv_df, "billing_id") == [("4",), ("5",)]


def test_export_refuses_to_overwrite_unmanaged_directory(spark, store, tmp_path):
    export_dir = write_files(tmp_path / "export", {"billing/notes.txt": ["mine"]})
    publish_table(store, BILLING.name, make_df(spark, BILLING, [(1,)]))
    with pytest.raises(FileExistsError, match="not written by an export"):
        export_warehouse(store.read(), export_dir, [BILLING])
    assert (tmp_path / "export/billing/notes.txt").read_text() == "mine\n"
