"""Tests for CSV parsing and export. All malformed lines and edge-case strings are synthetic."""

from __future__ import annotations

import csv
import random
import re
from pathlib import Path

from shoptrail.plans import loading
from shoptrail.sources import csv_files, inputs, tables
from tests import odd_rows
from tests.support import assert_same_rows, make_df, rows_of, list_data_files

LINE_SCHEMA = "file_name string, line_text string"


def expected_fields(line: str) -> tuple | None:
    """Parse an event with `csv.reader`, or return None if malformed. Assumes valid quoting."""
    (fields,) = csv.reader([line])
    if len(fields) != 5:
        return None
    numeric_fields = fields[:3] + fields[4:]
    if not all(re.fullmatch(r"([+-]?[0-9]+)?", text) for text in numeric_fields):
        return None
    values = [int(text) if text else None for text in numeric_fields]
    if not all(
        odd_rows.MIN_LONG <= (value or 0) <= odd_rows.MAX_LONG for value in values
    ):
        return None
    return (*values[:3], fields[3] or None, values[3])


def random_line(rng: random.Random) -> str:
    numbers = ["", "7", "-7", "+0", str(2**63 - 1), str(-(2**63)), "0" * 25] * 6
    numbers += [str(2**63), " 7", "7 ", "7.0", "٧", "+", "x"]
    fields = [rng.choice(numbers) for _ in range(rng.choice((3, 4, 4, 4, 4, 4, 5)))]
    fields.insert(3, "".join(rng.choices("a,\"\\ \t#é\0'", k=rng.randrange(6))))

    def format_field(text: str) -> str:
        should_quote = rng.random() < 0.3 or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    return ",".join(map(format_field, fields))


def test_parser_matches_python_csv_reader_on_random_lines(spark):
    rng = random.Random(0)
    lines_df = make_df(
        spark, [("f", random_line(rng)) for _ in range(20_000)], LINE_SCHEMA
    )
    for row in csv_files.parse_lines(lines_df).collect():
        parsed = (
            tuple(row[name] for name in inputs.EVENT_COLUMNS)
            if row.well_formed
            else None
        )
        assert parsed == expected_fields(row.line_text), row.line_text


def test_ingest_is_idempotent_and_preserves_malformed_lines(warehouse, tmp_path):
    (tmp_path / "with header+1%.csv").write_bytes(
        f"{csv_files.HEADER}\r\n1,2,3,pv,4\r\n1,2\r\n".encode()
    )
    (tmp_path / "bare.csv").write_text("1,2,3,pv,4\n\n5,,,buy,6")
    for _ in range(2):
        loading.ingest_csv(warehouse, str(tmp_path))
    assert_same_rows(
        warehouse.read(tables.RAW),
        [(1, 2, 3, "pv", 4)] * 2 + [(5, None, None, "buy", 6)],
    )
    assert rows_of(warehouse.read(tables.MALFORMED_LINES)) == [
        ("with header+1%.csv", "1,2\r")
    ]


def test_export_round_trips_and_overwrites_on_rerun(spark, warehouse):
    rng = random.Random(1)
    alphabet = "a,\"\\ \t\n\r#点\0'\N{BYTE ORDER MARK}"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(20_000)]
    texts += ["behavior_type", "y" * 50_000]
    rows = [(1, None, odd_rows.MIN_LONG, text, 4) for text in texts]
    rows += [(None,) * 5] * 2

    loading.export_csv(warehouse, make_df(spark, odd_rows.SCENARIO_EVENTS))
    export_dir = loading.export_csv(warehouse, make_df(spark, rows).repartition(3))
    assert_same_rows(csv_files.read_export(spark, export_dir), rows)
    for file_name in list_data_files(export_dir):
        content = Path(export_dir.removeprefix("file:"), file_name).read_bytes()
        assert content.startswith(f"{csv_files.HEADER}\n".encode())


def test_max_length_file_names_round_trip(spark, tmp_path):
    file_names = [
        "日" * 83 + "xx.csv",
        "日" * 83 + "xy.csv",
        "a" * 255,
        "short.d",
        "more1=.d",
    ]
    lines = [(file_name, "1,2,3,pv,4") for file_name in file_names]
    upload_dir = str(tmp_path / "uploads")
    csv_files.write_uploads(
        make_df(spark, lines, "file_name string, line_text string"), upload_dir
    )
    assert_same_rows(csv_files.read_uploads(spark.read, upload_dir), lines)
