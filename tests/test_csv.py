"""Tests for CSV ingestion and report exports. All records and malformed lines are synthetic."""

import csv
import json
import gzip
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from episift.plans import loading
from episift.sources.csv_export import exporting, read_export
from episift.sources.csv_files import CsvFiles
from episift.sources.csv_layouts import PATIENT, BadLineError
from episift.sources.output import OutputFolder
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import create_df, tuples

RUN_TIME = datetime(2024, 3, 5, 14, 30)


def submit(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_bytes(
            "\r\n".join(["the header", *lines, ""]).encode()
        )
    return CsvFiles(str(folder))


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    valid_lines = ['P1, +2020 ,"",NULL,"a,""b""", c\\,,', ",,,,,,,"]
    malformed_lines = [
        'P2,2020,"open,,,,,',
        "",
        "P3,2020,,,,,,,",
        'P4,"",,,,,,',
        'P5,2020,a"b,,,,,',
    ]
    tables = loading.load_patients(
        spark,
        submit(tmp_path / "in", one=valid_lines, two=malformed_lines),
        str(tmp_path / "out"),
    )

    loaded_rows = tuples(tables.read("patient_records"))
    assert loaded_rows == [
        ("P1", 2020, "", "NULL", 'a,"b"', " c\\", None, None),
        (None,) * 8,
    ]
    assert tuples(
        tables.read(loading.QUARANTINE), "file_name", "line_no", "reason", "line_text"
    ) == [
        ("two.csv", line_no, reason, malformed_lines[line_no - 2])
        for line_no, reason in enumerate(
            ["quoting", "field_count", "field_count", "bad_year", "quoting"], 2
        )
    ]


def test_dates_parse_day_first_and_strict_failure_preserves_previous_load(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    loading.load_admissions(
        spark,
        submit(tmp_path / "in", a=["P,06/11/2019,,,,,,", "P,01/01/2021,,,,,,"]),
        output_dir,
    )
    with pytest.raises(BadLineError, match="b.csv, line 2: bad_date"):
        loading.load_admissions(
            spark,
            submit(tmp_path / "in", b=["P,29/02/2019,,,,,,"]),
            output_dir,
            strict=True,
        )

    loaded_df = OutputFolder(spark, output_dir).read("admission_records")
    assert tuples(loaded_df, "admission_date", "year", "month", "week") == [
        (date(2019, 11, 6), 2019, 11, 45),
        (date(2021, 1, 1), 2021, 1, 53),
    ]


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "b +%ä.csv").write_text(
        "".join(f"b{line_no}\n" for line_no in range(1, 1001))
    )
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"a1\na2"))
    expected = [("a.csv.gz", 1, "a1"), ("a.csv.gz", 2, "a2")] + [
        ("b +%ä.csv", n, f"b{n}") for n in range(1, 1001)
    ]
    lines = tuples(
        CsvFiles(str(tmp_path)).parsed(session, PATIENT),
        "line_id",
        "file_name",
        "line_no",
        "line_text",
    )
    assert lines == [
        (line_id, *line) for line_id, line in enumerate(expected, 1) if line[1] > 1
    ]


def test_direct_read_accepts_valid_files_and_rejects_malformed_lines(spark, tmp_path):
    records_df = submit(tmp_path, a=["P1,2020,H,x,,,,"], empty=[]).records(
        spark, PATIENT
    )
    assert tuples(records_df, "patient_id", "year", "diag_01") == [("P1", 2020, "x")]
    with pytest.raises(BadLineError, match="b.csv, line 2: bad_year"):
        submit(tmp_path, b=["P1,20x0,H,x,,,,"]).records(spark, PATIENT)


def test_multi_file_export_round_trips(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [
        None,
        *EDGE_CASE_STRINGS,
        "code",
        "a\nb",
        "a\r\nb",
        "\r",
        "\x00",
        "\ufeff",
        "\uffff",
        '" ',
        "x" * 70_000,
    ]
    rows = [(value, index, value) for index, value in enumerate(values)]
    report_df = create_df(session, "code string, place int, other string", rows[::-1])
    with exporting(session, str(tmp_path), RUN_TIME) as exports:
        exports.add("codes", report_df, [F.asc("place")])

    assert exports.locations == {"codes": f"{tmp_path}/results_codes2024-Mar-05-14-30"}
    assert len(list(Path(exports.locations["codes"]).glob("*.csv"))) > 1
    exported_df = read_export(session, exports.locations["codes"], report_df.schema)
    assert tuples(exported_df) == [(row[1] + 1, *row) for row in rows]


def test_exports_never_overwrite_or_expose_partial_output(spark, tmp_path):
    for _ in range(2):
        with exporting(spark, str(tmp_path), RUN_TIME) as exports:
            exports.add("ids", spark.range(3), [F.asc("id")])
    with pytest.raises(KeyboardInterrupt), exporting(
        spark, str(tmp_path), RUN_TIME
    ) as exports:
        exports.add("ids", spark.range(3), [F.asc("id")])
        raise KeyboardInterrupt
    names = sorted(path.name for path in tmp_path.glob("[!.]*"))
    assert names == [
        *("_complete2024-Mar-05-14-30.json", "_complete2024-Mar-05-14-30_2.json"),
        *("results_ids2024-Mar-05-14-30", "results_ids2024-Mar-05-14-30_2"),
    ]
