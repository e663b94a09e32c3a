"""Tests for small-count suppression, using synthetic tables with hand-calculated expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from episift.codes.fields import BY_WEEK
from episift.codes.suppression import DisclosureError
from episift.plans import sharing
from episift.sources.output import OutputFolder
from episift.sources.schemas import TABLES
from tests.support import create_df, nulls_last, tuples


def create_records_df(spark, counts):
    """Create the given number of records per (code, provider, year), each containing the code twice."""
    rows = (
        dict(diag_01=code, oper_01=code, healthcare_provider=provider, year=year)
        for (code, provider, year), count in counts.items()
        for _ in range(count)
    )
    return create_df(spark, TABLES["patient_records"], rows)


def get_suppressed_cells(report_df, code):
    suppressed_df = report_df.where(f"code = '{code}' AND status <> 'shown'")
    return tuples(suppressed_df, "status", "grain", "healthcare_provider", "year")


def test_secondary_suppression_leaves_no_row_or_column_with_one_suppressed_cell(
    spark, tmp_path
):
    table = {"P": [2, 9, 30], "Q": [8, 40, 20], "R": [50, 60, 70]}
    counts = {
        ("chain", provider, year): n
        for provider, row in table.items()
        for year, n in enumerate(row, 1)
    }
    counts |= {
        ("tie", provider, 1): n
        for provider, n in {"P": 1, "a": 6, "Z": 6, None: 6}.items()
    }
    report_df = sharing.publish_code_counts(
        create_records_df(spark, counts | {("safe", None, None): 5}), str(tmp_path)
    )

    secondary = [
        ("protecting", "provider_year", *cell)
        for cell in [("P", 2), ("Q", 1), ("Q", 2), ("Q", 3), ("P", 3)]
    ]
    assert get_suppressed_cells(report_df, "chain") == [
        *sorted(secondary),
        ("small", "provider_year", "P", 1),
    ]
    assert [cell[::2] for cell in get_suppressed_cells(report_df, "tie")] == [
        ("protecting", "Z")
    ] * 2 + [("small", "P")] * 2
    assert tuples(report_df.where("code = 'safe'"), "published_records") == [(5,)] * 4
    assert report_df.where("(status = 'shown') = (published_records IS NULL)").isEmpty()


def test_published_files_omit_suppressed_counts_and_suppression_reasons(
    spark, tmp_path
):
    counts = {
        ("A1", provider, year): n
        for provider, n in {"P": 20, "Q": 9, "R": 30}.items()
        for year in (1, 2)
    }
    report_df = sharing.publish_code_counts(
        create_records_df(spark, counts), str(tmp_path), f"{tmp_path}/csv", min_count=10
    )
    tables = OutputFolder(spark, str(tmp_path)).tables()
    assert tables.names() == [sharing.SHARED_REPORT]
    published_table = pq.read_table(*tables.paths(sharing.SHARED_REPORT))
    assert published_table.column_names == [
        "grain",
        "healthcare_provider",
        "year",
        "code",
        "published_records",
    ]
    rows_in_file_order = [tuple(row.values()) for row in published_table.to_pylist()]
    assert (
        rows_in_file_order
        == sorted(rows_in_file_order, key=nulls_last)
        == tuples(report_df.drop("status"))
    )
    assert set(published_table["published_records"].to_pylist()) == {
        None,
        30,
        40,
        18,
        60,
        59,
        118,
    }
    (csv_file,) = tmp_path.glob("csv/results_*/*.csv")
    assert {"provider_year,P,1,A1,", "provider_year,Q,1,A1,"} < set(
        csv_file.read_text().splitlines()
    )


def test_secondary_suppression_breaks_ties_by_earliest_week(spark, tmp_path):
    dates = [date(2020, 3, 4)] + [date(2021, 1, 6), date(2020, 6, 3)] * 5
    records_df = create_df(
        spark,
        TABLES["admission_records"],
        [dict(admission_date=day, diag_01="A1") for day in dates],
    )
    report_df = sharing.publish_code_counts(records_df, str(tmp_path), grouping=BY_WEEK)
    assert set(tuples(report_df.where("status = 'protecting'"), "year", "week")) == {
        (2020, 23)
    }


def test_nothing_is_written_if_disclosure_check_fails(spark, tmp_path, monkeypatch):
    def apply_primary_suppression_only(cells_df, *args):
        return cells_df.selectExpr(
            "* EXCEPT (records)", "if(records < 5, NULL, records) AS published_records"
        )

    monkeypatch.setattr(
        sharing, "suppress_small_counts", apply_primary_suppression_only
    )
    with pytest.raises(DisclosureError, match="A1"):
        sharing.publish_code_counts(
            create_records_df(spark, {("A1", "P", 1): 1, ("A1", "Q", 1): 9}),
            str(tmp_path),
            tmp_path,
        )
    assert list(tmp_path.iterdir()) == []
