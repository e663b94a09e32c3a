"""Edge-case tests for column expressions and basic counts."""

from datetime import date, datetime, timezone

from episift.codes.counts import expand_pair_directions, count_colocated_pairs
from episift.codes.fields import with_time_parts
from episift.functions.codes import distinct_codes, concat_codes
from episift.functions.dates import day_first_date, utc_day, week_start
from episift.functions.text import (
    ascii_upper,
    blank_to_null,
    default_if_blank,
    recode,
    whole_number,
)
from tests.support import create_df, tuples


def assert_maps(spark, data_type, column_fn, expected):
    """Check a single-column function against an input-to-output mapping, using a column name that needs quoting."""
    input_df = create_df(
        spark, f"place int, `the value` {data_type}", list(enumerate(expected))
    )
    outputs = [
        output for _, output in tuples(input_df.select("place", column_fn("the value")))
    ]
    assert dict(zip(expected, outputs)) == expected


def test_spaces_count_as_blank_but_tabs_do_not(spark):
    assert_maps(
        spark,
        "string",
        blank_to_null,
        {" a ": "a", "  ": None, "": None, "\t": "\t", None: None},
    )
    assert_maps(
        spark,
        "string",
        lambda column: default_if_blank(column, "98"),
        {" 1": " 1", " ": "98", None: "98"},
    )


def test_recode_matches_exactly_and_ascii_upper_preserves_non_ascii(spark):
    replacements = {"M": "1", "it's \\": "2"}
    assert_maps(
        spark,
        "string",
        lambda column: recode(column, replacements),
        replacements | {" M": " M", " ": None},
    )
    assert_maps(spark, "string", ascii_upper, {"dak1": "DAK1", "äß": "äß"})


def test_whole_number_parses_only_valid_integers(spark):
    invalid_cases = dict.fromkeys(
        ["2.0", "1e1", "1\n", "\t1", "- 1", "+", "٣", "2147483648", ""]
    )
    assert_maps(
        spark,
        "string",
        whole_number,
        {" +01 ": 1, "-2147483648": -(2**31), "0" * 30 + "7": 7} | invalid_cases,
    )


def test_day_first_date_parses_only_valid_dates(spark):
    invalid_cases = dict.fromkeys(
        [
            "29/02/2019",
            "6/11/2016",
            "06/11/16",
            "06/11/2016 ",
            "01/01/0000",
            "06-11-2016",
        ]
    )
    assert_maps(
        spark,
        "string",
        day_first_date,
        {"06/11/2016": date(2016, 11, 6)} | invalid_cases,
    )
    assert_maps(
        spark,
        "string",
        lambda column: day_first_date(column, "-"),
        {"13-07-1994": date(1994, 7, 13)},
    )


def test_week_and_day_extraction_at_year_boundaries(spark):
    assert_maps(
        spark,
        "date",
        week_start,
        {date(2021, 1, 3): date(2020, 12, 28), date(2021, 1, 4): date(2021, 1, 4)},
    )
    assert_maps(
        spark,
        "timestamp",
        utc_day,
        {datetime(1969, 12, 31, 23, tzinfo=timezone.utc): date(1969, 12, 31)},
    )
    new_year_df = create_df(spark, "admission_date date", [(date(2005, 1, 1),)])
    assert tuples(with_time_parts(new_year_df), "year", "month", "week") == [
        (2005, 1, 53)
    ]
    assert tuples(with_time_parts(new_year_df, week_year="iso"), "year", "week") == [
        (2004, 53)
    ]


def test_concat_codes_keeps_blanks_and_duplicates_but_distinct_codes_drops_them(spark):
    code_columns = ["a", "b", "c"]
    records_df = create_df(
        spark,
        "a string, b string, c string",
        [("y", None, "x,"), ("", "x", "x"), (None, None, None)],
    )
    actual = tuples(
        records_df.select(concat_codes(code_columns), distinct_codes(code_columns))
    )
    assert actual == [(",", []), (",,x,x,", ["x"]), (",y,x,,", ["x,", "y"])]


def test_duplicate_code_counts_once_as_code_and_per_occurrence_as_other_code(spark):
    rows = [(1, "x", "x", "y"), (2, "x%", "", "x1"), (None, "x", "y", "z")]
    pairs_df = count_colocated_pairs(
        create_df(spark, "year int, a string, b string, c string", rows),
        ["a", "b", "c"],
        ["year"],
    )
    assert tuples(expand_pair_directions(pairs_df)) == [
        *[(1, "x", "y", 1), (1, "y", "x", 2)],
        *[(2, "", "x%", 1), (2, "", "x1", 1), (2, "x%", "x1", 1), (2, "x1", "x%", 1)],
    ]
