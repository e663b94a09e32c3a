"""Read submitted CSV files as numbered lines: ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

Files are read as text first because Spark's CSV reader silently skips empty lines and repairs
malformed quoting, whereas a load has to account for every input line.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from episift.functions.sql_text import literal
from episift.operators.samples import ROWS_PER_TASK_ID
from episift.sources.csv_layouts import (
    IS_HEADER,
    Layout,
    get_accepted_records,
    assert_no_bad_lines,
    parse_lines,
)
from episift.sources.folders import materialize
from episift.sources.positions import with_file_position

_WITHOUT_LINE_END = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file, directory or glob pattern. Files are UTF-8 with a header line and one record per line.

    ``bundled`` files were written by :func:`write_csv_bundle`. Plain files are loaded in file name order.
    """

    location: str
    bundled: bool = False

    def parsed(self, spark: SparkSession, layout: Layout) -> DataFrame:
        """Return all non-header lines, parsed once and materialized. ``line_id`` gives the load order."""
        text_df = spark.read.text(self.location, lineSep="\n")
        if self.bundled:
            lines_df = text_df.selectExpr(
                f"explode(array(split({_WITHOUT_LINE_END}, ',', 4))) AS part"
            ).selectExpr(
                "bigint(part[0]) AS line_id",
                "url_decode(part[1]) AS file_name",
                "bigint(part[2]) AS line_no",
                "part[3] AS line_text",
            )
            return materialize(parse_lines(lines_df.where(f"NOT {IS_HEADER}"), layout))

        def parse(df: DataFrame) -> DataFrame:
            return parse_lines(
                df.selectExpr("* EXCEPT (value)", f"{_WITHOUT_LINE_END} AS line_text"),
                layout,
            )

        numbered_df = with_file_position(
            text_df,
            parse,
            row_overall="line_id",
            file_name="file_name",
            row_in_file="line_no",
        )
        return numbered_df.where(f"NOT {IS_HEADER}")

    def records(self, spark: SparkSession, layout: Layout) -> DataFrame:
        """Return typed records with their ``line_id``. Raises on malformed lines; the load jobs can quarantine them."""
        parsed_df = self.parsed(spark, layout)
        assert_no_bad_lines(parsed_df)
        return get_accepted_records(parsed_df, layout)


def write_csv_bundle(lines_df: DataFrame, output_dir: str) -> CsvFiles:
    """Write archived lines of one layout to a new directory as a bundle of CSV files.

    Submissions consist of many small files and a few very large ones, and neither parallelizes well.
    The bundle compacts them into evenly sized files and prefixes each line with three lineage fields:
    ``line_id``, ``file_name`` (percent-encoded) and ``line_no``. The rest of the line is unchanged.
    """
    prefixed_df = lines_df.selectExpr(
        "concat_ws(',', line_id, url_encode(file_name), line_no, line_text)"
    )
    prefixed_df.write.text(output_dir, lineSep="\r\n")
    return CsvFiles(output_dir, bundled=True)


def write_plain_csv_files(
    lines_df: DataFrame, layout: Layout, output_dir: str
) -> CsvFiles:
    """Write archived lines of one layout to a new directory as standard, evenly sized CSV files with headers.

    Any tool can read these, but source lineage is lost: lines are identified by their position in the new files.
    """
    header = literal(",".join(layout.schema.names) + "\r\n")
    is_first_in_partition = f"monotonically_increasing_id() % {ROWS_PER_TASK_ID} = 0"
    text_df = lines_df.where(f"NOT {IS_HEADER}").selectExpr(
        f"if({is_first_in_partition}, {header}, '') || line_text"
    )
    text_df.write.option("maxRecordsPerFile", 0).text(output_dir, lineSep="\r\n")
    return CsvFiles(output_dir)
