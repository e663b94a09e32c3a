"""Publish code counts with small-count suppression for sharing outside the hospital."""

from pyspark.sql import DataFrame

from episift.codes import counts
from episift.codes.fields import BY_YEAR, STANDARD_FIELDS, CodeFields, Grouping
from episift.codes.suppression import assert_no_disclosure_risks, suppress_small_counts
from episift.operators.windows import ascending
from episift.sources.csv_export import exporting
from episift.sources.folders import create_scratch_location
from episift.sources.output import OutputFolder

SHARED_REPORT = "shared_code_counts"


def publish_code_counts(
    records_df: DataFrame,
    output_dir: str,
    export_dir: str | None = None,
    min_count: int = 5,
    fields: CodeFields = STANDARD_FIELDS,
    grouping: Grouping = BY_YEAR,
) -> DataFrame:
    """Write record counts per code, at all four grains, to ``shared_code_counts`` and optionally to CSV.

    Counts below ``min_count``, and counts from which those could be derived, are set to null
    (:mod:`episift.codes.suppression`). The report is checked for disclosure risks before it is published.
    The suppression reason leaks information about a count's size, so it is not exposed through a column or
    the row order. ``status`` appears only in the returned copy of the report, which is stored in scratch space.
    """
    spark = records_df.sparkSession
    usage_df = counts.compute_code_usage(
        grouping.with_time(records_df), fields.all, grouping.columns
    )
    rollup_df = counts.roll_up_all_grains(
        usage_df.select(*grouping.columns, "code", "records"),
        grouping,
        ["code"],
        ["records"],
    )
    scratch_path = create_scratch_location(spark)
    sort_columns = ascending(["code", "grain", grouping.provider, *grouping.time[::-1]])
    with exporting(spark, export_dir) as exporter, OutputFolder(
        spark, output_dir
    ).update() as txn:
        suppress_small_counts(rollup_df, "records", min_count, grouping).write.parquet(
            scratch_path
        )
        report_df = spark.read.parquet(scratch_path)
        assert_no_disclosure_risks(report_df, "published_records", grouping)
        exporter.add(
            SHARED_REPORT,
            txn.replace(SHARED_REPORT, report_df.drop("status").orderBy(*sort_columns)),
            sort_columns,
        )
    return report_df
