"""Named queries that read a table as a stream, process all available data, and return the stored result.

Each query stores its tables and checkpoint in ``output_dir`` and resumes from that checkpoint when rerun
with the same directory. Without ``output_dir``, it starts from scratch under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from episift.sources.folders import resolve_output_location
from episift.sources.tables import read_table_stream, read_table
from episift.streaming import admissions, health_records, maternity, scores, submissions


def stream_csv_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route incoming CSV lines to typed tables or quarantine, and return line counts for each file."""
    job = submissions.build_csv_ingestion_job(
        read_table_stream(spark, data_dir, "extract_lines")
    )
    receipts_df = job.catch_up(resolve_output_location(spark, output_dir)).read(
        submissions.RECEIPTS
    )
    return receipts_df.select(
        "file_name", "layout", "header_lines", "accepted", "rejected"
    )


def stream_weekly_code_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute weekly code counts from an admissions stream with redeliveries and late records."""
    job = admissions.build_weekly_code_counts_job(
        read_table_stream(spark, data_dir, "admission_records")
    )
    counts_df = job.catch_up(resolve_output_location(spark, output_dir)).read(
        admissions.WEEKLY_CODES
    )
    return counts_df.select("year", "week", "code", "occurrences", "frequency")


def stream_colocated_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly counts of co-located codes from an admissions stream."""
    job = admissions.build_colocated_counts_job(
        read_table_stream(spark, data_dir, "admission_records")
    )
    return job.catch_up(resolve_output_location(spark, output_dir)).read(
        admissions.COLOCATED_CODES
    )


def stream_weekly_sparseness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute weekly coding completeness for admissions received within four weeks of the week's end."""
    job = admissions.build_weekly_completeness_job(
        read_table_stream(spark, data_dir, "admission_records")
    )
    return admissions.compute_mean_completeness(
        job.catch_up(resolve_output_location(spark, output_dir)).read(
            admissions.WEEKLY_COMPLETENESS
        )
    )


def stream_duplicate_families(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each duplicate group's size and the records to retain, from a stream of health records."""
    job = health_records.build_duplicate_groups_job(
        read_table_stream(spark, data_dir, "health_records")
    )
    groups_df = job.catch_up(resolve_output_location(spark, output_dir)).read(
        health_records.DUPLICATE_GROUPS
    )
    return groups_df.select(
        "first_record_id", "family_size", "max_filled", "most_filled_record_id"
    )


def stream_record_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming maternity episodes and route each to the accepted or review table."""
    job = maternity.record_checks(
        read_table_stream(spark, data_dir, "maternity_episodes")
    )
    accepted_df, review_df = map(
        job.catch_up(resolve_output_location(spark, output_dir)).read,
        maternity.ROUTES.values(),
    )
    return accepted_df.union(review_df).select(
        "source_row", "field_score", "intra_score", "failed_checks", "route"
    )


def stream_birth_interval_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return alerts for implausibly short birth intervals, updated as out-of-order episodes arrive."""
    job = maternity.birth_interval_alerts(
        read_table_stream(spark, data_dir, "maternity_episodes")
    )
    alerts_df = job.catch_up(resolve_output_location(spark, output_dir)).read(
        maternity.ALERTS
    )
    return alerts_df.select(
        "source_row", "previous_source_row", "weeks_between_pregnancies", "score"
    )
