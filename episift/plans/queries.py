"""Named queries that run a job end to end and return its main result.

Each writes to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from episift import settings
from episift.codes.fields import BY_ISO_WEEK, BY_WEEK, BY_YEAR, FULL_WIDTH_FIELDS
from episift.duplicates.families import HEALTH_DEDUP_RULE, flag_duplicates
from episift.functions.dates import is_before
from episift.functions.sql_text import literal
from episift.maternity.episodes import EPISODE_KEY
from episift.maternity.score_reports import failed_values
from episift.maternity.scoring import Scoring
from episift.operators.checks import TOTAL_SCORE_COLUMN, Weights
from episift.plans import loading, running_counts
from episift.plans.birth_register import DELIVERIES, run_birth_register
from episift.plans.concurrency import in_background
from episift.plans.deliveries import read_with_merge_action
from episift.plans.key_gate import run_and_report_key_checks
from episift.plans.sharing import publish_code_counts
from episift.sources import csv_layouts
from episift.sources.csv_export import exporting, read_export
from episift.sources.csv_files import CsvFiles, write_csv_bundle, write_plain_csv_files
from episift.sources.folders import (
    materialize,
    resolve_output_location,
    create_scratch_location,
    scratch_scope,
)
from episift.sources.output import Tables
from episift.sources.tables import read_table

# The merge queries treat rows received before this timestamp as existing data, and the rest as the incoming batch.
DELIVERY_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)


def _write_submission_files(
    spark: SparkSession, data_dir: str, layout: csv_layouts.Layout
) -> CsvFiles:
    lines_df = csv_layouts.filter_by_layout(
        read_table(spark, data_dir, "extract_lines"), layout
    )
    return write_csv_bundle(lines_df, create_scratch_location(spark))


def _filter_before_cutoff(
    records_df: DataFrame, episodes_df: DataFrame, coded_df: DataFrame, cutoff: datetime
) -> list[DataFrame]:
    earlier_year_dfs = (
        df.where(f"year < {cutoff.year}") for df in (episodes_df, coded_df)
    )
    return [records_df.where(is_before("received_at", cutoff)), *earlier_year_dfs]


def code_reports_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Build the yearly code report up to ``cutoff``, merge in later admissions, and return it with merge actions."""
    admissions_df = read_table(spark, data_dir, "admission_records")
    output_path = resolve_output_location(spark, output_dir)
    is_before_cutoff = is_before("received_at", cutoff)
    running_counts.merge_admissions(
        admissions_df.where(is_before_cutoff), output_path, "earlier"
    )
    snapshot = running_counts.merge_admissions(
        admissions_df.where(~is_before_cutoff), output_path, "later"
    )
    return read_with_merge_action(snapshot, running_counts.YEARLY_CODE_REPORT)


def load_patient_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the submitted yearly patient files, distinguishing empty strings from nulls."""
    files = _write_submission_files(spark, data_dir, csv_layouts.PATIENT)
    return loading.load_patients(
        spark, files, resolve_output_location(spark, output_dir), strict
    ).read("patient_records")


def load_admission_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the submitted admission files, adding the admission year, month and week."""
    files = _write_submission_files(spark, data_dir, csv_layouts.ADMISSION)
    return loading.load_admissions(
        spark, files, resolve_output_location(spark, output_dir), strict
    ).read("admission_records")


def load_maternity_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the submitted maternity files, assigning row numbers per year."""
    files = _write_submission_files(spark, data_dir, csv_layouts.MATERNITY)
    return loading.load_maternity(
        spark, files, resolve_output_location(spark, output_dir), strict
    ).read("maternity_episodes")


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every submitted line that would fail a strict load, with its rejection reason. Nothing is loaded."""
    return csv_layouts.get_all_rejected_lines(
        read_table(spark, data_dir, "extract_lines")
    )


def live_birth_register_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the live birth register and return each mother's deliveries, which start at least 23 weeks apart."""
    episodes_df = read_table(spark, data_dir, "maternity_episodes")
    return (
        run_birth_register(episodes_df, resolve_output_location(spark, output_dir))
        .read(DELIVERIES)
        .drop("admidates")
    )


def small_count_suppression_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_count: int = 5,
) -> DataFrame:
    """Publish code counts with primary and secondary suppression, and return them with their suppression status."""
    records_df = read_table(spark, data_dir, "patient_records")
    return publish_code_counts(
        records_df, resolve_output_location(spark, output_dir), min_count=min_count
    )
