"""Load submitted CSV files into typed tables and quarantine malformed lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from episift.codes.fields import PROVIDER_COLUMN, STANDARD_FIELDS, with_time_parts
from episift.maternity.episodes import EPISODE_KEY, with_file_row
from episift.operators.keys import assert_unique_key
from episift.plans.findings import store_findings
from episift.sources import csv_layouts
from episift.sources.csv_files import CsvFiles
from episift.sources.csv_layouts import ADMISSION, MATERNITY, PATIENT, Layout
from episift.sources.output import OutputFolder, Tables, Transaction

QUARANTINE = "quarantined_lines"


def ingest_files(
    txn: Transaction,
    spark: SparkSession,
    files: CsvFiles,
    layout: Layout,
    strict: bool = False,
) -> DataFrame:
    """Parse the files once, quarantine malformed lines, and return the valid records with their ``line_id``.

    With ``strict``, raise ``BadLineError`` for the first malformed line instead.
    """
    parsed_df = files.parsed(spark, layout)
    if strict:
        csv_layouts.assert_no_bad_lines(parsed_df)
    store_findings(txn, QUARANTINE, csv_layouts.get_rejected_lines(parsed_df))
    return csv_layouts.get_accepted_records(parsed_df, layout)


def load_patients(
    spark: SparkSession, files: CsvFiles, output_dir: str, strict: bool = False
) -> Tables:
    """Load records dated by year into ``patient_records``, overwriting any previous load."""
    output = OutputFolder(spark, output_dir)
    with output.update() as txn:
        txn.replace(
            "patient_records",
            ingest_files(txn, spark, files, PATIENT, strict).drop("line_id"),
        )
    return output.tables()


def load_admissions(
    spark: SparkSession, files: CsvFiles, output_dir: str, strict: bool = False
) -> Tables:
    """Load records dated by day into ``admission_records``, adding the admission year, month and week."""
    output = OutputFolder(spark, output_dir)
    with output.update() as txn:
        records_df = with_time_parts(ingest_files(txn, spark, files, ADMISSION, strict))
        columns = [
            "patient_id",
            "admission_date",
            "year",
            "month",
            "week",
            PROVIDER_COLUMN,
            *STANDARD_FIELDS.all,
        ]
        txn.replace("admission_records", records_df.select(*columns))
    return output.tables()


def load_maternity(
    spark: SparkSession, files: CsvFiles, output_dir: str, strict: bool = False
) -> Tables:
    """Load raw episodes into ``maternity_episodes``, assigning row numbers per year in load order."""
    output = OutputFolder(spark, output_dir)
    with output.update() as txn:
        numbered_df = with_file_row(
            ingest_files(txn, spark, files, MATERNITY, strict), load_order="line_id"
        )
        non_key_columns = [
            name for name in MATERNITY.schema.names if name not in EPISODE_KEY
        ]
        loaded_df = txn.replace(
            "maternity_episodes", numbered_df.selectExpr(*EPISODE_KEY, *non_key_columns)
        )
        assert_unique_key(loaded_df, EPISODE_KEY, "maternity_episodes")
    return output.tables()


LOADERS: dict[str, Callable[[SparkSession, CsvFiles, str, bool], Tables]] = {
    PATIENT.name: load_patients,
    ADMISSION.name: load_admissions,
    MATERNITY.name: load_maternity,
}
