"""Code reports updated incrementally from an admissions stream with duplicate and late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.codes.counts import (
    DIRECTIONS,
    PAIR_COLUMNS,
    expand_pair_directions,
    explode_colocated_pairs,
)
from episift.codes.fields import BY_YEAR, STANDARD_FIELDS, with_time_parts
from episift.functions.dates import utc_day, week_start
from episift.functions.fields import count_non_null
from episift.operators.redeliveries import deduplicate_by_id
from episift.operators.sums import roll_up
from episift.plans.running_counts import add_code_counts, add_to_table
from episift.sources.folders import materialize
from episift.sources.output import Transaction
from episift.streaming.sink import StreamJob

WEEKLY_CODES = "weekly_code_report"
COLOCATED_CODES = "yearly_colocated_report"
WEEKLY_COMPLETENESS = "weekly_filling"
LATE_OR_UNDATED_ADMISSIONS = "late_or_undated_admissions"

WEEK_CLOSE_DELAY_DAYS = 35

_FOUR_WEEK_SHARD_EXPR = "coalesce(year * 100 + week DIV 4, 0)"


def build_weekly_code_counts_job(stream_df: DataFrame) -> StreamJob:
    """Build the job that maintains ``weekly_code_report``: occurrence and provider counts per code, year and week."""

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        add_code_counts(
            transaction, WEEKLY_CODES, batch_df, ["year", "week"], _FOUR_WEEK_SHARD_EXPR
        )

    return StreamJob(deduplicate_by_id(stream_df), merge_batch)


def build_colocated_counts_job(stream_df: DataFrame) -> StreamJob:
    """Build the job that maintains ``yearly_colocated_report``: yearly counts of code pairs that co-occur in a record."""
    key_columns = ["year", *PAIR_COLUMNS]
    pairs_df = explode_colocated_pairs(
        with_time_parts(deduplicate_by_id(stream_df)),
        STANDARD_FIELDS.all,
        BY_YEAR.columns,
    )

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(
            COLOCATED_CODES, expand_pair_directions(batch_df), key_columns
        )

    return StreamJob(roll_up(pairs_df, key_columns, DIRECTIONS), merge_batch, "update")


def build_weekly_completeness_job(
    stream_df: DataFrame, close_delay_days: int = WEEK_CLOSE_DELAY_DAYS
) -> StreamJob:
    """Build the job that maintains ``weekly_filling`` and appends late or undated records to a side table.

    A week closes ``close_delay_days`` days after its Monday. Lateness is based on each record's ``received_at``
    rather than a watermark, so the result does not depend on micro-batch boundaries.
    """
    admissions_df = deduplicate_by_id(stream_df).withColumn(
        "week_start", week_start("admission_date")
    )
    flagged_df = admissions_df.withColumn(
        "is_on_time",
        F.datediff(utc_day("received_at"), "week_start") < close_delay_days,
    )

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        transaction.append(
            LATE_OR_UNDATED_ADMISSIONS,
            batch_df.where("is_on_time IS NOT TRUE").drop("is_on_time"),
        )
        non_null_counts = (
            F.sum(count_non_null(fields) * F.expr("int(is_on_time)")).alias(
                f"{kind}_filled"
            )
            for kind, fields in STANDARD_FIELDS.by_kind.items()
        )
        increments_df = (
            batch_df.where("week_start IS NOT NULL")
            .groupBy("week_start")
            .agg(
                F.expr("count_if(is_on_time) AS on_time_records"),
                F.expr("count_if(NOT is_on_time) AS late_records"),
                *non_null_counts,
            )
        )
        add_to_table(transaction, WEEKLY_COMPLETENESS, increments_df, ["week_start"])

    return StreamJob(flagged_df, merge_batch)


def compute_mean_completeness(weekly_totals_df: DataFrame) -> DataFrame:
    """Compute the mean number of non-null fields per on-time record from the ``weekly_filling`` totals."""
    mean_exprs = (
        f"try_divide({kind}_filled, on_time_records) AS mean_{kind}_filled"
        for kind in STANDARD_FIELDS.by_kind
    )
    return weekly_totals_df.selectExpr(
        "week_start", "on_time_records", "late_records", *mean_exprs
    )
