"""Streaming ingestion of lines from submitted CSV files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.plans.concurrency import in_background
from episift.plans.loading import QUARANTINE
from episift.plans.running_counts import add_to_table
from episift.sources.csv_layouts import (
    IS_HEADER,
    LAYOUTS,
    Layout,
    get_accepted_records,
    filter_by_layout,
    parse_lines,
    get_rejected_lines,
)
from episift.sources.folders import materialize
from episift.sources.output import Transaction
from episift.streaming.sink import StreamJob

RECEIPTS = "receipts"


def build_csv_ingestion_job(feed: DataFrame) -> StreamJob:
    """Append valid lines to ``<layout>_records``, quarantine invalid ones, and track per-file counts in ``receipts``."""
    return StreamJob(
        feed.where(F.col("layout").isin([layout.name for layout in LAYOUTS])),
        _route_lines,
    )


def _route_lines(update: Transaction, lines: DataFrame) -> None:
    def ingest_layout(layout: Layout) -> DataFrame:
        parsed_df = materialize(
            parse_lines(
                filter_by_layout(lines, layout).where(f"NOT {IS_HEADER}"), layout
            )
        )
        update.append(f"{layout.name}_records", get_accepted_records(parsed_df, layout))
        return parsed_df.drop(*layout.schema.names).withColumn(
            "layout", F.lit(layout.name)
        )

    spark = lines.sparkSession
    key_columns = ["file_name", "layout"]
    with in_background(spark) as submit:
        futures = [submit(ingest_layout, layout) for layout in LAYOUTS]
    validated_df = reduce(DataFrame.union, (future.result() for future in futures))
    receipts_df = (
        validated_df.selectExpr(
            *key_columns, "if(reason IS NULL, 'accepted', 'rejected') AS fate"
        )
        .union(lines.where(IS_HEADER).selectExpr(*key_columns, "'header_lines'"))
        .groupBy(*key_columns)
        .agg(
            *(
                F.expr(f"count_if(fate = '{status}') AS {status}")
                for status in ("header_lines", "accepted", "rejected")
            )
        )
    )
    with in_background(spark) as submit:
        submit(update.append, QUARANTINE, get_rejected_lines(validated_df))
        submit(add_to_table, update, RECEIPTS, receipts_df, key_columns)
