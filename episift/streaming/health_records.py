"""Duplicate groups updated incrementally as health records arrive."""

from pyspark.sql import DataFrame

from episift.duplicates.families import (
    HEALTH_DEDUP_RULE,
    FamilyRule,
    summarise_duplicate_groups,
)
from episift.streaming.sink import StreamJob

DUPLICATE_GROUPS = "duplicate_families"


def build_duplicate_groups_job(
    stream_df: DataFrame, rule: FamilyRule = HEALTH_DEDUP_RULE
) -> StreamJob:
    """Build the job that maintains ``duplicate_families``: each duplicate group's size and the records to keep.

    Each group's state has a small constant size regardless of the number of duplicates, and never expires.
    """
    groups_df = summarise_duplicate_groups(stream_df, rule)
    return StreamJob(
        groups_df,
        lambda transaction, batch_df: transaction.upsert(
            DUPLICATE_GROUPS, batch_df, rule.key
        ),
        "update",
    )
