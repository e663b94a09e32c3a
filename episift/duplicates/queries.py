"""Named queries about duplicates in ``health_records``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from episift.duplicates import audits, candidate_keys, families, near, timelines
from episift.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "health_records")


def raw_key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find raw record keys that are duplicated or contain nulls; ``strict`` fails on any violation."""
    return audits.find_key_violations(_records(spark, data_dir), strict=strict)


def dedup_collated_families(
    spark: SparkSession, data_dir: str, collation: str = "en"
) -> DataFrame:
    """Assign each record a family ID, matching the sort order of a database with the given collation."""
    rule = replace(families.HEALTH_DEDUP_RULE, collation=collation)
    flagged_df = families.flag_duplicates(
        _records(spark, data_dir), rule, with_family_id=True
    )
    return flagged_df.select("record_id", *rule.key, "record_family_id", "family_size")


def verify_keep_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether keeping all rows, first rows or most complete rows leaves a valid key."""
    return audits.verify_strategies(families.flag_duplicates(_records(spark, data_dir)))


def keep_single_most_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank records within each family by completeness and flag the single record to keep."""
    return families.rank_by_completeness(_records(spark, data_dir))


def dedup_merged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each family into its most complete record, filling nulls from the other duplicates."""
    return families.merge_duplicates(_records(spark, data_dir))


def keep_most_plausible_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the duplicate to keep, penalising diagnoses that conflict with the patient's sex."""
    return families.choose_most_plausible(
        _records(spark, data_dir), read_table(spark, data_dir, "code_catalog")
    )


def duplicate_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts between duplicates in non-key fields, and values missing from the first record."""
    return audits.count_field_conflicts(_records(spark, data_dir))


def dedup_effect_on_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses per year before deduplication and under each deduplication strategy."""
    return audits.count_codes_by_strategy(
        families.flag_duplicates(_records(spark, data_dir))
    )


def too_soon_repeat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes that repeat a patient's primary diagnosis sooner than its minimum repeat interval."""
    return timelines.find_premature_repeats(
        _records(spark, data_dir), read_table(spark, data_dir, "code_catalog")
    )


def overlapping_episode_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping episodes into continuous stays."""
    return timelines.build_continuous_stays(_records(spark, data_dir))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of families that differ by one mistyped key field."""
    return near.near_pairs(_records(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that are transitively linked as exact or near duplicates."""
    return near.cluster_near_duplicates(_records(spark, data_dir))


def duplicate_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all combinations of six identifying fields by family statistics and agreement with clerical review."""
    return candidate_keys.compare_keys(
        _records(spark, data_dir), read_table(spark, data_dir, "reviewed_pairs")
    )
