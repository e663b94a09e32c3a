"""Named queries that fit a model to the tables and score every row with it."""

from pyspark.sql import DataFrame, SparkSession

from episift.codes.fields import FULL_WIDTH_FIELDS
from episift.learning.birth_weight_model import VIABLE_WEEKS, predict_birth_weights
from episift.learning.case_mix import cluster_case_mix
from episift.learning.duplicate_matcher import match_pairs
from episift.learning.missing_operation import predict_operation_probabilities
from episift.learning.unusual_records import rank_unusual_episodes
from episift.maternity.birth_weights import (
    PLAUSIBLE_WEIGHT_GRAMS,
    select_live_singleton_births,
)
from episift.sources.tables import read_table


def learn_duplicate_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each reviewed record pair is the same episode, using clerical review labels."""
    return match_pairs(
        read_table(spark, data_dir, "reviewed_pairs"),
        read_table(spark, data_dir, "health_records"),
    )


def learn_birth_weight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the weight of each live singleton birth, with a 90% prediction interval."""
    episodes = read_table(spark, data_dir, "maternity_episodes")
    return predict_birth_weights(
        select_live_singleton_births(episodes, VIABLE_WEEKS, PLAUSIBLE_WEIGHT_GRAMS)
    )


def learn_missing_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each episode included an operation, given its diagnoses."""
    return predict_operation_probabilities(
        read_table(spark, data_dir, "coded_episodes"), FULL_WIDTH_FIELDS
    )


def learn_case_mix_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coded episodes into twenty case-mix groups."""
    return cluster_case_mix(
        read_table(spark, data_dir, "coded_episodes"), FULL_WIDTH_FIELDS.all
    )


def learn_unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank maternity episodes that pass the rule-based checks by how anomalous their combination of values is."""
    return rank_unusual_episodes(read_table(spark, data_dir, "maternity_episodes"))
