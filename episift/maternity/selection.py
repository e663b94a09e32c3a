"""Episode selection based on data quality scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.duplicates.families import best_row_agg
from episift.maternity.checks import RECORD_CHECKS
from episift.maternity.episodes import FAMILY_RULE, clean_episodes, filter_known_year
from episift.operators.checks import (
    Check,
    Score,
    Weights,
    weighted_total,
    with_score_summaries,
)
from episift.operators.groups import with_group_stats


def best_scoring_duplicates(
    episodes: DataFrame,
    weights: Weights = Weights(),
    checks: Sequence[Check] = RECORD_CHECKS,
) -> DataFrame:
    """Return each duplicated episode's best row by row-level score, and its gain over the first occurrence."""
    return (
        with_score_summaries(
            clean_episodes(filter_known_year(episodes)),
            checks,
            {"score": weighted_total(checks, weights)},
        )
        .groupBy(*FAMILY_RULE.key)
        .agg(
            F.expr("min(source_row) AS first_source_row"),
            F.expr("count(*) AS family_size"),
            best_row_agg(FAMILY_RULE, "-score")["row_id"].alias("best_source_row"),
            F.expr("max(score) AS best_score"),
            F.expr("max(score) - min_by(score, source_row) AS gain"),
        )
        .where("family_size > 1")
        .drop(*FAMILY_RULE.key)
    )


def with_research_outcome(
    episodes: DataFrame, checks: Sequence[Check] = RECORD_CHECKS
) -> DataFrame:
    """Clean the episodes with a known year and label each with the first matching ``outcome``.

    In order of precedence: ``duplicate`` for all but the first row of a duplicate family, ``illegal``
    or ``infeasible`` based on the row's minimum score, and otherwise ``kept``.
    """
    min_score = F.expr(f"array_min(array({', '.join(check.name for check in checks)}))")
    scored_df = with_score_summaries(
        clean_episodes(filter_known_year(episodes)), checks, {"lowest": min_score}
    )
    outcome_sql = f"""CASE
        WHEN source_row <> first_row THEN 'duplicate'
        WHEN lowest = {Score.ILLEGAL:d} THEN 'illegal'
        WHEN lowest = {Score.INFEASIBLE:d} THEN 'infeasible'
        ELSE 'kept' END"""
    with_first_row_df = with_group_stats(
        scored_df, FAMILY_RULE.key, {"first_row": F.min("source_row")}
    )
    return with_first_row_df.withColumn("outcome", F.expr(outcome_sql)).drop(
        "first_row", "lowest"
    )
