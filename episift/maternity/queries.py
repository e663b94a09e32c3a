"""Named data quality queries for ``maternity_episodes``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from episift.maternity import (
    birth_weights,
    checks,
    profiles,
    score_reports,
    selection,
    site_rules,
)
from episift.maternity.episodes import (
    CLEANING_SPEC,
    EPISODE_KEY,
    clean_episodes,
    flag_duplicate_episodes,
    with_file_row,
    filter_known_year,
)
from episift.maternity.scoring import (
    REFINED_SCORING,
    Scoring,
    check_records,
    check_deduplicated_intervals,
    score_episodes,
    weighted_episode_scores,
)
from episift.operators.checks import (
    TOTAL_SCORE_COLUMN,
    Check,
    Weights,
    level_totals,
    period_factors,
)
from episift.operators.cleaning import find_cast_failures
from episift.operators.keys import assert_unique_key
from episift.sources.folders import materialize
from episift.sources.tables import read_table


def _read_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "maternity_episodes")


def _load_check_scores(
    spark: SparkSession, data_dir: str, chosen: Sequence[Check]
) -> DataFrame:
    return check_records(_read_episodes(spark, data_dir), chosen).selectExpr(
        "source_row", *(check.name for check in chosen)
    )


def _load_scored_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_episodes(
        _read_episodes(spark, data_dir), keep=("source_row", "year", "procode")
    )


def _load_total_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_reports.with_total_score(_load_scored_episodes(spark, data_dir))


def maternity_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's cross-year duplicate family, populated field count and two flags for the row to keep."""
    known_year_df = filter_known_year(_read_episodes(spark, data_dir))
    return with_file_row(
        flag_duplicate_episodes(clean_episodes(known_year_df)), like=known_year_df
    ).select(
        *EPISODE_KEY,
        "source_row",
        "record_family_id",
        "num_filled_fields",
        "is_duplicate",
        "keep_first_duplicate",
        "keep_max_filled_duplicate",
    )


def maternity_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values in numeric fields that fail the integer cast, as candidates for new cleaning rules."""
    return find_cast_failures(
        _read_episodes(spark, data_dir), CLEANING_SPEC, "source_row"
    )


def maternity_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values per year and raw field."""
    return profiles.field_completeness(_read_episodes(spark, data_dir))


def dq_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each episode on the twelve field checks, from 1 (illegal) to 8 (valid)."""
    return _load_check_scores(spark, data_dir, checks.FIELD_CHECKS)


def dq_baby_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten checks for each of the three baby slots."""
    return _load_check_scores(spark, data_dir, checks.baby_checks())


def dq_slot_aware_baby_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baby checks, expecting slots beyond the reported number of babies to be empty."""
    return _load_check_scores(spark, data_dir, checks.baby_checks(slot_aware=True))


def dq_birth_weight_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each birth weight against the built-in limits for the baby's sex and gestation."""
    return _load_check_scores(spark, data_dir, checks.weight_checks())


def dq_cross_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four additional cross-field consistency checks: reported age, stay dates, birth dates and baby count."""
    return _load_check_scores(spark, data_dir, checks.CROSS_FIELD_CHECKS)


def dq_birth_weight_limit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each birth weight against the site's lookup table of limits by sex and gestation."""
    limits = read_table(spark, data_dir, "birth_weight_limits")
    return site_rules.check_weights_against_limits(
        _read_episodes(spark, data_dir), limits
    )


def dq_site_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each episode using the site's table of ordered field rules."""
    return site_rules.apply_rule_table(
        _read_episodes(spark, data_dir), read_table(spark, data_dir, "check_rules")
    )


def dq_inter_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two inter-record checks: time since the mother's previous admission, and duplicate detection."""
    keep = ("source_row", "weeks_between_pregnancies")
    return score_episodes(
        _read_episodes(spark, data_dir), Scoring(record_checks=()), keep
    )


def dq_birth_interval_kept_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the birth interval check on deduplicated episodes, so a resubmitted episode is not penalised twice."""
    return check_deduplicated_intervals(_read_episodes(spark, data_dir))


def dq_weighted_scores(
    spark: SparkSession, data_dir: str, weights: Weights = Weights()
) -> DataFrame:
    """Return each episode's 47 scores, weighted by check level, and their total."""
    scores = weighted_episode_scores(
        _read_episodes(spark, data_dir), Scoring(weights), EPISODE_KEY
    )
    return assert_unique_key(scores, EPISODE_KEY, "the weighted scores")


def dq_refined_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's score totals by level, using slot-aware checks and deduplicated birth intervals."""
    scores = weighted_episode_scores(_read_episodes(spark, data_dir), REFINED_SCORING)
    totals_by_level = level_totals(REFINED_SCORING.checks)
    return scores.withColumns(totals_by_level).select(
        "source_row", "year", *totals_by_level, TOTAL_SCORE_COLUMN
    )


def dq_yearly_check_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each check's yearly factor: its mean score as a fraction of the maximum score."""
    factors = period_factors(
        _load_scored_episodes(spark, data_dir),
        checks.ALL_CHECKS,
        Weights(1, 1, 1),
        "year",
    )
    return assert_unique_key(materialize(factors), ["year"], "the yearly factors")


def dq_weight_scheme_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each episode's total score and rank within its year across three weighting schemes."""
    return score_reports.compare_weight_schemes(_load_scored_episodes(spark, data_dir))


def dq_check_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count episodes by year, check and score."""
    return score_reports.score_distribution(_load_scored_episodes(spark, data_dir))


def dq_provider_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by mean episode quality score within each year."""
    return score_reports.league_table(_load_total_scores(spark, data_dir))


def dq_provider_weak_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's mean score per check with the overall mean, and flag underperformance."""
    return score_reports.weak_checks(_load_scored_episodes(spark, data_dir))


def dq_worst_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's ten lowest-scoring episodes per year, with their failed checks."""
    return score_reports.worst_records(_load_total_scores(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly quantiles of the total score, for choosing thresholds."""
    return score_reports.total_quantiles(_load_total_scores(spark, data_dir))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record quality, duplicate rate and coding depth per provider and year."""
    coded_records, providers = (
        read_table(spark, data_dir, name) for name in ("patient_records", "providers")
    )
    return score_reports.scorecard(
        _load_total_scores(spark, data_dir), coded_records, providers
    )


def dq_best_scoring_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring row of each duplicated episode and its score gain over the first occurrence."""
    return selection.best_scoring_duplicates(_read_episodes(spark, data_dir))


def dq_mother_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inconsistencies between consecutive episodes of the same mother."""
    return profiles.mother_consistency(_read_episodes(spark, data_dir))


def ethnic_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from old to new ethnic codes, based on mothers recorded under both."""
    return profiles.ethnic_crosswalk(_read_episodes(spark, data_dir))


def birth_weight_trimmed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute birth weight limits per sex and gestation week by iteratively removing outliers."""
    gestation_range = birth_weights.VALID_GESTATION_WEEKS
    weight_range = birth_weights.VALID_WEIGHT_GRAMS
    return birth_weights.compute_trimmed_limits(
        birth_weights.select_live_singleton_births(
            _read_episodes(spark, data_dir), gestation_range, weight_range
        )
    )


def approx_birth_weight_centiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 3rd, 50th and 97th birth weight centiles per sex and gestation week."""
    gestation_range = birth_weights.VALID_GESTATION_WEEKS
    weight_range = birth_weights.PLAUSIBLE_WEIGHT_GRAMS
    return birth_weights.build_centile_chart(
        birth_weights.select_live_singleton_births(
            _read_episodes(spark, data_dir), gestation_range, weight_range
        )
    )


def birth_weight_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify providers that record birth weights in multiples of 100 grams more often than others."""
    return birth_weights.rounding_by_provider(_read_episodes(spark, data_dir))
