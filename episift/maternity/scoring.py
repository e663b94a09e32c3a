"""Data quality scoring for raw maternity episodes."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.functions.dates import whole_weeks_between
from episift.functions.fields import to_yes_no_flag
from episift.maternity.checks import (
    ALL_BORN_ALIVE,
    BIRTH_INTERVAL,
    INTER_CHECKS,
    RECORD_CHECKS,
    record_checks,
)
from episift.maternity.episodes import (
    FAMILY_RULE,
    MOTHER_ID,
    clean_episodes,
    with_file_row,
    filter_known_year,
)
from episift.operators.checks import (
    Check,
    Weights,
    apply_checks,
    pack_scores,
    unpack_scores,
    weight_scores,
)
from episift.operators.groups import GroupOperations, apply_per_group

ADMISSION_ORDER = ("admidate", "year", "source_row")


@dataclass(frozen=True)
class Scoring:
    """Episode scoring settings: level weights, row-level checks and birth interval handling.

    By default the interval is measured from the mother's previous row, so a resubmitted episode is penalised
    by both the duplicate and birth interval checks. With ``intervals_skip_duplicates`` it is measured between
    first occurrences only. ``collation`` orders the family IDs of stored episodes and does not affect scores.
    """

    weights: Weights = Weights()
    record_checks: Sequence[Check] = RECORD_CHECKS
    intervals_skip_duplicates: bool = False
    collation: str | None = None

    @property
    def checks(self) -> tuple[Check, ...]:
        """All checks, in output column order."""
        return (*self.record_checks, *INTER_CHECKS)

    @property
    def fingerprint(self) -> int:
        """Checksum of all settings that affect scores, to ensure incremental runs use the stored scores' rules."""
        rules = [
            (check.name, check.sql, self.weights.of(check)) for check in self.checks
        ]
        return zlib.crc32(repr((rules, self.intervals_skip_duplicates)).encode())


# Unused slots of a singleton birth score as valid, and resubmitted episodes get no birth interval.
REFINED_SCORING = Scoring(
    record_checks=record_checks(slot_aware=True), intervals_skip_duplicates=True
)


def check_records(
    episodes: DataFrame, checks: Sequence[Check] = RECORD_CHECKS
) -> DataFrame:
    """Clean episodes and add the unweighted scores of the row-level checks. Supports streaming."""
    return apply_checks(clean_episodes(episodes), checks)


def with_birth_interval(
    rows: DataFrame, groups: GroupOperations, among: Sequence[str] = (MOTHER_ID,)
) -> DataFrame:
    """Add the mother's ``previous_source_row`` and ``weeks_between_pregnancies`` (whole weeks since that admission)."""
    lagged_df = groups.with_previous(
        rows, among, ADMISSION_ORDER, ["admidate", "source_row"]
    )
    return lagged_df.withColumn(
        "weeks_between_pregnancies",
        whole_weeks_between("previous_admidate", "admidate"),
    )


def score_episodes(
    episodes: DataFrame,
    config: Scoring = Scoring(),
    keep: Sequence[str] = ("source_row", "year"),
) -> DataFrame:
    """Return the ``keep`` columns and all unweighted scores for each raw episode with a known year.

    ``keep`` may include cleaned fields, ``file_row`` and ``weeks_between_pregnancies``. The deduplication
    key includes the mother ID, so both inter-record checks share a single shuffle. Row-level scores
    are packed before the shuffle and unpacked afterwards.
    """
    known_year_df = filter_known_year(episodes)
    rows = _pack_record_scores(
        clean_episodes(known_year_df), config, [*FAMILY_RULE.key, *keep]
    )
    rows = apply_per_group(
        rows,
        [MOTHER_ID],
        (
            _compare_first_occurrences
            if config.intervals_skip_duplicates
            else _compare_all_rows
        ),
    )
    return _unpack_episode_scores(
        with_file_row(rows, like=known_year_df) if "file_row" in keep else rows,
        config,
        keep,
    )


def score_flagged_episodes(
    flagged_df: DataFrame, config: Scoring, keep: Sequence[str]
) -> DataFrame:
    """Like :func:`score_episodes`, for episodes that are already cleaned and have duplicate flags."""
    rows = _pack_record_scores(
        flagged_df, config, ["is_duplicate", "keep_first_duplicate", *keep]
    )
    with_interval = (
        _with_first_occurrence_interval
        if config.intervals_skip_duplicates
        else with_birth_interval
    )
    return _unpack_episode_scores(
        apply_per_group(rows, [MOTHER_ID], with_interval, like=flagged_df), config, keep
    )


def weighted_episode_scores(
    episodes: DataFrame,
    config: Scoring = Scoring(),
    keep: Sequence[str] = ("source_row", "year"),
) -> DataFrame:
    """Like :func:`score_episodes`, with scores weighted by check level and summed into ``total_record_score``."""
    return weight_scores(
        score_episodes(episodes, config, keep), config.checks, config.weights, keep
    )


def check_deduplicated_intervals(episodes: DataFrame) -> DataFrame:
    """Run the birth interval check on only the first episode of each duplicate family."""
    output_columns = ("source_row", "previous_source_row", "weeks_between_pregnancies")
    config = Scoring(record_checks=(), intervals_skip_duplicates=True)
    scored_df = score_episodes(
        episodes, config, keep=(*output_columns, "keep_first_duplicate")
    )
    return scored_df.where("keep_first_duplicate = 'Y'").select(
        *output_columns, BIRTH_INTERVAL.name
    )


def _pack_record_scores(
    cleaned_df: DataFrame, config: Scoring, extra_columns: Sequence[str]
) -> DataFrame:
    passthrough_columns = [
        name
        for name in cleaned_df.columns
        if name in (MOTHER_ID, *ADMISSION_ORDER, *extra_columns)
    ]
    all_born_alive = F.expr(f"{ALL_BORN_ALIVE} AS all_born_alive")
    return cleaned_df.select(
        *passthrough_columns,
        all_born_alive,
        pack_scores(config.record_checks).alias("scores"),
    )


def _unpack_episode_scores(
    packed_df: DataFrame, config: Scoring, keep: Sequence[str]
) -> DataFrame:
    inter_check_exprs = (f"{check.sql} AS {check.name}" for check in INTER_CHECKS)
    return packed_df.selectExpr(
        *keep, *unpack_scores("scores", config.record_checks), *inter_check_exprs
    )


def _compare_all_rows(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    return _with_duplicate_flags(with_birth_interval(rows, groups), groups, like=rows)


def _compare_first_occurrences(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    return _with_first_occurrence_interval(
        _with_duplicate_flags(groups.gather(rows, [MOTHER_ID]), groups), groups
    )


def _with_duplicate_flags(
    rows: DataFrame, groups: GroupOperations, like: DataFrame | None = None
) -> DataFrame:
    rows = groups.with_stats(
        rows,
        FAMILY_RULE.key,
        {"family_size": F.count("*"), "first_row": F.min("source_row")},
        like,
    )
    flags = {
        "is_duplicate": to_yes_no_flag("family_size > 1"),
        "keep_first_duplicate": to_yes_no_flag("source_row = first_row"),
    }
    return rows.withColumns(flags)


def _with_first_occurrence_interval(
    rows: DataFrame, groups: GroupOperations
) -> DataFrame:
    """Add birth intervals between first occurrences only, by isolating each later duplicate in its own group."""
    rows = rows.withColumn(
        "resent_row", F.expr("if(keep_first_duplicate = 'N', source_row, NULL)")
    )
    return with_birth_interval(rows, groups, among=(MOTHER_ID, "resent_row"))
