"""Streaming jobs that validate, monitor and correct maternity episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.functions.fields import is_valid_person_id
from episift.maternity.checks import ALL_BORN_ALIVE, BIRTH_INTERVAL
from episift.maternity.episodes import (
    FIELDS,
    MOTHER_ID,
    clean_episodes,
    filter_known_year,
)
from episift.maternity.scoring import ADMISSION_ORDER, Scoring, with_birth_interval
from episift.operators.checks import (
    Score,
    failed_check_count,
    failed_check_names,
    level_totals,
    with_score_summaries,
)
from episift.operators.groups import GroupOperations
from episift.operators.joins import Lookup, join_on
from episift.plans import corrections
from episift.sources.folders import materialize, materialize_with_metric
from episift.sources.output import OutputFolder, Transaction
from episift.sources.table_layouts import Sorted
from episift.streaming.keyed_memory import IS_NEW_ROW, IS_OVERFLOW, KeyedState
from episift.streaming.sink import StreamJob

ROUTES = {"accept": "accepted_episodes", "review": "episodes_for_review"}
BIRTH_HISTORY = "birth_history"
ALERTS = "birth_interval_alerts"


def record_checks(feed: DataFrame, scoring: Scoring = Scoring()) -> StreamJob:
    """Clean and score each episode independently, routing it to review if it fails a check or has no year."""
    checks = scoring.record_checks
    summaries = level_totals(checks, scoring.weights) | {
        "failed_checks": failed_check_count(checks),
        "failed_check_names": failed_check_names(checks),
    }
    route = F.expr("if(failed_checks > 0 OR year IS NULL, 'review', 'accept')")
    scored_df = with_score_summaries(
        clean_episodes(feed), checks, summaries
    ).selectExpr("source_row", "year", *FIELDS, *summaries)
    return StreamJob(
        scored_df.withColumn("route", route),
        lambda update, batch_df: update.append_by("route", ROUTES, batch_df),
    )


def birth_interval_alerts(feed: DataFrame, episodes_in_state: int = 48) -> StreamJob:
    """Maintain ``birth_interval_alerts``: live births too soon after the same mother's previous admission.

    A late episode can fall between any two of a mother's episodes, so her full history is needed. It is held in
    streaming state keyed by mother, so a micro-batch reads no stored table regardless of total history size.
    An ID with more than ``episodes_in_state`` episodes is a hot key shared by many women. Hot keys are read from
    the sorted ``birth_history`` table instead and ordered in slices, which produces the same alerts.
    A new episode can only shorten an interval, so alerts are inserted or updated but never deleted.
    """
    valid_df = (
        clean_episodes(filter_known_year(feed))
        .where(is_valid_person_id(MOTHER_ID))
        .where("admidate IS NOT NULL")
    )
    births_df = valid_df.selectExpr(
        MOTHER_ID, *ADMISSION_ORDER, f"{ALL_BORN_ALIVE} AS all_born_alive"
    )
    state = KeyedState(births_df, [MOTHER_ID], episodes_in_state)
    key_columns = [MOTHER_ID, "source_row"]

    def find_new_hot_key_alerts(update: Transaction, mother_ids: Lookup) -> DataFrame:
        history_df = mother_ids.join(
            update.read(BIRTH_HISTORY, mother_ids.table), [MOTHER_ID], "left_semi"
        )
        alerts_df = _find_birth_interval_alerts(
            history_df, GroupOperations(are_hot=True)
        )
        if ALERTS not in update:
            return alerts_df
        return join_on(
            alerts_df,
            update.read(ALERTS, mother_ids.table),
            alerts_df.columns,
            "left_anti",
        )

    def merge_batch(update: Transaction, batch_df: DataFrame) -> None:
        batch_df, overflow_count = materialize_with_metric(
            batch_df, f"count_if({IS_OVERFLOW})"
        )
        update.append(
            BIRTH_HISTORY,
            batch_df.where(IS_NEW_ROW).select(*births_df.columns),
            Sorted(key_columns),
        )
        alerts_df = _find_birth_interval_alerts(
            state.recalled(batch_df), GroupOperations(are_hot=False)
        )
        if overflow_count:
            alerts_df = alerts_df.union(
                find_new_hot_key_alerts(
                    update, Lookup.of(batch_df.where(IS_OVERFLOW).select(MOTHER_ID))
                )
            )
        update.upsert(ALERTS, alerts_df, key_columns, layout=Sorted(key_columns))

    return StreamJob(state.updates(), merge_batch, "update")


def bootstrap_episodes(episodes_df: DataFrame, output_dir: str) -> None:
    """Write the initial episodes table for :func:`corrected_episodes` if it does not already exist."""
    output = OutputFolder(episodes_df.sparkSession, output_dir)
    if corrections.EPISODES not in output.tables():
        with output.update() as update:
            update.replace(corrections.EPISODES, corrections.uncorrected(episodes_df))


def corrected_episodes(feed: DataFrame) -> StreamJob:
    """Apply a change feed of replacements and withdrawals to the raw ``maternity_episodes`` table.

    Streaming state holds the latest correction for each episode. A micro-batch looks up its episodes in
    that state and writes their latest corrections, so it reads no stored table.
    """

    def merge_batch(update: Transaction, latest_df: DataFrame) -> None:
        if corrections.VERSIONS in update:
            raise ValueError(
                "This folder takes corrections in batches, which keep its scores current too."
            )
        latest_df = materialize(latest_df)
        withdrawn_df = latest_df.where(corrections.IS_WITHDRAWAL)
        update.upsert(
            corrections.EPISODES,
            corrections.replacements(latest_df),
            corrections.KEY,
            withdrawn_df,
        )

    return StreamJob(corrections.latest_corrections(feed), merge_batch, "update")


def _find_birth_interval_alerts(
    history_df: DataFrame, group_ops: GroupOperations
) -> DataFrame:
    return (
        with_birth_interval(history_df, group_ops)
        .withColumn("score", F.expr(BIRTH_INTERVAL.sql))
        .where(f"score < {Score.VALID:d}")
        .select(
            MOTHER_ID,
            "source_row",
            "previous_source_row",
            "weeks_between_pregnancies",
            "score",
        )
    )
