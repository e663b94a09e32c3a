"""Incrementally maintain all maternity check scores and yearly weights from an unordered stream.

The two cross-episode checks can change when another episode arrives, and every batch contains a placeholder ID
that accounts for a third of the history. Each episode is therefore stored once, and treated by default as a
duplicate that is not the first admission of its day. Two narrow tables list the exceptions:

- ``lone_episodes``: episodes with no duplicate. A duplicate group's state is its size and the XOR of its IDs and
  years. XORing out the current batch's values recovers the one earlier episode that is no longer unique.
- ``admission_days``: each mother's first episode of each day, with the weeks since her previous admission day.
  No other episode's interval can change, and there is at most one row per date, even for a placeholder ID.

Each micro-batch updates these for the affected groups and mothers, and adds the delta to the yearly totals.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episift.functions.dates import whole_weeks_between
from episift.functions.fields import to_yes_no_flag
from episift.maternity.checks import (
    ALL_BORN_ALIVE,
    BIRTH_INTERVAL,
    INTER_CHECKS,
    IS_DUPLICATE,
)
from episift.maternity.episodes import (
    FAMILY_RULE,
    MOTHER_ID,
    clean_episodes,
    filter_known_year,
)
from episift.maternity.scoring import Scoring
from episift.operators import checks
from episift.operators.joins import Lookup
from episift.operators.sums import roll_up
from episift.plans.concurrency import in_background
from episift.plans.corrections import YEARLY_TOTALS, store_yearly_totals
from episift.sources.folders import materialize, materialize_with_metric
from episift.sources.output import Tables, Transaction
from episift.sources.table_layouts import Sorted
from episift.streaming.keyed_memory import IS_OVERFLOW, KeyedState
from episift.streaming.sink import StreamJob

RECORD_SCORES = "record_scores"
UNIQUE_EPISODES = "lone_episodes"
ADMISSION_DAYS = "admission_days"
WEEKS_BETWEEN_PREGNANCIES = "weeks_between_pregnancies"

_ADMISSION_DAY_KEY = (MOTHER_ID, "admidate")
# The leading columns define the sort order of episodes within a day.
_BIRTH_COLUMNS = ("year", "source_row", "all_born_alive")
_RECORD_COLUMNS = ("admidate", *_BIRTH_COLUMNS, "scores")


def build_quality_scores_job(
    feed: DataFrame, scoring: Scoring = Scoring(), episodes_in_state: int = 48
) -> StreamJob:
    """Maintain ``yearly_dq_check_weights`` and the tables behind :func:`get_current_scores`, matching a full recompute.

    Each ``source_row`` must arrive only once. Episodes without a year are dropped. A mother's admissions come from
    streaming state, or from ``admission_days`` if her ID has more than ``episodes_in_state`` episodes.
    """
    if scoring.intervals_skip_duplicates:
        raise ValueError(
            "On a feed, intervals run between all episodes, duplicates included."
        )
    cleaned_df = clean_episodes(filter_known_year(feed)).withColumn(
        "all_born_alive", F.expr(ALL_BORN_ALIVE)
    )
    scored_df = cleaned_df.withColumn(
        "scores", checks.pack_scores(scoring.record_checks)
    ).select(*FAMILY_RULE.key, *_RECORD_COLUMNS)
    groups_df = cleaned_df.groupBy(*FAMILY_RULE.key).agg(
        F.count("*").alias("family_size"), *_member_xor_aggregates()
    )
    state = KeyedState(_select_births(cleaned_df), [MOTHER_ID], episodes_in_state)

    def merge_batch(update: Transaction, batch_df: DataFrame) -> None:
        update.progress.setdefault("scoring", scoring.fingerprint)
        _assert_scoring_matches(scoring, update)
        batch_df, overflow_count = materialize_with_metric(
            batch_df, f"count_if({IS_OVERFLOW})"
        )
        incoming_df = batch_df.where("scores IS NOT NULL")
        history_df = state.recalled(batch_df).join(
            incoming_df, "source_row", "left_anti"
        )
        if overflow_count and ADMISSION_DAYS in update:
            history_df = history_df.unionByName(
                _read_stored_births(
                    update, Lookup.of(batch_df.where(IS_OVERFLOW).select(MOTHER_ID))
                )
            )
        partial_totals = [
            checks.period_totals(
                _compute_weighted_scores(
                    _with_cross_episode_defaults(incoming_df), scoring
                ),
                scoring.checks,
                "year",
            )
        ]
        if YEARLY_TOTALS in update:
            partial_totals.append(update.read(YEARLY_TOTALS))
        with in_background(batch_df.sparkSession) as submit:
            submit(update.append, RECORD_SCORES, incoming_df.select(*_RECORD_COLUMNS))
            delta_futures = {
                BIRTH_INTERVAL: submit(
                    _update_admission_days,
                    update,
                    history_df,
                    _select_births(incoming_df),
                ),
                IS_DUPLICATE: submit(
                    _update_duplicate_groups,
                    update,
                    batch_df.where("family_size > 0"),
                    incoming_df,
                ),
            }
        for check, future in delta_futures.items():
            delta_expr = (
                f"sign * {scoring.weights.of(check)} * {check.sql} AS {check.name}"
            )
            partial_totals.append(future.result().selectExpr("year", delta_expr))
        store_yearly_totals(
            update,
            roll_up(
                _union_by_name(*partial_totals), ["year"], partial_totals[0].columns[1:]
            ),
            scoring,
        )

    return StreamJob(
        _union_by_name(scored_df, groups_df, state.states()), merge_batch, "update"
    )


def get_current_scores(snapshot: Tables, scoring: Scoring = Scoring()) -> DataFrame:
    """Return each episode's ``source_row``, ``year``, ``weeks_between_pregnancies``, weighted scores and total score."""
    _assert_scoring_matches(scoring, snapshot)
    unique_df = snapshot.read(UNIQUE_EPISODES).selectExpr(
        "source_row", "true AS is_lone"
    )
    days_df = snapshot.read(ADMISSION_DAYS).selectExpr(
        "source_row", f"struct({WEEKS_BETWEEN_PREGNANCIES}) AS first_of_day"
    )
    episodes_df = (
        _with_cross_episode_defaults(snapshot.read(RECORD_SCORES))
        .join(unique_df, "source_row", "left")
        .join(days_df, "source_row", "left")
    )
    interval_weeks = F.expr(
        f"if(first_of_day IS NULL, {WEEKS_BETWEEN_PREGNANCIES}, first_of_day.{WEEKS_BETWEEN_PREGNANCIES})"
    )
    return _compute_weighted_scores(
        episodes_df.withColumns(
            {
                WEEKS_BETWEEN_PREGNANCIES: interval_weeks,
                "is_duplicate": to_yes_no_flag("is_lone IS NULL"),
            }
        ),
        scoring,
    )


def _update_duplicate_groups(
    update: Transaction, families: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Update ``lone_episodes`` and return ``is_duplicate`` deltas by ``year``, with ``sign`` 1 to add or -1 to retract."""
    size_aggregates = F.expr("sum(family_size) AS size"), F.expr(
        "sum(family_size) - count(scores) AS earlier_size"
    )
    member = F.struct("source_row", "year")
    affected_groups_df = (
        families.union(arrivals)
        .groupBy(*FAMILY_RULE.key)
        .agg(*size_aggregates, F.min(member).alias("new"), *_member_xor_aggregates())
    )
    changed_df = affected_groups_df.where("size = 1 OR earlier_size = 1").withColumn(
        "sign", F.expr("if(size = 1, 1, -1)")
    )
    changed_df = changed_df.select(
        "sign",
        F.when(F.col("sign") > 0, F.col("new")).otherwise(member).alias("episode"),
    )
    changed_df = materialize(changed_df.select("sign", "episode.*"))
    unique_df, newly_duplicated_df = (
        changed_df.where(condition).select("source_row")
        for condition in ("sign > 0", "sign < 0")
    )
    update.upsert(UNIQUE_EPISODES, unique_df, ["source_row"], newly_duplicated_df)
    return changed_df.selectExpr(
        "year", "stack(2, sign, 'N', -sign, 'Y') AS (sign, is_duplicate)"
    )


def _update_admission_days(
    update: Transaction, earlier: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Update ``admission_days`` and return interval deltas by ``year``, with ``sign`` 1 to add or -1 to retract."""
    birth = F.struct(*_BIRTH_COLUMNS)
    births_df = _union_by_name(earlier.withColumn("was", birth), arrivals)
    days_df = births_df.groupBy(*_ADMISSION_DAY_KEY).agg(
        F.min("was").alias("was"), F.min(birth).alias("now")
    )
    preceding_days_window = (
        Window.partitionBy(MOTHER_ID)
        .orderBy("admidate")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for version in ("was", "now"):
        previous_date = F.max(F.when(F.isnotnull(version), F.col("admidate"))).over(
            preceding_days_window
        )
        birth_with_interval = F.col(version).withField(
            WEEKS_BETWEEN_PREGNANCIES, whole_weeks_between("day_before", "admidate")
        )
        days_df = days_df.withColumn("day_before", previous_date).withColumn(
            version, birth_with_interval
        )
    changed_df = materialize(
        days_df.where("NOT was <=> now").select(*_ADMISSION_DAY_KEY, "was", "now")
    )
    update.upsert(
        ADMISSION_DAYS,
        changed_df.select(*_ADMISSION_DAY_KEY, "now.*"),
        _ADMISSION_DAY_KEY,
        layout=Sorted(_ADMISSION_DAY_KEY),
    )
    first_episode_deltas_df = changed_df.selectExpr(
        "stack(2, 1, now, -1, was) AS (sign, birth)"
    ).where("birth IS NOT NULL")
    delta_from_default_expr = f"stack(2, sign, birth.{WEEKS_BETWEEN_PREGNANCIES}, -sign, 0) AS (sign, {WEEKS_BETWEEN_PREGNANCIES})"
    return first_episode_deltas_df.selectExpr(
        "birth.year", "birth.all_born_alive", delta_from_default_expr
    )


def _select_births(episodes_df: DataFrame) -> DataFrame:
    return episodes_df.where("admidate IS NOT NULL").select(
        *_ADMISSION_DAY_KEY, *_BIRTH_COLUMNS
    )


def _read_stored_births(update: Transaction, mother_ids: Lookup) -> DataFrame:
    return _select_births(
        mother_ids.join(
            update.read(ADMISSION_DAYS, mother_ids.table), [MOTHER_ID], "left_semi"
        )
    )


def _member_xor_aggregates() -> list[Column]:
    return [F.bit_xor(name).alias(name) for name in ("source_row", "year")]


def _with_cross_episode_defaults(records_df: DataFrame) -> DataFrame:
    """Add default inputs for the cross-episode checks, assuming a duplicate that is not the first of its day."""
    return records_df.withColumns(
        {
            WEEKS_BETWEEN_PREGNANCIES: F.expr("if(admidate IS NULL, NULL, 0)"),
            "is_duplicate": F.lit("Y"),
        }
    )


def _compute_weighted_scores(episodes_df: DataFrame, scoring: Scoring) -> DataFrame:
    unpacked_df = episodes_df.selectExpr(
        "*", *checks.unpack_scores("scores", scoring.record_checks)
    )
    scored_df = checks.apply_checks(unpacked_df, INTER_CHECKS)
    return checks.weight_scores(
        scored_df,
        scoring.checks,
        scoring.weights,
        ["source_row", "year", WEEKS_BETWEEN_PREGNANCIES],
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _assert_scoring_matches(scoring: Scoring, snapshot: Tables) -> None:
    if snapshot.progress.get("scoring") != scoring.fingerprint:
        raise ValueError(
            "The stored scores were made with other checks or weights. Start the stream afresh."
        )
