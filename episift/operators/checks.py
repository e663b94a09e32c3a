"""Declarative data quality checks, with weighting by level and reweighting by period."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from enum import IntEnum
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episift.functions.sql_text import (
    break_codegen_if_wide,
    literal,
    format_literals,
    quoted,
    build_select_exprs,
    build_balanced_sum,
)
from episift.operators.joins import Lookup

Level = Literal["field", "intra", "inter"]
TOTAL_SCORE_COLUMN = "total_record_score"


class Score(IntEnum):
    """The data quality scale. A field expected to be empty is ``VALID`` if empty and ``ILLEGAL`` otherwise."""

    ILLEGAL = 1
    INFEASIBLE = 2
    BLANK = 3
    UNKNOWN = 4
    NOT_SPECIFIED = 5
    OTHER = 6
    DOUBTFUL = 7
    VALID = 8


Case = tuple[str, Score]
"""A SQL condition and the score assigned when it is true."""

Values = int | str | range | tuple[int | str, ...]


@dataclass(frozen=True)
class Check:
    """A check on one field, on several fields of a record ("intra") or across records ("inter").

    The first matching case determines the score.
    """

    subject: str
    level: Level
    cases: Sequence[Case]
    otherwise: Score = Score.VALID

    @property
    def name(self) -> str:
        """The name of this check's score column."""
        return f"dq_{self.level}_{self.subject}"

    @property
    def factor_name(self) -> str:
        """The name of this check's period factor column."""
        return f"dq_avg_{self.subject}"

    @property
    def sql(self) -> str:
        """The score as a SQL CASE expression."""
        when_clauses = " ".join(
            f"WHEN {condition} THEN {score:d}" for condition, score in self.cases
        )
        return f"CASE {when_clauses} ELSE {self.otherwise:d} END"


@dataclass(frozen=True)
class Weights:
    """Score multipliers for each check level."""

    field: int = 1
    intra: int = 10
    inter: int = 100

    def __post_init__(self) -> None:
        if not all(isinstance(weight, int) and weight > 0 for weight in astuple(self)):
            raise ValueError(
                f"Level weights must be positive integers, not {astuple(self)}"
            )

    @property
    def label(self) -> str:
        """The weights joined by underscores, such as ``1_10_100``."""
        return f"{self.field}_{self.intra}_{self.inter}"

    def of(self, check: Check) -> int:
        """Return the weight for the check's level."""
        return getattr(self, check.level)


def inclusive_range(first: int, last: int) -> range:
    """Return the range from ``first`` to ``last`` inclusive, following the data dictionary convention."""
    return range(first, last + 1)


def is_in_sql(column: str, values: Values) -> str:
    """Return a SQL predicate matching a column against a single value, a tuple or an integer range."""
    if isinstance(values, range):
        return f"{quoted(column)} >= {values[0]} AND {quoted(column)} <= {values[-1]}"
    if isinstance(values, tuple):
        return f"{quoted(column)} IN ({format_literals(values)})"
    return f"{quoted(column)} = {literal(values)}"


def value_cases(column: str, scores_by_value: Mapping[Values, Score]) -> list[Case]:
    """Build a column's check cases from a mapping of values to scores."""
    return [
        (is_in_sql(column, values), score) for values, score in scores_by_value.items()
    ]


def apply_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add each check's unweighted score as a column. Supports streaming DataFrames."""
    return df.selectExpr(
        "*", *build_select_exprs({check.name: check.sql for check in checks})
    )


def pack_scores(checks: Sequence[Check]) -> Column:
    """Pack the scores into a byte array, which is a fifth of the shuffle size of separate columns."""
    return F.expr(
        break_codegen_if_wide(
            f"array({', '.join(f'tinyint({check.sql})' for check in checks)})",
            len(checks),
        )
    )


def unpack_scores(packed_col: str, checks: Iterable[Check]) -> list[str]:
    """Return select expressions that expand a :func:`pack_scores` array into one column per check."""
    return build_select_exprs(
        {
            check.name: f"int(get({quoted(packed_col)}, {index}))"
            for index, check in enumerate(checks)
        }
    )


def with_score_summaries(
    df: DataFrame, checks: Sequence[Check], summaries: Mapping[str, Column]
) -> DataFrame:
    """Add ``summaries`` of the check scores without keeping the score columns. Supports streaming DataFrames.

    Packing the scores first prevents the optimiser from inlining every check into every summary.
    """
    scored_df = df.withColumn("_scores", pack_scores(checks)).selectExpr(
        "*", *unpack_scores("_scores", checks)
    )
    return scored_df.withColumns(dict(summaries)).selectExpr(
        *map(quoted, [*df.columns, *summaries])
    )


def weighted_total(checks: Iterable[Check], weights: Weights = Weights()) -> Column:
    """Multiply each unweighted score column by its level's weight and return the sum."""
    return F.expr(
        build_balanced_sum([f"{check.name} * {weights.of(check)}" for check in checks])
    )


def level_totals(
    checks: Sequence[Check], weights: Weights = Weights(1, 1, 1)
) -> dict[str, Column]:
    """Return the sum of each level's score columns, keyed by ``<level>_score``. Weights default to 1."""
    checks_by_level = {
        check.level: [other for other in checks if other.level == check.level]
        for check in checks
    }
    return {
        f"{level}_score": weighted_total(level_checks, weights)
        for level, level_checks in checks_by_level.items()
    }


def failed_check_count(checks: Iterable[Check]) -> Column:
    """Count the checks whose unweighted score is ``ILLEGAL`` or ``INFEASIBLE``."""
    return F.expr(
        build_balanced_sum(
            [f"int({check.name} <= {Score.INFEASIBLE:d})" for check in checks]
        )
    )


def failed_check_names(checks: Iterable[Check]) -> Column:
    """Return the sorted, comma-separated names of the checks scored ``ILLEGAL`` or ``INFEASIBLE``."""
    names = sorted(check.name for check in checks)
    failure_exprs = (
        f"if({name} <= {Score.INFEASIBLE:d}, {literal(name)}, NULL)" for name in names
    )
    return F.expr(f"concat_ws(',', {', '.join(failure_exprs)})")


def weight_scores(
    scored_df: DataFrame,
    checks: Sequence[Check],
    weights: Weights,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Select ``keep_cols``, each score multiplied by its level's weight, and the total record score."""
    return _select_with_total(
        scored_df,
        keep_cols,
        {check.name: f"{check.name} * {weights.of(check)}" for check in checks},
    )


def period_totals(
    weighted_df: DataFrame, checks: Iterable[Check], period_col: str
) -> DataFrame:
    """Return the ``records`` count and the sum of each weighted score per period."""
    sums = (F.expr(f"sum({check.name}) AS {check.name}") for check in checks)
    return weighted_df.groupBy(period_col).agg(F.expr("count(*) AS records"), *sums)


def factors_from_totals(
    totals_df: DataFrame, checks: Iterable[Check], weights: Weights, period_col: str
) -> DataFrame:
    """Derive :func:`period_factors` from the :func:`period_totals` of scores weighted by ``weights``."""
    factor_exprs = (
        f"{check.name} / (records * {Score.VALID * weights.of(check)}) AS {check.factor_name}"
        for check in checks
    )
    return totals_df.selectExpr(quoted(period_col), *factor_exprs)


def period_factors(
    weighted_df: DataFrame, checks: Sequence[Check], weights: Weights, period_col: str
) -> DataFrame:
    """Return each check's mean score per period as a fraction of its maximum possible score."""
    return factors_from_totals(
        period_totals(weighted_df, checks, period_col), checks, weights, period_col
    )


def reweight_scores(
    weighted_df: DataFrame,
    factors_df: DataFrame,
    checks: Sequence[Check],
    period_col: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Select ``keep_cols``, each weighted score multiplied by its period's factor, and the total record score.

    This gives a check less weight in periods where its mean score is low.
    """
    joined_df = Lookup.of(factors_df).join(weighted_df, [period_col])
    return _select_with_total(
        joined_df,
        keep_cols,
        {check.name: f"{check.name} * {check.factor_name}" for check in checks},
    )


def _select_with_total(
    df: DataFrame, keep_cols: Sequence[str], score_exprs: Mapping[str, str]
) -> DataFrame:
    selected_df = df.selectExpr(
        *map(quoted, keep_cols), *build_select_exprs(score_exprs)
    )
    return selected_df.selectExpr(
        "*", f"{build_balanced_sum(list(score_exprs))} AS {TOTAL_SCORE_COLUMN}"
    )
