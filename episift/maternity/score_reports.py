"""Reports on scored episodes, for analysts and submitting providers.

``scored_df`` is the output of ``score_episodes`` and must include the report's grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episift.codes.fields import STANDARD_FIELDS
from episift.functions.fields import count_non_null
from episift.functions.sql_text import literal, format_literals
from episift.functions.text import blank_to_null
from episift.maternity.checks import ALL_CHECKS, IS_DUPLICATE
from episift.maternity.episodes import EPISODE_KEY
from episift.operators.checks import (
    TOTAL_SCORE_COLUMN,
    Check,
    Score,
    Weights,
    failed_check_names,
    weighted_total,
)
from episift.operators.joins import Lookup
from episift.operators.slices import with_rank
from episift.operators.windows import top_n_per_group
from episift.sources.folders import materialize

WEIGHT_SCHEMES = (Weights(1, 10, 100), Weights(1, 5, 10), Weights(1, 1, 1))
WEAK_Z_THRESHOLD = -3


def with_total_score(
    scored_df: DataFrame,
    checks: Sequence[Check] = ALL_CHECKS,
    weights: Weights = Weights(),
) -> DataFrame:
    """Add the weighted ``total_record_score``, leaving the check columns unweighted."""
    return scored_df.withColumn(TOTAL_SCORE_COLUMN, weighted_total(checks, weights))


def failed_values(
    episodes: DataFrame,
    weighted_scores: DataFrame,
    checks: Sequence[Check] = ALL_CHECKS,
    weights: Weights = Weights(),
) -> DataFrame:
    """Count occurrences of each cleaned ``value`` that scores as illegal or infeasible, per provider and check.

    Joins ``weighted_scores`` on year and file row, which needs no shuffle if both sides are bucketed by that key.
    """
    failure_exprs = (
        f"""if({check.name} <= {Score.INFEASIBLE * weights.of(check)}, struct({literal(check.name)} AS check_name,
            string({check.subject}) AS value, int({check.name} DIV {weights.of(check)}) AS score), NULL)"""
        for check in checks
        if check.subject in episodes.columns and check.level != "inter"
    )
    return (
        episodes.join(weighted_scores, list(EPISODE_KEY))
        .selectExpr(
            "procode",
            "source_row",
            f"inline(array_compact(array({', '.join(failure_exprs)})))",
        )
        .groupBy("procode", "check_name", "value", "score")
        .agg(
            F.count("*").alias("episodes"),
            F.min("source_row").alias("first_source_row"),
        )
    )


def score_distribution(
    scored_df: DataFrame, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Return the count and share of episodes with each score, per year and check."""
    return _count_scores(scored_df, checks, "year").withColumn(
        "share", F.expr("records / sum(records) OVER (PARTITION BY year, check_name)")
    )


def weak_checks(
    scored_df: DataFrame, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Compute each provider's mean score per check and its z-score (standard errors from the overall mean)."""
    counts = _count_scores(scored_df, checks, "procode")
    # Use exact decimal sums so that the variance is exactly zero when all rows have the same score.
    row_count, score_sum, sum_of_squares = (
        f"cast(sum({term}) AS DECIMAL(18))"
        for term in ("records", "points", "points * score")
    )
    counts = counts.withColumn("points", F.expr("records * score"))
    overall_stats = counts.groupBy("check_name").agg(
        F.expr("sum(points) / sum(records) AS overall_mean"),
        F.expr(
            f"sqrt({row_count} * {sum_of_squares} - {score_sum} * {score_sum}) / sum(records) AS deviation"
        ),
    )
    return (
        counts.groupBy("procode", "check_name")
        .agg(
            F.expr("sum(points) / sum(records) AS provider_mean"),
            F.expr("sum(records) AS records"),
        )
        .join(overall_stats, "check_name")
        .withColumn(
            "z_score",
            F.expr(
                "try_divide((provider_mean - overall_mean) * sqrt(records), deviation)"
            ),
        )
        .withColumn("is_weak", F.expr(f"(z_score < {WEAK_Z_THRESHOLD}) IS TRUE"))
        .select(
            "procode",
            "check_name",
            "records",
            "provider_mean",
            "overall_mean",
            "z_score",
            "is_weak",
        )
    )


def league_table(total_scores: DataFrame) -> DataFrame:
    """Rank providers by mean total score within each year, with their median and year-over-year change.

    The median is exact but cheap: Spark keeps one count per distinct total, and totals have low cardinality.
    Provider codes are unbounded free text, so all years are ranked together in slices rather than one task per year.
    """
    provider_stats = total_scores.groupBy("year", "procode").agg(
        F.expr("count(*) AS records"),
        F.expr(f"sum({TOTAL_SCORE_COLUMN}) / count(*) AS mean_score"),
        F.expr(f"median({TOTAL_SCORE_COLUMN}) AS median_score"),
    )
    rank_input_df = materialize(
        provider_stats.withColumn("negated", -F.col("mean_score"))
    )
    ranked_df = materialize(
        with_rank(rank_input_df, ["year", "negated"], "place", row_id="procode")
    )
    min_rank_lookup = Lookup.stored(
        ranked_df.groupBy("year").agg(F.min("place").alias("first_place"))
    )
    provider_window = "OVER (PARTITION BY procode ORDER BY year)"
    return min_rank_lookup.join(ranked_df, ["year"]).selectExpr(
        *provider_stats.columns,
        "int(place - first_place + 1) AS provider_rank",
        f"if(lag(year) {provider_window} + 1 = year, mean_score - lag(mean_score) {provider_window}, NULL) AS mean_change",
    )


def worst_records(
    total_scores: DataFrame, limit: int = 10, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Return the lowest-scoring episodes per provider and year, with their failed checks."""
    lowest_scores = top_n_per_group(
        total_scores,
        ["procode", "year"],
        [F.asc(TOTAL_SCORE_COLUMN), F.asc("source_row")],
        limit,
        "review_rank",
    )
    return lowest_scores.select(
        "procode",
        "year",
        "review_rank",
        "source_row",
        TOTAL_SCORE_COLUMN,
        failed_check_names(checks).alias("failed_checks"),
    )


def compare_weight_schemes(
    scored_df: DataFrame,
    schemes: Sequence[Weights] = WEIGHT_SCHEMES,
    checks: Sequence[Check] = ALL_CHECKS,
) -> DataFrame:
    """Return each episode's total and rank within its year per scheme, with the rank shift from the first scheme.

    Ranks are derived from counts of the few thousand possible totals, which avoids sorting a full year of episodes.
    """
    labels = [scheme.label for scheme in schemes]
    scheme_totals = (
        weighted_total(checks, scheme).alias(f"total_{scheme.label}")
        for scheme in schemes
    )
    totals = materialize(scored_df.select("source_row", "year", *scheme_totals))

    higher_totals_window = (
        Window.partitionBy("year", "scheme")
        .orderBy(F.desc("total"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_lookup = Lookup.stored(
        totals.unpivot(
            "year", [f"total_{label}" for label in labels], "scheme", "total"
        )
        .groupBy("year", "scheme", "total")
        .agg(
            (
                F.coalesce(F.sum(F.count("*")).over(higher_totals_window), F.lit(0)) + 1
            ).alias("year_rank")
        )
    )
    for label in labels:
        scheme_lookup = rank_lookup.where(f"scheme = 'total_{label}'")
        renames = {"total": f"total_{label}", "year_rank": f"rank_{label}"}
        totals = (
            scheme_lookup.renamed(renames)
            .join(totals, ["year", f"total_{label}"])
            .drop("scheme")
        )

    stack_args = (
        f"{literal(label)}, total_{label}, rank_{label}, rank_{label} - rank_{labels[0]}"
        for label in labels
    )
    return totals.selectExpr(
        "source_row",
        "year",
        f"stack({len(labels)}, {', '.join(stack_args)}) AS (scheme, {TOTAL_SCORE_COLUMN}, year_rank, rank_shift)",
    ).select(
        "source_row", "scheme", "year", TOTAL_SCORE_COLUMN, "year_rank", "rank_shift"
    )


def total_quantiles(
    total_scores: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate yearly quantiles of the total score using mergeable sketches, with a rank error of at most 0.1%."""
    approx_quantiles = F.percentile_approx(
        TOTAL_SCORE_COLUMN,
        [percentile / 100 for percentile in percentiles],
        accuracy=1000,
    )
    return (
        total_scores.groupBy("year")
        .agg(F.count("*").alias("records"), approx_quantiles.alias("quantiles"))
        .selectExpr(
            "year",
            "records",
            *(
                f"quantiles[{i}] AS p{percentile:02d}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def scorecard(
    total_scores: DataFrame, coded_records: DataFrame, providers: DataFrame
) -> DataFrame:
    """Report maternity record quality, duplicate rate and coding depth per provider and year."""
    quality_stats = total_scores.groupBy(
        F.col("procode").alias("provider"), "year"
    ).agg(
        F.expr("count(*) AS maternity_records"),
        F.expr(f"avg({TOTAL_SCORE_COLUMN}) AS mean_score"),
        F.expr(f"avg(int({IS_DUPLICATE.name} < {Score.VALID:d})) AS duplicate_share"),
    )
    coding_stats = coded_records.groupBy(
        blank_to_null("healthcare_provider").alias("provider"), "year"
    ).agg(
        F.count("*").alias("coded_records"),
        F.avg(count_non_null(STANDARD_FIELDS.diagnoses)).alias("mean_diagnoses"),
        F.avg(F.sign(count_non_null(STANDARD_FIELDS.operations))).alias(
            "operation_share"
        ),
    )
    return (
        quality_stats.join(coding_stats, ["provider", "year"], "full")
        .where("provider IS NOT NULL AND year IS NOT NULL")
        .fillna({"maternity_records": 0, "coded_records": 0})
        .join(
            providers.selectExpr("healthcare_provider AS provider", "area"),
            "provider",
            "left",
        )
        .select(
            "provider",
            "year",
            "area",
            *quality_stats.columns[2:],
            *coding_stats.columns[2:],
        )
    )


def _count_scores(
    scored_df: DataFrame, checks: Sequence[Check], group_column: str
) -> DataFrame:
    """Count rows per group, check and score. Aggregates by check index, which is cheaper than by name."""
    return (
        scored_df.selectExpr(
            group_column,
            f"posexplode(array({', '.join(check.name for check in checks)})) AS (place, score)",
        )
        .groupBy(group_column, "place", "score")
        .count()
        .selectExpr(
            group_column,
            f"array({format_literals(check.name for check in checks)})[place] AS check_name",
            f"array({format_literals(check.level for check in checks)})[place] AS check_level",
            "score",
            "count AS records",
        )
    )
