"""Reference charts of plausible birth weights by sex and gestation, derived from the episode data."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.maternity.episodes import clean_episodes, baby_slot_columns
from episift.operators.checks import is_in_sql, inclusive_range
from episift.sources.folders import materialize_with_metric

CHART_KEY = ["sexbaby", "gestat"]
VALID_GESTATION_WEEKS = inclusive_range(10, 49)
VALID_WEIGHT_GRAMS = inclusive_range(1, 9998)
PLAUSIBLE_WEIGHT_GRAMS = inclusive_range(201, 7000)


def select_live_singleton_births(
    episodes: DataFrame, gestation_range: range, weight_range: range
) -> DataFrame:
    """Return ``source_row``, ``sexbaby``, ``gestat`` and ``birweit`` for live singleton births of known sex."""
    return (
        clean_episodes(episodes)
        .where("numbaby = 1 AND birstat1 = 1 AND sexbaby1 IN (1, 2)")
        .where(
            f"{is_in_sql('gestat1', gestation_range)} AND {is_in_sql('birweit1', weight_range)}"
        )
        .selectExpr(
            "source_row",
            "sexbaby1 AS sexbaby",
            "gestat1 AS gestat",
            "birweit1 AS birweit",
        )
    )


def compute_trimmed_limits(births: DataFrame, max_stddevs: int = 3) -> DataFrame:
    """Compute weight limits per sex and gestation week by sigma clipping until no outliers remain.

    An outlier is more than ``max_stddevs`` standard deviations from the mean of the remaining weights.
    Clipping runs on each group's per-gram histogram, a few thousand rows at most, and uses exact
    integer arithmetic so that a weight exactly on the boundary is always kept.
    """

    def trim_outliers(
        group_key: tuple[int, int], histogram: pd.DataFrame
    ) -> pd.DataFrame:
        grams, counts = (
            histogram[name].to_numpy().astype(object) for name in ("birweit", "count")
        )
        n_births, n_iterations = counts.sum(), 0
        while True:
            n_retained = counts.sum()
            total = (counts * grams).sum()
            sum_squares = (counts * grams**2).sum()
            is_inlier = (n_retained * grams - total) ** 2 <= max_stddevs**2 * (
                n_retained * sum_squares - total**2
            )
            if is_inlier.all():
                return pd.DataFrame(
                    [
                        (
                            *group_key,
                            n_births,
                            n_iterations,
                            n_retained,
                            total / n_retained,
                            grams.min(),
                            grams.max(),
                        )
                    ]
                )
            grams = grams[is_inlier]
            counts = counts[is_inlier]
            n_iterations = n_iterations + 1

    schema = (
        "sexbaby int, gestat int, births bigint, rounds int, kept bigint, "
        "mean_grams double, min_grams int, max_grams int"
    )
    return (
        births.groupBy(*CHART_KEY, "birweit")
        .count()
        .groupBy(*CHART_KEY)
        .applyInPandas(trim_outliers, schema)
    )


def build_centile_chart(
    births: DataFrame, centiles: Sequence[int] = (3, 50, 97)
) -> DataFrame:
    """Estimate weight centiles per sex and gestation week using mergeable sketches, with at most 0.1% rank error."""
    approx_centiles = F.percentile_approx(
        "birweit", [centile / 100 for centile in centiles], accuracy=1000
    )
    return (
        births.groupBy(*CHART_KEY)
        .agg(F.count("*").alias("births"), approx_centiles.alias("grams"))
        .selectExpr(
            *CHART_KEY,
            "births",
            *(
                f"grams[{index}] AS p{centile:02d}"
                for index, centile in enumerate(centiles)
            ),
        )
    )


def rounding_by_provider(episodes: DataFrame, step: int = 100) -> DataFrame:
    """Compare each provider's share of plausible weights that are multiples of ``step`` grams with that of all others.

    Measured weights are rarely exact multiples, so a high ``z_score`` suggests rounded or estimated values.
    """
    counts = (
        clean_episodes(episodes)
        .select(
            "procode", F.explode(F.array(*baby_slot_columns("birweit"))).alias("grams")
        )
        .where(is_in_sql("grams", PLAUSIBLE_WEIGHT_GRAMS))
        .groupBy("procode")
        .agg(
            F.count("*").alias("weights"),
            F.expr(f"count_if(grams % {step} = 0) AS rounded"),
        )
    )
    counts, (n_weights, n_rounded) = materialize_with_metric(
        counts, "array(nvl(sum(weights), 0), nvl(sum(rounded), 0))"
    )
    pooled_share = n_rounded / max(n_weights, 1)
    variance = f"{pooled_share * (1 - pooled_share)}D * (1 / weights + try_divide(1, {n_weights} - weights))"
    return counts.selectExpr(
        "*",
        "rounded / weights AS rounded_share",
        f"try_divide({n_rounded} - rounded, {n_weights} - weights) AS share_elsewhere",
    ).withColumn(
        "z_score",
        F.expr(f"try_divide(rounded_share - share_elsewhere, sqrt({variance}))"),
    )
