"""Small-cell suppression to protect patient identity, with secondary suppression against recovery by subtraction.

Each code's counts (*cells*) form a provider-by-period table with row and column totals. A *line* is a
row or column including its total, so every cell belongs to two lines. If a line has only one suppressed
cell, its value can be derived from the rest. A second cell must then be suppressed, which may in turn
create a disclosure risk in that cell's other line.
Lines are aggregated rather than collected, so there is no limit on the number of cells per code.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.codes.fields import BY_YEAR, Grouping
from episift.functions.sql_text import literal, format_literals, quoted
from episift.operators.joins import join_on
from episift.sources.folders import materialize, materialize_with_metric


class DisclosureError(ValueError):
    """Raised when a suppressed count can be derived from the published counts."""


def suppress_small_counts(
    cells: DataFrame,
    count_column: str,
    min_count: int = 5,
    grouping: Grouping = BY_YEAR,
) -> DataFrame:
    """Apply primary and secondary suppression to the output of :func:`.counts.roll_up_all_grains`.

    Each cell gets a ``status`` and a ``published_<count_column>``, which is null unless the status is ``shown``.
    Counts below ``min_count`` are marked ``small``. Every line with exactly one suppressed cell then has its
    lowest published count marked ``protecting``, repeating until no such line remains. Ties prefer a
    non-total cell, then the lowest provider or period, with nulls last.
    """
    key_columns = _key(grouping)
    published_column = f"published_{count_column}"
    cells = materialize(cells.select(*key_columns, count_column))

    def apply_suppression(df: DataFrame, secondary_cells: DataFrame) -> DataFrame:
        status = (
            F.when(F.col(count_column) < min_count, "small")
            .when(F.isnull("step"), "shown")
            .otherwise("protecting")
        )
        with_status = join_on(df, secondary_cells, key_columns, "left").withColumn(
            "status", status
        )
        return with_status.select(
            *key_columns,
            "status",
            F.when(F.col("status") == "shown", F.col(count_column)).alias(
                published_column
            ),
        )

    pending_cells, secondary_cells = cells, cells.select(
        *key_columns, F.lit(0).alias("step")
    ).limit(0)
    for step in itertools.count(1):
        to_suppress = (
            find_disclosure_risks(
                apply_suppression(pending_cells, secondary_cells),
                published_column,
                grouping,
            )
            .select("lowest_shown.*")
            .distinct()
        )
        accumulated = secondary_cells.union(to_suppress.withColumn("step", F.lit(step)))
        secondary_cells, newly_suppressed_count = materialize_with_metric(
            accumulated, f"count_if(step = {step})"
        )
        if not newly_suppressed_count:
            return apply_suppression(cells, secondary_cells)
        pending_cells = cells.join(
            secondary_cells.where(f"step = {step}").select("code").distinct(),
            "code",
            "left_semi",
        )


def find_disclosure_risks(
    report: DataFrame, published_column: str, grouping: Grouping = BY_YEAR
) -> DataFrame:
    """Return the lines with exactly one null in ``published_column``, each with its ``lowest_shown`` cell."""
    finest_grain, provider_grain, time_grain, general_grain = grouping.grains(
        with_general=True
    )

    def build_line_expr(
        summed_over: str, group_columns: tuple[str, ...], margin_grain: str
    ) -> str:
        total_expr = f"if(grain IN ({format_literals([finest_grain, margin_grain])}), {literal(margin_grain)}, {literal(general_grain)}) AS total"
        dimension_exprs = (
            f"{quoted(name) if name in group_columns else 'NULL'} AS {quoted(name)}"
            for name in grouping.columns
        )
        return f"struct({literal(summed_over)} AS summed_over, {total_expr}, {', '.join(dimension_exprs)})"

    lines_expr = f"array({build_line_expr(time_grain, (grouping.provider,), provider_grain)}, {build_line_expr(provider_grain, grouping.time, time_grain)})"
    nulls_last_keys = (
        sort_key
        for name in (grouping.provider, *reversed(grouping.time))
        for sort_key in (F.isnull(name), name)
    )
    ordering = F.struct(
        published_column, F.expr("grain = line.total"), *nulls_last_keys
    )
    lowest_shown = F.min_by(
        F.struct(*_key(grouping)), F.when(F.col(published_column).isNotNull(), ordering)
    )
    grouped_by_line = report.withColumn("line", F.explode(F.expr(lines_expr))).groupBy(
        "code", "line"
    )
    line_stats = grouped_by_line.agg(
        F.count_if(F.isnull(published_column)).alias("hidden"),
        lowest_shown.alias("lowest_shown"),
    )
    return line_stats.where("hidden = 1").drop("hidden")


def assert_no_disclosure_risks(
    report: DataFrame, published_column: str, grouping: Grouping = BY_YEAR
) -> None:
    """Raise :class:`DisclosureError` with up to three examples if :func:`find_disclosure_risks` finds any."""
    examples = (
        find_disclosure_risks(report, published_column, grouping)
        .select("code", "line.*")
        .take(3)
    )
    if examples:
        raise DisclosureError(
            f"A hidden count follows from its total, as in {[row.asDict() for row in examples]}"
        )


def _key(grouping: Grouping) -> tuple[str, ...]:
    return ("grain", *grouping.columns, "code")
