"""Standard window functions for groups that fit in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episift.functions.sql_text import quoted


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return sort expressions for the library's standard order: ascending with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def lag_column_name(column: str) -> str:
    """Return the name of the column that holds the previous row's value of ``column``."""
    return f"previous_{column}"


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``."""
    window = Window.partitionBy(*keys).orderBy(*ascending(order_by))
    return df.withColumn(output_col, F.row_number().over(window).cast("long"))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each column's lag within its group as ``previous_<column>``, ordered by ``order_by``."""
    window = Window.partitionBy(*keys).orderBy(*ascending(order_by))
    return df.withColumns(
        {lag_column_name(column): F.lag(column).over(window) for column in columns}
    )


def with_group_stats(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row."""
    window = Window.partitionBy(*keys)
    return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Safe for groups of any size, because Spark applies the limit in each task before the shuffle.
    """
    ranked = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(f"{quoted(output_col)} <= {n}")
