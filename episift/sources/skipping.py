"""Pushdown predicates that let Parquet skip data that cannot contain any of the lookup values.

Joins are not pushed down to the files, so the lookup values are summarised as a bounded number of ranges, which
Spark pushes into the scan. These prune row groups by their statistics and Bloom filters, and individual
pages by the column index. Up to a few thousand values each get their own range. Larger sets are grouped
by bit or string prefix, which still skips most of a table if the values are clustered, as new ids are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episift.functions.sql_text import break_codegen_if_wide, quoted

MAX_RANGES = 2048

_RANGES_PER_LEAF = 8
# Expressions that group neighbouring values, finest to coarsest, for each type that casts to string losslessly.
_BIT_PREFIX_EXPRS = [f"shiftright(bigint(value), {bits})" for bits in range(0, 64, 6)]
_GROUPING_EXPRS_BY_TYPE = {
    **dict.fromkeys(["tinyint", "smallint", "int", "bigint"], _BIT_PREFIX_EXPRS),
    "date": [f"shiftright(unix_date(value), {bits})" for bits in range(0, 32, 4)],
    "string": [
        "value",
        *(
            f"substring(binary(value), 1, {length})"
            for length in (32, 16, 12, 8, 6, 5, 4, 3, 2, 1)
        ),
    ],
}


def build_skipping_filter(
    lookup_df: DataFrame, column: str, most_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate matching every ``column`` value in ``lookup_df``, including null, with few false positives.

    ``most_ranges`` is an approximate cap on the range count. Always true for types other than string, integer and date.
    """
    values_df = lookup_df.selectExpr(f"{quoted(column)} AS value")
    dtype = values_df.dtypes[0][1]
    if dtype not in _GROUPING_EXPRS_BY_TYPE or most_ranges < 1:
        return F.lit(True)
    distinct_counts = values_df.selectExpr(
        *(f"approx_count_distinct({expr})" for expr in _GROUPING_EXPRS_BY_TYPE[dtype])
    ).first()
    grouping_expr = next(
        (
            expr
            for expr, count in zip(_GROUPING_EXPRS_BY_TYPE[dtype], distinct_counts)
            if count <= most_ranges
        ),
        "isnull(value)",
    )
    bounds_df = values_df.groupBy(F.expr(grouping_expr)).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    # Collect the bounds as hex-encoded strings so that quoting and time zones cannot alter them.
    sorted_bounds_df = bounds_df.repartition(1).sortWithinPartitions("low")
    hex_bounds = sorted_bounds_df.selectExpr(
        "hex(string(low))", "hex(string(high))"
    ).collect()
    ranges = [
        [f"CAST(string(X'{bound}') AS {dtype})" for bound in bounds]
        for bounds in hex_bounds
        if bounds[0] is not None
    ]
    null_clause = (
        f" OR {quoted(column)} IS NULL" if len(ranges) < len(hex_bounds) else ""
    )
    return F.expr(
        f"({_search(quoted(column), ranges)}{null_clause}) AND {break_codegen_if_wide('true', len(ranges))}"
    )


def _search(column: str, ranges: Sequence[Sequence[str]]) -> str:
    """Express a binary search over the sorted ranges as a predicate that can be pushed down to Parquet."""
    if len(ranges) <= _RANGES_PER_LEAF:
        return (
            " OR ".join(_range_predicate(column, *bounds) for bounds in ranges)
            or "false"
        )
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    pivot = upper[0][0]
    return f"{column} < {pivot} AND ({_search(column, lower)}) OR {column} >= {pivot} AND ({_search(column, upper)})"


def _range_predicate(column: str, low: str, high: str) -> str:
    """Build an inclusive range predicate. A single value uses equality, the only test that can use a Bloom filter."""
    return (
        f"{column} = {low}"
        if low == high
        else f"{column} >= {low} AND {column} <= {high}"
    )
