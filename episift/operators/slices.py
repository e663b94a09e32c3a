"""Distributed window functions for groups too large for a single task, including global windows.

Rows are range-partitioned into slices of similar size. A regular window runs within each slice, and
the carry-over from preceding slices is joined from a broadcast table with at most one row per slice.
The cut points (range boundaries) are literals in the query plan, so a row's slice depends only on its
own values and is stable across passes and task retries, which ``repartitionByRange`` does not guarantee.
Cut points affect only load balancing, never the result.

All sorting is ascending with nulls last. The input is scanned several times, although the extra scans
read only the sort columns, so it should be materialized or cheap to compute.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episift import settings
from episift.functions.sql_text import format_identifiers, format_literals, quoted
from episift.operators.joins import join_on
from episift.operators.samples import WEIGHT_COLUMN, weighted_sample
from episift.operators.skew import hot_key_threshold
from episift.operators.windows import ascending, lag_column_name

# These limits cap everything this module collects or broadcasts, regardless of table size.
MAX_CUT_POINTS = 2**16 - 1
MAX_SAMPLED_KEYS = 500_000

_CUT_POINTS_PER_TASK = 2
_SAMPLES_PER_CUT_POINT = 100
_MIN_ROWS_PER_TASK = 10_000
_HELPER_COLUMNS = ("_slice", "_task", "_carried")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``, which must be unique within a group.

    Pass ``like`` as a cheaper source of the same rows' key and sort columns, so that ``df`` is scanned only once.
    """
    like = df if like is None else like
    partitioner = RangePartitioner(like, [*keys, *order_by])
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = Window.partitionBy("_task", "_slice", *keys).orderBy(
        *ascending(order_by)
    )
    numbered = partitioner.distribute(df).withColumn(
        output_col, F.row_number().over(slice_window)
    )
    numbered = _with_carry_over(
        numbered,
        partitioner.label(like),
        keys,
        F.sum(F.count("*")).over(preceding_slices),
    )
    return numbered.withColumn(
        output_col, F.expr(f"{quoted(output_col)} + coalesce(_carried, 0)")
    ).drop(*_HELPER_COLUMNS)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows in the table, ordered by ``order_by``, which must be unique."""
    partitioner = RangePartitioner(df, order_by)
    preceding_slices = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = preceding_slices.partitionBy("_task", "_slice").orderBy(
        *ascending(order_by)
    )
    summed = partitioner.distribute(df).withColumn(
        output_col, F.sum(value_col).over(preceding_rows)
    )
    summed = _with_carry_over(
        summed,
        partitioner.label(df),
        [],
        F.sum(F.sum(value_col)).over(preceding_slices),
    )
    return summed.withColumn(
        output_col, F.expr(f"coalesce({quoted(output_col)}, 0) + coalesce(_carried, 0)")
    ).drop(*_HELPER_COLUMNS)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each column's lag as ``previous_<column>``, ordered by ``order_by``, which must be unique within a group."""
    partitioner = RangePartitioner(df, [*keys, *order_by])
    values = F.struct(*columns)
    last_in_slice = F.max_by(values, F.expr(_sort_key(order_by)))
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_window = Window.partitionBy("_task", "_slice", *keys).orderBy(
        *ascending(order_by)
    )
    lagged = partitioner.distribute(df).withColumn(
        "_before", F.lag(values).over(slice_window)
    )
    lagged = _with_carry_over(
        lagged,
        partitioner.label(df),
        keys,
        F.lag(last_in_slice).over(cross_slice_window),
    )
    lag_cols = {
        lag_column_name(name): F.expr(f"coalesce(_before, _carried).{quoted(name)}")
        for name in columns
    }
    return lagged.withColumns(lag_cols).drop("_before", *_HELPER_COLUMNS)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    row_id: str,
    aggs: Mapping[str, Column] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Add a global 1-based rank (with gaps) ordered by ``keys``, computing per-key ``aggs`` in the same shuffle.

    A hot key almost always becomes a cut point and therefore gets its own slice. Its rank is then
    derived from the slice sizes and its aggregates are joined back, so it needs no window and its rows
    are distributed across tasks by ``row_id``. All other slices contain small, complete groups.

    Strings sort by code point, or by a Spark collation such as ``en`` or ``UNICODE_CI``. Strings that
    compare equal under ``collation`` remain distinct keys, with ties broken by code point.
    """
    aggs = aggs or {}
    df, order_by = _add_collated_keys(df, keys, collation)
    partitioner = RangePartitioner(df, order_by)
    key_hash = f"xxhash64({format_identifiers(keys)})"
    slice_sizes = (
        partitioner.label(df)
        .groupBy("_slice")
        .agg(F.count("*").alias("size"), F.expr(f"max({key_hash}) AS hash"))
    )
    slice_sizes = slice_sizes.toArrow().sort_by("_slice")
    offsets = pc.subtract(pc.cumulative_sum(slice_sizes["size"]), slice_sizes["size"])
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_slice": slice_sizes["_slice"], "_carried": offsets})
    )
    threshold = hot_key_threshold(df.sparkSession, sum(slice_sizes["size"].to_pylist()))
    hot_hashes = [
        row["hash"]
        for row in slice_sizes.to_pylist()
        if row["_slice"] % 2 and row["size"] > threshold
    ]
    is_hot = f"{key_hash} IN ({format_literals(hot_hashes)})" if hot_hashes else "false"

    slice_window = Window.partitionBy("_task", "_slice").orderBy(*ascending(order_by))
    key_window = slice_window.rangeBetween(Window.currentRow, Window.currentRow)
    window_cols = {output_col: F.rank().over(slice_window)} | {
        column: agg.over(key_window) for column, agg in aggs.items()
    }
    ranked = partitioner.distribute(
        df, spread=(f"_slice % 2 = 1 AND {is_hot}", row_id)
    ).withColumns(window_cols)
    ranked = join_on(ranked, F.broadcast(offsets_df), ["_slice"], "left")
    ranked = ranked.withColumn(
        output_col, F.expr(f"{quoted(output_col)} + _carried")
    ).drop(*_HELPER_COLUMNS, *{*order_by} - {*keys})
    if not (hot_hashes and aggs):
        return ranked
    hot_key_aggs = F.struct(*(agg.alias(column) for column, agg in aggs.items())).alias(
        "_whole"
    )
    joined = join_on(
        ranked,
        F.broadcast(df.where(is_hot).groupBy(*keys).agg(hot_key_aggs)),
        keys,
        "left",
    )
    merged_aggs = {
        column: F.expr(f"if(_whole IS NULL, {quoted(column)}, _whole.{quoted(column)})")
        for column in aggs
    }
    return joined.withColumns(merged_aggs).drop("_whole")


class RangePartitioner:
    """A range partitioner whose cut points are approximate quantiles of the given columns, estimated in one pass."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._key = _sort_key(columns)
        spark = df.sparkSession
        keys_df = df.select(*columns)
        max_tasks = min(MAX_CUT_POINTS, settings.get_shuffle_partitions(spark))
        sample_size = min(
            MAX_SAMPLED_KEYS, max_tasks * _CUT_POINTS_PER_TASK * _SAMPLES_PER_CUT_POINT
        )
        sample_df = weighted_sample(keys_df, sample_size).orderBy(*ascending(columns))
        sorted_sample = sample_df.selectExpr(
            f"to_json({self._key})", WEIGHT_COLUMN
        ).take(sample_size)
        cumulative_weights = np.cumsum([weight for _, weight in sorted_sample])
        estimated_rows = cumulative_weights.max(initial=0)
        self._tasks = min(
            max_tasks,
            max(
                spark.sparkContext.defaultParallelism,
                int(estimated_rows / _MIN_ROWS_PER_TASK),
            ),
        )
        num_ranges = min(MAX_CUT_POINTS + 1, _CUT_POINTS_PER_TASK * self._tasks)
        cut_indices = (
            np.searchsorted(
                cumulative_weights,
                estimated_rows * np.arange(1, num_ranges) / num_ranges,
            )
            if sorted_sample
            else []
        )
        self._cuts = list(dict.fromkeys(sorted_sample[i][0] for i in cut_indices))
        self._key_type = keys_df.selectExpr(self._key).dtypes[0][1]

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``_slice`` ID: odd for rows equal to a cut point, even for rows between cut points.

        The binary search is unrolled because Spark does not generate code for higher-order functions.
        Step n holds only the cut points reachable at that depth, and ``_at<n>`` is the index into them.
        """
        depth = len(self._cuts).bit_length()
        strides = (2 ** (depth - step) for step in range(depth))
        cuts_by_step = {
            f"_cuts{step}": self._cuts[stride // 2 - 1 :: stride]
            for step, stride in enumerate(strides)
        }
        constants = {
            name: F.from_json(F.lit(f"[{','.join(cuts)}]"), f"array<{self._key_type}>")
            for name, cuts in (cuts_by_step | {"_cuts": self._cuts}).items()
        }
        steps = {"_key": f"cast({self._key} AS {self._key_type})", "_at0": "0"} | {
            f"_at{step + 1}": f"2 * _at{step} + if(get(_cuts{step}, _at{step}) <= _key, 1, 0)"
            for step in range(depth)
        }
        slice_expr = (
            f"2 * _at{depth} - if(get(_cuts, _at{depth} - 1) = _key, 1, 0) AS _slice"
        )
        search_exprs = (f"{sql} AS {name}" for name, sql in steps.items())
        return (
            df.withColumns(constants)
            .selectExpr("*", *search_exprs, slice_expr)
            .drop(*constants, *steps)
        )

    def distribute(
        self, df: DataFrame, spread: tuple[str, str] | None = None
    ) -> DataFrame:
        """Label each row with its slice, then repartition with :meth:`to_tasks`."""
        return self.to_tasks(self.label(df), spread)

    def to_tasks(
        self, labelled_df: DataFrame, spread: tuple[str, str] | None = None
    ) -> DataFrame:
        """Repartition so that each ``_task`` gets a contiguous range of slices.

        ``spread`` is a (SQL condition, column) pair: matching rows are hash-partitioned by that column instead.
        """
        task_expr = f"bigint(_slice) * {self._tasks} DIV {2 * len(self._cuts) + 2}"
        if spread:
            condition, column = spread
            task_expr = f"if({condition}, pmod(hash({quoted(column)}), {self._tasks}), {task_expr})"
        return labelled_df.withColumn(
            "_task", F.expr(f"int({task_expr})")
        ).repartitionById(self._tasks, "_task")


def _add_collated_keys(
    df: DataFrame, keys: Sequence[str], collation: str | None
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with a collated copy of each string key, and the sort columns with each copy before its original."""
    collated_cols, order_by = {}, []
    for key in keys:
        if collation and dict(df.dtypes)[key] == "string":
            order_by.append(f"_collated{len(collated_cols)}")
            collated_cols[order_by[-1]] = F.collate(quoted(key), collation)
        order_by.append(key)
    return df.withColumns(collated_cols) if collated_cols else df, order_by


def _sort_key(columns: Sequence[str]) -> str:
    """Build a SQL struct expression that sorts by ``columns`` with nulls last."""
    fields = (
        f"{quoted(name)} IS NULL AS n{i}, {quoted(name)} AS v{i}"
        for i, name in enumerate(columns)
    )
    return f"struct({', '.join(fields)})"


def _with_carry_over(
    df: DataFrame, labelled_df: DataFrame, keys: Sequence[str], carry_over_expr: Column
) -> DataFrame:
    """Add the carry-over from preceding slices as ``_carried``.

    Only a group that started in an earlier slice has a carry-over, so at most one row per slice is broadcast.
    """
    carry_over_df = labelled_df.groupBy("_slice", *keys).agg(
        carry_over_expr.alias("_carried")
    )
    return join_on(
        df,
        F.broadcast(carry_over_df.where("_carried IS NOT NULL")),
        ["_slice", *keys],
        "left",
    )
