"""Per-group operations that handle data skew.

Regular groups use a standard window and a single shuffle. Hot keys, such as a placeholder patient
id, are processed separately: their aggregates use map-side partial aggregation and are joined back,
and their ordered window operations use :mod:`episift.operators.slices`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from episift.operators import slices, windows
from episift.operators.joins import Lookup
from episift.operators.skew import salt_buckets_per_key
from episift.sources.folders import materialize


@dataclass(frozen=True)
class GroupOperations:
    """Window operations for either hot or regular groups. All key comparisons are null-safe."""

    are_hot: bool

    def gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition regular groups by ``keys`` so that later steps on finer-grained keys share one shuffle."""
        return df if self.are_hot else df.repartition(*keys)

    def with_stats(
        self,
        df: DataFrame,
        keys: Sequence[str],
        stats: Mapping[str, Column],
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add group aggregates to each row. ``like`` may be a cheaper upstream DataFrame with the same rows."""
        if not self.are_hot:
            return windows.with_group_stats(df, keys, stats)
        like = df if like is None else like
        stats_df = like.groupBy(*keys).agg(
            *(stat.alias(name) for name, stat in stats.items())
        )
        return Lookup.stored(stats_df).join(df, keys, like=like)

    def with_row_number(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        """Add a 1-based row number per group, sorted by ``order_by``, which must be unique within a group."""
        if self.are_hot:
            return slices.with_row_number(materialize(df), keys, order_by, output_col)
        return windows.with_row_number(df, keys, order_by, output_col)

    def with_previous(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        columns: Sequence[str],
    ) -> DataFrame:
        """Add ``previous_<column>`` lag columns, sorted by ``order_by``, which must be unique within a group."""
        if self.are_hot:
            return slices.with_previous(materialize(df), keys, order_by, columns)
        return windows.with_previous(df, keys, order_by, columns)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOperations], DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` separately to the regular and hot groups of ``keys``, and union the results.

    ``transform`` may group by ``keys`` or by finer-grained keys. If ``df`` derives from a stored table
    with the same keys, pass that table as ``like`` to use it for hot key detection.
    """
    num_buckets = salt_buckets_per_key(df if like is None else like, keys)
    if num_buckets is None:
        return transform(df, GroupOperations(are_hot=False))
    regular_df = transform(df.where(num_buckets == 1), GroupOperations(are_hot=False))
    return regular_df.unionByName(
        transform(df.where(num_buckets > 1), GroupOperations(are_hot=True))
    )


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add group aggregates to each row, handling skewed keys. For ``like``, see :func:`apply_per_group`."""
    return apply_per_group(
        df, keys, lambda subset_df, ops: ops.with_stats(subset_df, keys, stats), like
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` lag columns within each group, handling skewed keys."""
    return apply_per_group(
        df,
        keys,
        lambda subset_df, ops: ops.with_previous(subset_df, keys, order_by, columns),
    )
