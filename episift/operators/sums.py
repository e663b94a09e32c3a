"""Rollups of pre-aggregated counts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift import settings
from episift.functions.sql_text import quoted

_ROWS_PER_BATCH = 2**14


def roll_up(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Roll up finer-grained counts by summing ``measures`` grouped by ``keys``."""
    return counts.groupBy(*keys).agg(
        *(F.expr(f"sum({measure}) AS {measure}") for measure in map(quoted, measures))
    )


def roll_up_to_grains(
    counts: DataFrame,
    item_cols: Sequence[str],
    grains: Sequence[Sequence[str]],
    measures: Sequence[str],
    tasks: int,
) -> DataFrame:
    """Sum ``measures`` by ``item_cols`` at each of the ``grains`` and union the results, using a single shuffle.

    A grain is a grouping set of the remaining columns. ``grain_no`` is its 0-based index, and columns outside it
    are null. Measures must be non-null integers. Key comparison is null-safe, and strings must match exactly.

    Rows are partitioned by ``item_cols`` only, so each of the ``tasks`` has all the input for its sums. It aggregates
    in arrays and derives coarser grains from the finest, whereas a Spark aggregate would hash every row once per
    grain and every partial sum again. Task memory scales with the number of sums, not input rows. Output is clustered
    by grain and then by item, which reduces file size and lets readers skip the other grains.
    """
    dimensions = [
        name for name in counts.columns if name not in (*item_cols, *measures)
    ]
    measure_exprs = (f"bigint({name}) AS {name}" for name in map(quoted, measures))
    schema = counts.selectExpr(
        "0 AS grain_no", *map(quoted, [*dimensions, *item_cols]), *measure_exprs
    ).schema.toNullable()
    max_buffered_rows = settings.rows_per_task(counts.sparkSession)

    def sum_by_grain(table: pa.Table, grain: Sequence[str]) -> pa.Table:
        """Run a sort-based aggregation, encoding each key as a mixed-radix integer with the items most significant."""
        keys = table.select([*item_cols, *grain])
        encoded_keys = np.zeros(len(table), np.int64)
        for column in keys.columns:
            encoded_col = column.combine_chunks().dictionary_encode("encode")
            if (int(encoded_keys.max()) + 1) * len(encoded_col.dictionary) >= 2**63:
                encoded_keys = np.unique(encoded_keys, return_inverse=True)[1]
            encoded_keys = (
                encoded_keys * len(encoded_col.dictionary)
                + encoded_col.indices.to_numpy()
            )
        sort_indices = np.argsort(encoded_keys)
        group_starts = np.flatnonzero(np.diff(encoded_keys[sort_indices], prepend=-1))
        sums = keys.take(sort_indices[group_starts])
        for name in measures:
            sums = sums.append_column(
                name,
                [
                    np.add.reduceat(
                        table[name].to_numpy()[sort_indices],
                        group_starts,
                        dtype=np.int64,
                    )
                ],
            )
        return sums

    def merge_partials(partials: list[pa.Table]) -> pa.Table:
        return sum_by_grain(
            pa.concat_tables(partials, promote_options="permissive"), dimensions
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials, buffered_rows = [], 0
        for batch in filter(len, batches):
            partials.append(pa.Table.from_batches([batch]))
            if (buffered_rows := buffered_rows + len(batch)) > max(
                max_buffered_rows, len(partials[0])
            ):
                partials = [merge_partials(partials)]
                buffered_rows = 0
        if not partials:
            return
        finest_sums = merge_partials(partials)
        for grain_no, grain in enumerate(grains):
            excluded_cols = [name for name in dimensions if name not in grain]
            for sums in (
                sum_by_grain(finest_sums, grain) if excluded_cols else finest_sums
            ).to_batches(_ROWS_PER_BATCH):
                for name in excluded_cols:
                    sums = sums.append_column(
                        name, pa.nulls(len(sums), finest_sums[name].type)
                    )
                yield sums.append_column(
                    "grain_no", np.full(len(sums), grain_no, np.int32)
                ).select(schema.names)

    return counts.repartition(tasks, *map(quoted, item_cols)).mapInArrow(
        aggregate_partition, schema
    )


def with_previous_year(
    counts: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Add the prior year's count as ``previous_<measure>`` for every key present in either year; missing counts are 0."""
    stack_expr = f"stack(2, year, {quoted(measure)}, 0L, try_add(year, 1), 0L, {quoted(measure)})"
    return (
        counts.selectExpr(
            *map(quoted, keys), f"{stack_expr} AS (seen_from, now, before)"
        )
        .groupBy(F.col("seen_from").alias("year"), *keys)
        .agg(F.sum("now").alias(measure), F.sum("before").alias(f"previous_{measure}"))
    )
