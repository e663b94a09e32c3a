"""Core aggregations: code frequency, code co-location and the number of populated fields.

Each is computed once at the finest grain, in a single shuffle. All measures are additive, so
coarser grains are rolled up from that result without rescanning the records.

Array columns are expanded with ``explode_outer``: for a plain ``explode`` the optimiser adds a filter
on the array's size, which evaluates the array expression two more times per row.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.codes.fields import Grouping
from episift.functions.codes import distinct_codes, non_empty_codes
from episift.functions.fields import any_null, count_non_null
from episift.functions.sql_text import (
    break_codegen_if_wide,
    format_identifiers,
    literal,
    quoted,
)
from episift.operators.skew import repartition_if_small
from episift.operators.sums import roll_up, roll_up_to_grains
from episift.operators.workload import Workload

FrequencyMode = Literal["distinct", "occurrence"]

PAIR_COLUMNS = ("code", "other_code")
DIRECTIONS = ("forward", "backward")

# Size each task for a pair's finest-grain counts plus an equal number of rollup rows.
_ROWS_PER_PAIR = "2"


def unpivot_codes(
    records: DataFrame, fields: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``fields`` into one ``code`` row per non-null value, retaining ``keep_cols``."""
    return records.select(
        *keep_cols, F.expr(f"explode(array({format_identifiers(fields)})) AS code")
    ).where("code IS NOT NULL")


def explode_distinct_codes(
    records: DataFrame, fields: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each record into one row per distinct non-empty ``code``."""
    code_sets = records.select(
        *keep_cols, F.array_distinct(non_empty_codes(fields)).alias("codes")
    )
    return code_sets.select(*keep_cols, F.explode_outer("codes").alias("code")).where(
        "code IS NOT NULL"
    )


def explode_code_pairs(
    records: DataFrame, fields: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each record into one row per pair of distinct non-empty codes, with ``code < other_code``."""
    return (
        records.select(*keep_cols, distinct_codes(fields).alias("codes"))
        .select("*", F.posexplode_outer("codes").alias("place", "code"))
        .select(
            *keep_cols,
            "code",
            F.expr("explode(slice(codes, place + 2, size(codes))) AS other_code"),
        )
    )


def compute_code_frequency(
    records: DataFrame,
    fields: Sequence[str],
    group_cols: Sequence[str],
    mode: FrequencyMode = "distinct",
) -> DataFrame:
    """Compute the ``frequency`` of each code per group.

    In ``distinct`` mode a code counts once per group, so a rollup gives the number of finest-grain
    groups that used it. In ``occurrence`` mode every field containing the code counts.
    """
    measure = {"distinct": "1L", "occurrence": "count(*)"}[mode]
    return (
        unpivot_codes(records, fields, group_cols)
        .groupBy(*group_cols, "code")
        .agg(F.expr(f"{measure} AS frequency"))
    )


def compute_code_usage(
    records: DataFrame, fields: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the occurrence count, record count and distinct ``frequency`` per group and code."""
    return (
        records.select(*group_cols, F.array(*fields).alias("codes"))
        .select("*", F.posexplode("codes").alias("place", "code"))
        .where("code IS NOT NULL")
        .groupBy(*group_cols, "code")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count_if(array_position(codes, code) = place + 1) AS records"),
            F.expr("1L AS frequency"),
        )
    )


def explode_colocated_pairs(
    records: DataFrame, fields: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Explode each record into one row per pair of fields with different values, with ``code < other_code``.

    Each distinct code in a record is paired with every field containing a different, non-empty code:
    x, x, y counts (x, y) once and (y, x) twice. Each row holds the counts for both directions in ``forward`` and
    ``backward``, which halves the data aggregated and shuffled. Pairs are generated within the row, without a
    join, so their number is bounded by the row's width. Records with a null in ``group_cols`` are dropped.
    """
    sorted_codes_expr = break_codegen_if_wide(
        f"sort_array(array({format_identifiers(fields)}))", len(fields)
    )
    return (
        records.where(~any_null(group_cols))
        .select(*group_cols, F.expr(f"{sorted_codes_expr} AS codes"))
        .selectExpr("*", "posexplode_outer(codes) AS (place, code)")
        .where("code IS NOT NULL")
        .selectExpr(
            "*",
            "posexplode(slice(codes, place + 2, size(codes))) AS (skipped, other_code)",
        )
        .where("code <> other_code")
        .select(
            *group_cols,
            "code",
            "other_code",
            F.expr("if(get(codes, place - 1) = code, 0, 1) AS forward"),
            F.expr(
                "if(get(codes, place + skipped) = other_code OR code = '', 0, 1) AS backward"
            ),
        )
    )


def count_colocated_pairs(
    records: DataFrame,
    fields: Sequence[str],
    group_cols: Sequence[str],
    grains: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Aggregate :func:`explode_colocated_pairs` by group and pair.

    Apply any further rollups before calling :func:`expand_pair_directions`.

    Most pairs occur once per group, so map-side aggregation would fill memory for little benefit. Instead, pairs
    are counted to size the tasks and repartitioned by the two codes alone, so coarser rollups need no further
    shuffle. Only hot pairs that would cause straggler tasks are pre-aggregated.

    If ``grains`` (subsets of ``group_cols``) is given, the result is the union of their rollups. ``grain_no`` is
    the zero-based index of a row's grain, and columns outside that grain are null. Within a grain, rows for
    the same pair are contiguous.
    """
    pairs = explode_colocated_pairs(repartition_if_small(records), fields, group_cols)
    key_cols = [*group_cols, *PAIR_COLUMNS]
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    (pairs, num_partitions), *hot_splits = Workload(
        pairs, PAIR_COLUMNS, _ROWS_PER_PAIR
    ).split(hot_share=1 / (2 * parallelism))
    for hot_pairs, _ in hot_splits:
        pairs = pairs.union(roll_up(hot_pairs, key_cols, DIRECTIONS))
    if grains:
        return roll_up_to_grains(
            pairs, PAIR_COLUMNS, grains, DIRECTIONS, num_partitions
        )
    return roll_up(
        pairs.repartition(num_partitions, *PAIR_COLUMNS), key_cols, DIRECTIONS
    )


def expand_pair_directions(pairs: DataFrame) -> DataFrame:
    """Expand each pair into one row per direction with a positive ``total_occurrences``."""
    other_cols = [
        name for name in pairs.columns if name not in (*PAIR_COLUMNS, *DIRECTIONS)
    ]
    stack_expr = F.expr(
        "stack(2, code, other_code, forward, other_code, code, backward)"
    )
    return pairs.select(
        *other_cols, stack_expr.alias(*PAIR_COLUMNS, "total_occurrences")
    ).where("total_occurrences > 0")


def compute_sparseness(
    records: DataFrame,
    field_groups: Mapping[str, Sequence[str]],
    group_cols: Sequence[str],
) -> DataFrame:
    """Count records by group, ``field_group`` and number of non-null fields (``num_filled``), including zero."""
    non_null_counts = (
        F.struct(
            F.lit(name).alias("field_group"), count_non_null(fields).alias("num_filled")
        )
        for name, fields in field_groups.items()
    )
    return (
        records.select(*group_cols, F.inline(F.array(*non_null_counts)))
        .groupBy("field_group", *group_cols, "num_filled")
        .agg(F.count("*").alias("frequency"))
    )


def roll_up_all_grains(
    base_counts: DataFrame,
    grouping: Grouping,
    item_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Union the finest-grain counts per ``item_cols`` with their provider, time and overall rollups.

    Columns outside a row's grain are null; use ``grain`` to distinguish these from nulls in the data.
    """
    (finest_grain, columns), *coarser_grains = grouping.grains(
        with_general=True
    ).items()
    grain_structs = (
        f"struct({literal(name)} AS grain, "
        + ", ".join(
            f"{quoted(column) if column in grain_cols else 'NULL'} AS {quoted(column)}"
            for column in columns
        )
        + ")"
        for name, grain_cols in coarser_grains
    )
    expanded = base_counts.selectExpr(
        f"inline(array({', '.join(grain_structs)}))", *item_cols, *measures
    )
    rollups = roll_up(expanded, ["grain", *columns, *item_cols], measures)
    return rollups.unionByName(base_counts.withColumn("grain", F.lit(finest_grain)))
