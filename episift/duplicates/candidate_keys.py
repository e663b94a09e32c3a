"""Metrics for choosing a deduplication key.

A candidate key is a subset of fields, encoded as a bitmask with one bit per field.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.functions.sql_text import format_identifiers, literal, quoted
from episift.operators.groups import GroupOperations
from episift.operators.joins import Lookup
from episift.operators.sums import roll_up
from episift.operators.workload import per_growing_group
from episift.sources.folders import materialize

IDENTIFYING_FIELDS = ("patient_id", "dob", "epistart", "epiend", "sex", "ethnicity")


def compare_keys(
    records: DataFrame,
    reviewed_pairs: DataFrame,
    fields: Sequence[str] = IDENTIFYING_FIELDS,
    row_id: str = "record_id",
) -> DataFrame:
    """Return duplicate group statistics and agreement with clerical review for each non-empty subset of ``fields``.

    Comparisons are null-safe and strings must match exactly. A ``reviewed_pairs`` row is used as a label if its
    ``same_episode`` is 0 or 1 and both records exist. Duplicate and contradictory labels are all counted.
    Counts are 0 for empty input.
    """
    field_names_sql = ", ".join(
        f"if({_includes_field_expr(index)}, {literal(field)}, NULL)"
        for index, field in enumerate(fields)
    )
    candidates = records.sparkSession.range(1, 2 ** len(fields)).toDF("candidate")
    return (
        candidates.withColumn(
            "key_fields", F.expr(f"concat_ws(',', {field_names_sql})")
        )
        .join(_count_duplicate_groups(records, fields), "candidate", "left")
        .join(
            _count_review_labels(records, reviewed_pairs, fields, row_id),
            "candidate",
            "left",
        )
        .drop("candidate")
        .fillna(0)
    )


def _includes_field_expr(field_index: int) -> str:
    return f"(candidate & {2**field_index}) > 0"


def _count_duplicate_groups(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute group statistics per candidate, batched by first field. Each batch reuses the previous one's counts."""
    counts = records.selectExpr(*map(quoted, fields), "1L AS _rows")
    group_size_dfs = []
    for first_index in range(len(fields)):
        if first_index:
            counts = materialize(roll_up(counts, fields[first_index:], ["_rows"]))
        group_size_dfs.append(_compute_group_sizes(counts, fields, first_index))
    return (
        reduce(DataFrame.union, group_size_dfs)
        .groupBy("candidate")
        .agg(
            F.expr("count(*) AS families"),
            F.expr("sum(if(_rows > 1, _rows, 0)) AS duplicate_rows"),
            F.expr("max(_rows) AS largest_family"),
        )
    )


def _compute_group_sizes(
    counts: DataFrame, fields: Sequence[str], first_index: int
) -> DataFrame:
    """Compute group sizes (``_rows``) for every candidate key that starts with ``fields[first_index]``.

    No group spans two values of that field, so rows are shuffled by it once before being exploded per
    candidate, with tasks sized for the exploded rows. Only groups with hot keys are shuffled again.
    """
    candidates_expr = f"explode(sequence({2**first_index}L, {2 ** len(fields) - 1}L, {2 ** (first_index + 1)}L)) AS candidate"
    masked_columns = {
        field: F.expr(f"if({_includes_field_expr(index)}, {quoted(field)}, NULL)")
        for index, field in enumerate(fields)
        if index > first_index
    }

    def aggregate_sizes(df: DataFrame, _: GroupOperations) -> DataFrame:
        exploded = df.selectExpr("*", candidates_expr).withColumns(masked_columns)
        return roll_up(
            exploded, ["candidate", *fields[first_index:]], ["_rows"]
        ).select("candidate", "_rows")

    return per_growing_group(
        counts,
        [fields[first_index]],
        aggregate_sizes,
        yields=f"{2 ** len(masked_columns)}L",
    )


def _count_review_labels(
    records: DataFrame, reviewed_pairs: DataFrame, fields: Sequence[str], row_id: str
) -> DataFrame:
    """Count true, missed and false matches per candidate, pre-aggregating labels by field agreement pattern."""
    pair_id_columns = (f"left_{row_id}", f"right_{row_id}")
    labels = reviewed_pairs.where("same_episode IN (0, 1)").select(
        *pair_id_columns, "same_episode"
    )
    reviewed_ids = Lookup.stored(
        labels.select(F.explode(F.array(*pair_id_columns)).alias(row_id)).distinct()
    )
    identities = records.selectExpr(
        quoted(row_id), f"struct({format_identifiers(fields)}) AS identity"
    )
    identity_lookup = Lookup.stored(
        reviewed_ids.join(identities, [row_id], "left_semi")
    )
    pairs = labels
    for id_column, alias in zip(pair_id_columns, ("one", "other")):
        pairs = identity_lookup.renamed({row_id: id_column, "identity": alias}).join(
            pairs, [id_column], "inner", like=labels
        )
    agreement_bits = (
        f"if(one.{field} <=> other.{field}, {2**index}L, 0L)"
        for index, field in enumerate(map(quoted, fields))
    )
    return (
        pairs.groupBy(F.expr(" + ".join(agreement_bits)).alias("agreeing"))
        .agg(
            F.expr("count_if(same_episode = 1) AS same"),
            F.expr("count_if(same_episode = 0) AS different"),
        )
        .selectExpr("*", f"explode(sequence(1L, {2 ** len(fields) - 1}L)) AS candidate")
        .withColumn("matches", F.expr("(candidate & agreeing) = candidate"))
        .groupBy("candidate")
        .agg(
            F.expr("sum(if(matches, same, 0)) AS true_matches"),
            F.expr("sum(if(matches, 0, same)) AS missed_matches"),
            F.expr("sum(if(matches, different, 0)) AS false_matches"),
        )
    )
