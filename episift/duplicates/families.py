"""Detect, rank and merge duplicates. A family is a group of rows sharing a key; flagging never drops rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episift.functions.fields import count_non_null, is_valid_person_id, to_yes_no_flag
from episift.functions.sql_text import quoted
from episift.operators import slices
from episift.operators.groups import GroupOperations, apply_per_group, with_group_stats
from episift.operators.joins import Lookup
from episift.sources.schemas import HEALTH_RECORD, numbered_fields

DIAGNOSES = numbered_fields("diag", 3)

TiePolicy = Literal["all", "first"]


@dataclass(frozen=True)
class FamilyRule:
    """Configuration for identifying and ranking duplicate rows.

    Rows with the same ``key`` form a family, using null-safe equality and exact string matching.
    ``row_id`` is a unique, non-null column that defines row order. ``fields`` are the columns used to
    measure completeness. An optional Spark ``collation``, such as ``en``, replaces code point order
    when assigning family IDs; it never affects family membership.
    """

    key: Sequence[str]
    row_id: str
    fields: Sequence[str]
    collation: str | None = None

    @property
    def columns(self) -> list[str]:
        """``fields``, followed by any key columns not already included."""
        return list(dict.fromkeys([*self.fields, *self.key]))


HEALTH_DEDUP_RULE = FamilyRule(
    ("patient_id", "dob", "epistart", "epiend"), "record_id", tuple(HEALTH_RECORD.names)
)


def best_row_agg(rule: FamilyRule, *sort_exprs: str) -> Column:
    """Build an aggregate that selects the row with the lowest ``sort_exprs``, breaking ties by row ID."""
    return F.expr(
        f"min(struct({', '.join(sort_exprs)}, {quoted(rule.row_id)} AS row_id))"
    )


def flag_duplicates(
    records: DataFrame,
    rule: FamilyRule = HEALTH_DEDUP_RULE,
    ties: TiePolicy = "all",
    with_family_id: bool = False,
) -> DataFrame:
    """Add ``filled_fields``, ``family_size`` and the flags ``is_duplicate``, ``is_first`` and ``is_most_filled``.

    All rows tied for most complete are flagged, or only the first of them with ``ties="first"``.
    ``with_family_id`` adds ``record_family_id``: 1 plus the number of rows whose key sorts earlier.
    """
    if ties not in ("all", "first"):
        raise ValueError(f"ties must be 'all' or 'first', not {ties!r}")
    row_id = quoted(rule.row_id)
    completeness_df = records.withColumn("filled_fields", count_non_null(rule.fields))
    stats = {
        "family_size": F.count("*"),
        "_first": F.min(rule.row_id),
        "_fullest": (
            F.max("filled_fields")
            if ties == "all"
            else best_row_agg(rule, "-filled_fields")
        ),
    }
    if with_family_id:
        stats_df = slices.with_rank(
            completeness_df,
            rule.key,
            "record_family_id",
            rule.row_id,
            stats,
            rule.collation,
        )
    else:
        stats_df = with_group_stats(completeness_df, rule.key, stats, like=records)
    flags = {
        "is_duplicate": to_yes_no_flag("family_size > 1"),
        "is_first": to_yes_no_flag(f"{row_id} = _first"),
        "is_most_filled": to_yes_no_flag(
            "filled_fields = _fullest"
            if ties == "all"
            else f"{row_id} = _fullest.row_id"
        ),
    }
    return stats_df.withColumns(flags).drop("_first", "_fullest")


def summarise_duplicate_groups(
    records: DataFrame, rule: FamilyRule = HEALTH_DEDUP_RULE
) -> DataFrame:
    """Return each family's key, size, and first and most complete row IDs. Supports streaming input."""
    return (
        records.withColumn("filled_fields", count_non_null(rule.fields))
        .groupBy(*rule.key)
        .agg(
            F.min(rule.row_id).alias(f"first_{rule.row_id}"),
            F.count("*").alias("family_size"),
            F.max("filled_fields").alias("max_filled"),
            best_row_agg(rule, "-filled_fields")["row_id"].alias(
                f"most_filled_{rule.row_id}"
            ),
        )
    )


def merge_duplicates(
    records: DataFrame,
    rule: FamilyRule = HEALTH_DEDUP_RULE,
    person_id_col: str = "patient_id",
) -> DataFrame:
    """Return each family's most complete row, filling nulls from the most complete duplicate with a value.

    Rows with a null or placeholder ``person_id_col`` may be different people, so they are left unmerged.
    """
    unmerged_key = F.when(~is_valid_person_id(person_id_col), F.col(rule.row_id)).alias(
        "_alone"
    )
    completeness_order = f"struct(-filled_fields, {quoted(rule.row_id)})"
    merge_exprs = (
        F.expr(
            f"min_by({field}, if({field} IS NULL, NULL, {completeness_order})) AS {field}"
        )
        for field in (quoted(name) for name in rule.fields if name not in rule.key)
    )
    return (
        records.withColumn("filled_fields", count_non_null(rule.fields))
        .groupBy(*rule.key, unmerged_key)
        .agg(
            best_row_agg(rule, "-filled_fields")["row_id"].alias(rule.row_id),
            F.count("*").alias("family_size"),
            F.max("filled_fields").alias("own_fields"),
            *merge_exprs,
        )
        .withColumn(
            "borrowed_fields", count_non_null(rule.fields) - F.col("own_fields")
        )
        .select(rule.row_id, *rule.columns, "family_size", "borrowed_fields")
    )


def rank_by_completeness(
    records: DataFrame, rule: FamilyRule = HEALTH_DEDUP_RULE
) -> DataFrame:
    """Rank rows within each family by descending completeness and flag the single row to keep."""
    completeness_df = records.select(
        *rule.key, rule.row_id, count_non_null(rule.fields).alias("filled_fields")
    )

    def rank_duplicates(df: DataFrame, groups: GroupOperations) -> DataFrame:
        df = df.withColumn("_emptiness", F.expr("-filled_fields"))
        ranked_df = groups.with_row_number(
            df, rule.key, ["_emptiness", rule.row_id], "ith_duplicate"
        )
        stats = {"family_size": F.count("*"), "_kept": best_row_agg(rule, "_emptiness")}
        return groups.with_stats(ranked_df, rule.key, stats, like=df)

    return apply_per_group(completeness_df, rule.key, rank_duplicates).select(
        rule.row_id,
        "filled_fields",
        "family_size",
        "ith_duplicate",
        F.col("_kept.row_id").alias(f"kept_{rule.row_id}"),
        to_yes_no_flag("ith_duplicate = 1").alias("is_kept"),
    )


def choose_most_plausible(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag the record to keep in each family: fewest sex-diagnosis conflicts, then most complete.

    ``overrules_most_filled`` marks the kept rows that completeness alone would not have chosen.
    """
    rule = HEALTH_DEDUP_RULE
    sex_specific_codes = Lookup.of(
        catalog.where("only_sex IS NOT NULL").select("code", "only_sex")
    )
    df = records.select(rule.row_id, *rule.fields)
    for field in DIAGNOSES:
        df = sex_specific_codes.renamed(
            {"code": field, "only_sex": f"{field}_sex"}
        ).join(df, [field])
    conflict_count_sql = " + ".join(
        f"if(sex IN ('1', '2') AND {field}_sex <> sex, 1, 0)" for field in DIAGNOSES
    )
    scored_df = df.select(
        *rule.key,
        "record_id",
        F.expr(conflict_count_sql).alias("sex_conflicts"),
        count_non_null(rule.fields).alias("filled"),
    )
    stats = {
        "kept": best_row_agg(rule, "sex_conflicts", "-filled"),
        "max_filled": F.max("filled"),
    }
    return with_group_stats(scored_df, rule.key, stats).select(
        "record_id",
        "sex_conflicts",
        to_yes_no_flag("record_id = kept.row_id").alias("is_kept"),
        F.expr(
            "record_id = kept.row_id AND filled < max_filled AS overrules_most_filled"
        ),
    )
