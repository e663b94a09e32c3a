"""Audits that measure the impact of duplicates and validate deduplication strategies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.duplicates.families import DIAGNOSES, HEALTH_DEDUP_RULE, FamilyRule
from episift.functions.fields import any_null
from episift.functions.sql_text import format_identifiers, literal, quoted
from episift.operators.keys import assert_no_violations, key_violations

# SQL predicates that select the rows each strategy retains from the output of ``flag_duplicates``.
STRATEGIES = {
    "all": "true",
    "first": "is_first = 'Y'",
    "most_filled": "is_most_filled = 'Y'",
}


def find_key_violations(
    records: DataFrame, rule: FamilyRule = HEALTH_DEDUP_RULE, strict: bool = False
) -> DataFrame:
    """Return keys that are duplicated or contain nulls. With ``strict``, raise if there are any."""
    violations = key_violations(
        records, rule.key, F.min(rule.row_id).alias(f"first_{rule.row_id}")
    )
    if strict:
        assert_no_violations(violations, "the records")
    return violations


def verify_strategies(
    flagged_records: DataFrame, rule: FamilyRule = HEALTH_DEDUP_RULE
) -> DataFrame:
    """Check that retained rows have unique, non-null keys, returning one row per strategy with violation counts."""
    retained_counts = flagged_records.groupBy(*rule.key).agg(
        *(
            F.expr(f"count_if({predicate}) AS kept_{name}")
            for name, predicate in STRATEGIES.items()
        )
    )
    summary_exprs = (
        f"""struct(
            {literal(name)} AS strategy,
            coalesce(sum(kept_{name}), 0) AS kept_rows,
            count_if(kept_{name} > 1) AS repeated_keys,
            coalesce(sum(kept_{name} - 1), 0) AS surplus_rows,
            coalesce(sum(if(has_null, kept_{name}, 0)), 0) AS null_key_rows)"""
        for name in STRATEGIES
    )
    return (
        retained_counts.withColumn("has_null", any_null(rule.key))
        .selectExpr(f"array({', '.join(summary_exprs)}) AS verdicts")
        .selectExpr("inline(verdicts)")
        .withColumn("passes", F.expr("repeated_keys = 0 AND null_key_rows = 0"))
    )


def count_field_conflicts(
    records: DataFrame,
    rule: FamilyRule = HEALTH_DEDUP_RULE,
    date_column: str = "epistart",
) -> DataFrame:
    """Count duplicate groups with matching, missing or conflicting values, per year and non-key field.

    Only groups of two or more rows are included.
    ``lost_by_first`` counts the groups where the field is null in the first row but populated in another.
    ``date_column`` is the key column that determines each group's year.
    """
    row_id = quoted(rule.row_id)
    field_stats_exprs = (
        f"""struct(
            {literal(field)} AS field_name,
            count({quoted(field)}) AS filled,
            min({quoted(field)}) <> max({quoted(field)}) AS differs,
            min(if({quoted(field)} IS NOT NULL, {row_id}, NULL)) > min({row_id}) AS lost)"""
        for field in rule.fields
        if field not in rule.key
    )
    return (
        records.groupBy(*rule.key)
        .agg(
            F.expr("count(*) AS family_size"),
            F.expr(f"array({', '.join(field_stats_exprs)}) AS fields"),
        )
        .where("family_size > 1")
        .selectExpr(
            f"year({quoted(date_column)}) AS year", "family_size", "inline(fields)"
        )
        .groupBy("year", "field_name")
        .agg(
            F.expr("count_if(filled = 0) AS all_null"),
            F.expr("count_if(NOT differs AND filled = family_size) AS agreeing"),
            F.expr("count_if(NOT differs AND filled < family_size) AS with_gaps"),
            F.expr("count_if(differs) AS conflicting"),
            F.expr("count_if(lost) AS lost_by_first"),
        )
    )


def count_codes_by_strategy(
    flagged_records: DataFrame,
    code_fields: Sequence[str] = DIAGNOSES,
    date_column: str = "epistart",
) -> DataFrame:
    """Count codes per year before deduplication and under each deduplication strategy."""
    return (
        flagged_records.selectExpr(
            f"year({quoted(date_column)}) AS year",
            "is_first",
            "is_most_filled",
            f"explode(array({format_identifiers(code_fields)})) AS code",
        )
        .where("code IS NOT NULL")
        .groupBy("year", "code")
        .agg(
            F.expr("count(*) AS raw_count"),
            F.expr(f"count_if({STRATEGIES['first']}) AS first_count"),
            F.expr(f"count_if({STRATEGIES['most_filled']}) AS most_filled_count"),
        )
    )
