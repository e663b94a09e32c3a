"""Checks driven by site-specific lookup tables: ordered field rules and birth weight limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.functions.sql_text import literal, quoted
from episift.functions.text import blank_to_null, whole_number
from episift.maternity.checks import weight_check
from episift.maternity.episodes import clean_episodes
from episift.operators.checks import Score
from episift.operators.joins import Lookup
from episift.sources.folders import materialize
from episift.sources.schemas import BABY_SLOTS

_RULE_MATCH_CONDITION = """if(
    match_text IS NOT NULL,
    value = match_text,
    number >= coalesce(min_value, number) AND number <= coalesce(max_value, number))"""


def apply_rule_table(
    episodes: DataFrame, rules: DataFrame, row_id: str = "source_row"
) -> DataFrame:
    """Score each string field that has rules, using the matching rule with the lowest ``rule_id``.

    A rule matches either the exact ``match_text`` or integers from ``min_value`` to ``max_value``.
    Blank values score as blank and unmatched values as illegal. Rules are evaluated once per
    distinct value rather than per row, so the number of rules has little effect on cost.
    """
    string_columns = [name for name, dtype in episodes.dtypes if dtype == "string"]
    rules = rules.where(F.col("field_name").isin(string_columns))
    fields = sorted(
        row.field_name for row in rules.select("field_name").distinct().collect()
    )
    structs_sql = ", ".join(
        f"struct({literal(field)} AS field_name, {quoted(field)} AS value)"
        for field in fields
    )
    unpivoted_df = episodes.selectExpr(
        quoted(row_id),
        f"inline(cast(array({structs_sql}) AS ARRAY<STRUCT<field_name STRING, value STRING>>))",
    ).withColumn("value", blank_to_null("value"))

    join_keys = ["field_name", "value"]
    distinct_values = (
        unpivoted_df.select(*join_keys)
        .distinct()
        .withColumn("number", whole_number("value"))
    )
    value_scores = materialize(
        Lookup.of(rules)
        .join(distinct_values, ["field_name"], "inner")
        .where(_RULE_MATCH_CONDITION)
        .groupBy(*join_keys)
        .agg(
            F.min_by("score", "rule_id").alias("score"),
            F.min("rule_id").alias("rule_id"),
        )
    )
    default_score_sql = f"if(value IS NULL, {Score.BLANK:d}, {Score.ILLEGAL:d})"
    scored_df = Lookup.of(value_scores).join(unpivoted_df, join_keys)
    return scored_df.selectExpr(
        quoted(row_id),
        "field_name",
        "rule_id",
        f"coalesce(score, {default_score_sql}) AS score",
    )


def check_weights_against_limits(episodes: DataFrame, limits: DataFrame) -> DataFrame:
    """Return one row per recorded baby, with its birth weight score and the limits for its sex and gestation."""
    baby_fields = ("birstat", "gestat", "sexbaby", "birweit")
    stack_args = ", ".join(
        f"{slot}, " + ", ".join(f"{field}{slot}" for field in baby_fields)
        for slot in BABY_SLOTS
    )
    babies = (
        clean_episodes(episodes)
        .selectExpr(
            "source_row",
            f"stack({len(BABY_SLOTS)}, {stack_args}) AS (baby, {', '.join(baby_fields)})",
        )
        .where(F.coalesce(*baby_fields).isNotNull())
    )
    check = weight_check("birweit < min_grams OR birweit > max_grams")
    babies_with_limits = Lookup.of(limits).join(babies, ["sexbaby", "gestat"])
    return babies_with_limits.selectExpr(
        "source_row",
        "baby",
        "birweit",
        "min_grams",
        "max_grams",
        f"{check.sql} AS score",
    )
