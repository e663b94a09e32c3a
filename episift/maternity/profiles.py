"""Data profiling for raw maternity episodes: field completeness and per-mother consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.functions.fields import is_valid_person_id
from episift.functions.sql_text import format_literals, quoted
from episift.maternity.episodes import FIELDS, MOTHER_ID, clean_episodes
from episift.operators.groups import with_previous

# Reported ethnic group codes in the old (digit) and new (letter) classifications.
OLD_ETHNIC_CODES = "123456789"
NEW_ETHNIC_CODES = "ABCDEFGHJKLMNPRSZ"


def field_completeness(
    episodes: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Count null, blank and distinct values per year and raw field."""
    values_sql = ", ".join(f"trim(string({quoted(field)}))" for field in fields)
    return (
        episodes.selectExpr(
            "year", f"posexplode(array({values_sql})) AS (place, value)"
        )
        .groupBy("year", "place", "value")
        .count()
        .groupBy("year", "place")
        .agg(
            F.expr("sum(count) AS records"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(if(value = '', count, 0)) AS blank_count"),
            F.expr("count_if(value <> '') AS distinct_values"),
        )
        .selectExpr(
            "year",
            f"array({format_literals(fields)})[place] AS field_name",
            "* EXCEPT (year, place)",
            "(records - null_count - blank_count) / records AS filled_share",
        )
    )


def mother_consistency(episodes: DataFrame) -> DataFrame:
    """Compare each episode that has an admission date with the mother's previous one. Nulls count as consistent."""
    lag_columns = ["source_row", "dob", "ethnos", "matage", "epiend"]
    admissions = (
        _clean_linked_episodes(episodes)
        .where("admidate IS NOT NULL")
        .select(MOTHER_ID, "admidate", "epistart", *lag_columns)
    )
    return (
        with_previous(admissions, [MOTHER_ID], ["admidate", "source_row"], lag_columns)
        .where("previous_source_row IS NOT NULL")
        .selectExpr(
            "source_row",
            "previous_source_row",
            "(dob <> previous_dob) IS TRUE AS dob_changed",
            "(ethnos <> previous_ethnos) IS TRUE AS ethnos_changed",
            "(matage < previous_matage) IS TRUE AS age_fell",
            "(epistart < previous_epiend) IS TRUE AS stays_overlap",
        )
    )


def ethnic_crosswalk(episodes: DataFrame) -> DataFrame:
    """Count the mothers recorded under each pair of old and new ethnic codes, and flag each old code's best match."""

    def bitmask_agg_sql(codes: str) -> str:
        return f"bit_or(if(ethnos IN ({format_literals(codes)}), shiftleft(1, instr('{codes}', ethnos) - 1), 0))"

    def explode_bitmask_sql(bitmask_column: str, codes: str) -> str:
        return f"explode(filter(array({format_literals(codes)}), (code, place) -> getbit({bitmask_column}, place) = 1))"

    return (
        _clean_linked_episodes(episodes)
        .groupBy(MOTHER_ID)
        .agg(
            F.expr(f"{bitmask_agg_sql(OLD_ETHNIC_CODES)} AS old_bits"),
            F.expr(f"{bitmask_agg_sql(NEW_ETHNIC_CODES)} AS new_bits"),
        )
        .where("old_bits <> 0 AND new_bits <> 0")
        .withColumn(
            "old_code", F.expr(explode_bitmask_sql("old_bits", OLD_ETHNIC_CODES))
        )
        .withColumn(
            "new_code", F.expr(explode_bitmask_sql("new_bits", NEW_ETHNIC_CODES))
        )
        .groupBy("old_code", "new_code")
        .agg(F.count("*").alias("mothers"))
        .selectExpr(
            "*",
            "mothers / sum(mothers) OVER (PARTITION BY old_code) AS share",
            "row_number() OVER (PARTITION BY old_code ORDER BY mothers DESC, new_code) = 1 AS is_best",
        )
    )


def _clean_linked_episodes(episodes: DataFrame) -> DataFrame:
    return clean_episodes(episodes).where(is_valid_person_id(MOTHER_ID))
