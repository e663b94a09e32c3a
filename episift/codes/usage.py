"""Code usage statistics and code field fill rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.codes.counts import explode_distinct_codes
from episift.codes.fields import PROVIDER_COLUMN, CodeFields
from episift.functions.codes import concat_codes
from episift.functions.fields import is_valid_person_id
from episift.functions.sql_text import (
    format_identifiers,
    literal,
    format_literals,
    quoted,
)
from episift.operators.joins import Lookup, join_on
from episift.operators.skew import repartition_if_small
from episift.operators.windows import top_n_per_group


def unpivot_codes_by_kind(
    records: DataFrame, fields: CodeFields, id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null code field, with the ``code`` and the ``kind`` of its source field."""
    struct_exprs = (
        f"struct({literal(kind)} AS kind, {quoted(field)} AS code)"
        for kind, field_names in fields.by_kind.items()
        for field in field_names
    )
    return records.select(
        *id_columns, F.expr(f"inline(array({', '.join(struct_exprs)}))")
    ).where("code IS NOT NULL")


def get_top_codes(
    records: DataFrame,
    fields: CodeFields,
    group_columns: Sequence[str],
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` codes per group and kind, with each one's share of that group and kind's occurrences."""
    keys = [*group_columns, "kind"]
    codes = unpivot_codes_by_kind(records, fields, group_columns).where("code <> ''")
    counts = codes.groupBy(*keys, "code").agg(F.count("*").alias("occurrences"))
    top_codes = top_n_per_group(
        counts, keys, [F.desc("occurrences"), F.asc("code")], top_n, "code_rank"
    )
    totals = counts.groupBy(*keys).agg(F.sum("occurrences").alias("total"))
    return join_on(top_codes, totals, keys).select(
        *keys,
        "code_rank",
        "code",
        "occurrences",
        F.expr("occurrences / total AS share"),
    )


def compute_rates_by_area(
    records: DataFrame, fields: Sequence[str], providers: DataFrame
) -> DataFrame:
    """Compute each code's rate per 1,000 records by area and year. Unmapped providers are grouped under a null area."""
    keys = ["area", "year"]
    records_with_area = Lookup.of(providers.select(PROVIDER_COLUMN, "area")).join(
        records.select(PROVIDER_COLUMN, "year", *fields), [PROVIDER_COLUMN]
    )
    counts = (
        explode_distinct_codes(records_with_area, fields, keys)
        .groupBy(*keys, "code")
        .agg(F.count("*").alias("records"))
    )
    totals = records_with_area.groupBy(*keys).agg(F.count("*").alias("total"))
    return (
        join_on(counts, totals, keys)
        .withColumn("per_1000", F.expr("1000 * records / total"))
        .drop("total")
    )


def count_code_sequences(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the records and distinct providers that use each full code sequence."""
    return records.groupBy(concat_codes(fields).alias("whole_coding_phrase")).agg(
        F.count("*").alias("records"),
        F.count_distinct(PROVIDER_COLUMN).alias("provider_count"),
    )


def compute_field_fill_rates(records: DataFrame, fields: CodeFields) -> DataFrame:
    """Compute fill rates per provider and field, and count values that follow a null or repeat an earlier code."""
    code_arrays_sql = ", ".join(
        f"struct({offset} AS start, array({format_identifiers(field_names)}) AS codes)"
        for offset, field_names in (
            (0, fields.diagnoses),
            (len(fields.diagnoses), fields.operations),
        )
    )
    fill_counts = (
        records.selectExpr(PROVIDER_COLUMN, f"inline(array({code_arrays_sql}))")
        .selectExpr("*", "posexplode(codes) AS (place, code)")
        .where("code IS NOT NULL")
        .groupBy(PROVIDER_COLUMN, F.expr("start + place AS slot"))
        .agg(
            F.expr("count(*) AS filled"),
            F.expr(
                "count_if(place > 0 AND get(codes, place - 1) IS NULL) AS after_gap"
            ),
            F.expr("count_if(array_position(codes, code) <= place) AS repeats"),
        )
    )
    provider_fields = (
        records.groupBy(PROVIDER_COLUMN)
        .agg(F.count("*").alias("episodes"))
        .selectExpr(
            "*",
            f"posexplode(array({format_literals(fields.all)})) AS (slot, field_name)",
        )
    )
    return (
        join_on(provider_fields, fill_counts, [PROVIDER_COLUMN, "slot"], "left")
        .fillna(0, ["filled", "after_gap", "repeats"])
        .selectExpr(
            PROVIDER_COLUMN,
            "field_name",
            "filled",
            "filled / episodes AS fill_rate",
            "after_gap",
            "repeats",
        )
    )


def estimate_patients_per_code(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Estimate distinct patients for each code, per year and overall, with about 1% relative error.

    The overall estimate merges the yearly HyperLogLog sketches, so the records are scanned only once.
    """
    yearly_sketches = (
        explode_distinct_codes(
            repartition_if_small(records).where(is_valid_person_id("patient_id")),
            fields,
            ["year", "patient_id"],
        )
        .groupBy("year", "code")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("patient_id", 13).alias("patients"),
        )
    )
    return (
        yearly_sketches.selectExpr(
            "stack(2, 'year', year, 'general', NULL) AS (grain, period)",
            "code",
            "records",
            "patients",
        )
        .groupBy("grain", F.col("period").alias("year"), "code")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
    )
