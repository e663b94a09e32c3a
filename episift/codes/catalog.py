"""Validate recorded codes against the code catalog and roll up counts along its hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.codes.counts import unpivot_codes
from episift.codes.fields import PROVIDER_COLUMN, CodeFields
from episift.codes.usage import unpivot_codes_by_kind
from episift.functions.text import ascii_upper
from episift.operators.graph import ancestor_chains
from episift.operators.joins import Lookup
from episift.operators.skew import repartition_if_small
from episift.operators.sums import roll_up


def find_invalid_codes(
    records: DataFrame, fields: CodeFields, catalog: DataFrame
) -> DataFrame:
    """Count each provider's codes that are blank, misspelt, unknown, in the wrong kind of field or retired.

    A value is misspelt if it matches a catalog code only after trimming and uppercasing.
    """
    catalog_lookup = Lookup.of(
        catalog.selectExpr("code", "kind AS listed_kind", "last_valid_year")
    )
    problem_expr = """CASE
        WHEN trim(code) = '' THEN 'blank'
        WHEN listed_kind IS NULL THEN 'unknown'
        WHEN listed_kind <> kind THEN 'wrong_kind'
        WHEN year > last_valid_year THEN 'retired' END"""
    invalid_codes = (
        catalog_lookup.join(
            unpivot_codes_by_kind(records, fields, [PROVIDER_COLUMN, "year"]), ["code"]
        )
        .withColumn("problem", F.expr(problem_expr))
        .where("problem IS NOT NULL")
        .groupBy(PROVIDER_COLUMN, "problem", "code")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("tidied", F.trim(ascii_upper("code")))
    )
    return (
        catalog_lookup.renamed({"code": "tidied"})
        .join(invalid_codes, ["tidied"])
        .withColumn(
            "problem",
            F.expr(
                "if(problem = 'unknown' AND listed_kind IS NOT NULL, 'misspelt', problem)"
            ),
        )
        .select(PROVIDER_COLUMN, "problem", "code", "occurrences")
    )


def roll_up_hierarchy(
    records: DataFrame, fields: Sequence[str], catalog: DataFrame
) -> DataFrame:
    """Compute yearly counts for each catalog code, including its descendants.

    Occurrences are additive, so they are aggregated first and then rolled up. Record counts are not, since
    a record may contain several codes from one chapter, so ancestors are expanded and deduplicated per row.
    """
    ancestor_lookup = Lookup.of(ancestor_chains(catalog.select("code", "parent_code")))
    code_counts = (
        unpivot_codes(records, fields, ["year"])
        .groupBy("year", F.col("code").alias("node"))
        .count()
    )
    occurrences = (
        ancestor_lookup.join(code_counts, ["node"], "inner")
        .withColumn("code", F.explode("chain"))
        .selectExpr(
            "year",
            "code",
            "if(code = node, count, 0) AS own_occurrences",
            "count AS occurrences",
        )
    )

    with_ancestors = repartition_if_small(records.select("year", *fields))
    for i, field in enumerate(fields):
        with_ancestors = ancestor_lookup.renamed(
            {"node": field, "chain": f"chain_{i}"}
        ).join(with_ancestors, [field])
    chains_sql = ", ".join(f"coalesce(chain_{i}, array())" for i in range(len(fields)))
    record_codes = with_ancestors.selectExpr(
        "year",
        f"explode(array_distinct(concat({chains_sql}))) AS code",
        "1L AS records",
    )

    combined = occurrences.unionByName(record_codes, allowMissingColumns=True)
    return roll_up(
        combined, ["year", "code"], ["own_occurrences", "occurrences", "records"]
    )
