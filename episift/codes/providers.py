"""Provider coding patterns: outliers against the population, pairwise similarity and year-over-year drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.codes.counts import explode_distinct_codes, unpivot_codes
from episift.codes.fields import PROVIDER_COLUMN
from episift.functions.dates import utc_day
from episift.operators.joins import Lookup
from episift.operators.similarity import cosine_similarity
from episift.operators.sums import with_previous_year

_HAS_PROVIDER_AND_YEAR = f"{PROVIDER_COLUMN} IS NOT NULL AND year IS NOT NULL"


def find_code_outliers(
    records: DataFrame, fields: Sequence[str], min_records: int = 5
) -> DataFrame:
    """Compare observed and expected record counts per provider and code.

    Expected counts apply population rates to the provider's yearly volumes. They are computed only for
    the reported pairs, which avoids a cross join of providers and codes.
    """
    valid_records = records.where(_HAS_PROVIDER_AND_YEAR)
    record_codes = explode_distinct_codes(
        valid_records, fields, [PROVIDER_COLUMN, "year"]
    )
    volumes = Lookup.stored(
        valid_records.groupBy(PROVIDER_COLUMN, "year").agg(F.count("*").alias("volume"))
    )
    year_totals = volumes.table.groupBy("year").agg(F.sum("volume").alias("total"))
    code_counts = record_codes.groupBy("year", "code").count().join(year_totals, "year")
    rates = Lookup.stored(
        code_counts.selectExpr("year", "code", "count / total AS rate")
    )
    observed = (
        record_codes.groupBy(PROVIDER_COLUMN, "code")
        .agg(F.count("*").alias("observed"))
        .where(f"observed >= {min_records}")
    )
    return (
        rates.join(
            volumes.join(observed, [PROVIDER_COLUMN], "inner"),
            ["year", "code"],
            "inner",
        )
        .groupBy(PROVIDER_COLUMN, "code", "observed")
        .agg(F.expr("sum(rate * volume) AS expected"))
        .selectExpr(
            "*",
            "observed / expected AS ratio",
            "(observed - expected) / sqrt(expected) AS z_score",
        )
    )


def compute_coding_similarity(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the cosine similarity of code profiles for each pair of providers that share a code."""
    record_codes = explode_distinct_codes(
        records.where(f"{PROVIDER_COLUMN} IS NOT NULL"), fields, [PROVIDER_COLUMN]
    )
    profiles = record_codes.groupBy(PROVIDER_COLUMN, "code").count()
    return cosine_similarity(profiles).toDF(
        "provider_a", "provider_b", "shared_codes", "cosine"
    )


def compute_coding_drift(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the total variation distance between each provider's code distributions in consecutive years."""
    occurrences = unpivot_codes(
        records.where(_HAS_PROVIDER_AND_YEAR), fields, [PROVIDER_COLUMN, "year"]
    ).where("code <> ''")
    counts = occurrences.groupBy(PROVIDER_COLUMN, "year", "code").agg(
        F.count("*").alias("uses")
    )
    totals = counts.groupBy(PROVIDER_COLUMN, "year").agg(F.sum("uses").alias("total"))
    comparable_years = with_previous_year(totals, [PROVIDER_COLUMN], "total").where(
        "total > 0 AND previous_total > 0"
    )
    return (
        with_previous_year(counts, [PROVIDER_COLUMN, "code"], "uses")
        .join(comparable_years, [PROVIDER_COLUMN, "year"])
        .groupBy(PROVIDER_COLUMN, "year")
        .agg(
            F.expr(
                "least(sum(abs(uses / total - previous_uses / previous_total)) / 2, 1) AS drift"
            ),
            F.expr("count_if(previous_uses = 0) AS codes_added"),
            F.expr("count_if(uses = 0) AS codes_dropped"),
        )
    )


def compute_delivery_timeliness(admissions: DataFrame) -> DataFrame:
    """Compute redelivery counts and record arrival delays in days, per provider and admission year.

    Recent weeks in the code reports stay incomplete until late-arriving records are received. The
    percentiles are exact; Spark stores one count per distinct delay to compute them.
    """
    delays = admissions.select(
        "admission_id",
        PROVIDER_COLUMN,
        F.year("admission_date").alias("year"),
        F.datediff(utc_day("received_at"), "admission_date").alias("days"),
    )
    return (
        delays.where("year IS NOT NULL")
        .groupBy(*delays.columns)
        .count()
        .groupBy(PROVIDER_COLUMN, "year")
        .agg(
            F.expr("count(*) AS admissions"),
            F.expr("sum(count - 1) AS redeliveries"),
            F.expr("percentile(days, array(0.5, 0.95))[0] AS median_days"),
            F.expr("percentile(days, array(0.5, 0.95))[1] AS p95_days"),
            F.expr("max(days) AS max_days"),
        )
    )
