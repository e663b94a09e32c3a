"""Weekly, monthly and yearly trends in code usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episift.codes.counts import (
    explode_distinct_codes,
    unpivot_codes,
    explode_code_pairs,
)
from episift.codes.fields import PROVIDER_COLUMN
from episift.functions.dates import iso_year, month_start, week_start
from episift.operators.sums import with_previous_year

UNKNOWN_YEAR = 1900


def compute_year_over_year(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compare each code's record count and rate with the previous year, flagging codes as ``new`` or ``gone``."""
    dated_records = records.where("year IS NOT NULL")
    code_counts = (
        explode_distinct_codes(dated_records, fields, ["year"])
        .groupBy("year", "code")
        .agg(F.count("*").alias("records"))
    )
    yearly_totals = with_previous_year(
        dated_records.groupBy("year").agg(F.count("*").alias("total")), [], "total"
    )
    return (
        with_previous_year(code_counts, ["code"], "records")
        .join(yearly_totals.where("total > 0 AND previous_total > 0"), "year")
        .selectExpr(
            "* EXCEPT (total, previous_total)",
            "1000 * records / total AS per_1000",
            "1000 * previous_records / previous_total AS previous_per_1000",
            "CASE WHEN previous_records = 0 THEN 'new' WHEN records = 0 THEN 'gone' ELSE 'continuing' END AS status",
        )
    )


def compute_pair_trends(
    records: DataFrame, fields: Sequence[str], min_records: int = 5
) -> DataFrame:
    """Compute the least-squares yearly slope of the share of records containing each code pair.

    Records without the pair contribute only through table-wide sums, so they are never joined to it.
    The sums use exact arithmetic: years are large relative to their spread, so doubles would suffer
    catastrophic cancellation.
    """
    dated_records = records.where(f"year <> {UNKNOWN_YEAR}")
    record_count, year_sum, year_square_sum = (
        int(value or 0)
        for value in dated_records.groupBy("year")
        .agg(F.expr("cast(count(*) AS DECIMAL(15)) AS size"))
        .selectExpr("sum(size)", "sum(size * year)", "sum(size * year * year)")
        .first()
    )
    slope_numerator = f"cast(year_sum AS DECIMAL(19)) * {record_count} - cast(records AS DECIMAL(15)) * {year_sum}"
    return (
        explode_code_pairs(dated_records, fields, ["year"])
        .groupBy("code", "other_code")
        .agg(
            F.count("*").alias("records"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("year").alias("year_sum"),
        )
        .where(f"records >= {min_records}")
        .withColumn(
            "yearly_slope",
            F.expr(
                f"try_divide(double({slope_numerator}), {record_count * year_square_sum - year_sum**2}D)"
            ),
        )
        .drop("year_sum")
    )


def count_by_period(admissions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count each code's occurrences and distinct providers per calendar month and ISO week."""
    dated_admissions = admissions.where("admission_date IS NOT NULL").withColumns(
        {
            "month": month_start("admission_date"),
            "iso_week": week_start("admission_date"),
        }
    )
    is_month = F.expr("period_kind = 'month'")
    return (
        unpivot_codes(dated_admissions, fields, [PROVIDER_COLUMN, "month", "iso_week"])
        .unpivot(
            [PROVIDER_COLUMN, "code"],
            ["month", "iso_week"],
            "period_kind",
            "period_start",
        )
        .groupBy("period_kind", "period_start", "code")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct(PROVIDER_COLUMN).alias("provider_count"),
        )
        .select(
            "period_kind",
            F.when(is_month, F.year("period_start"))
            .otherwise(iso_year("period_start"))
            .alias("period_year"),
            F.when(is_month, F.month("period_start"))
            .otherwise(F.weekofyear("period_start"))
            .alias("period_number"),
            "period_start",
            "code",
            "occurrences",
            "provider_count",
        )
    )


def detect_weekly_spikes(
    admissions: DataFrame,
    fields: Sequence[str],
    baseline_weeks: int = 8,
    spike_factor: int = 3,
    min_records: int = 5,
) -> DataFrame:
    """Flag weekly code counts that reach both ``min_records`` and ``spike_factor`` times the trailing mean."""
    dated_admissions = admissions.where("admission_date IS NOT NULL").withColumn(
        "week_start", week_start("admission_date")
    )
    baseline_window = (
        Window.partitionBy("code")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    return (
        explode_distinct_codes(dated_admissions, fields, ["week_start"])
        .groupBy("week_start", "code")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "baseline",
            F.coalesce(F.sum("records").over(baseline_window), F.lit(0))
            / baseline_weeks,
        )
        .withColumn(
            "is_spike",
            F.expr(
                f"records >= {min_records} AND records >= {spike_factor} * baseline"
            ),
        )
    )
