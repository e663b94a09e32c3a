"""Use patient timelines to detect duplicates that exact key matching misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episift.duplicates.families import HEALTH_DEDUP_RULE
from episift.functions.fields import is_valid_person_id
from episift.operators.groups import GroupOperations, apply_per_group
from episift.operators.joins import Lookup

PATIENT_KEY = ["patient_id"]


def find_premature_repeats(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find episodes that repeat a patient's primary diagnosis sooner than the catalog's ``min_repeat_days``.

    Exact duplicates are removed beforehand, keeping each family's first record.
    """
    min_intervals = Lookup.of(
        catalog.where("min_repeat_days > 0").selectExpr(
            "code AS diag_01", "min_repeat_days"
        )
    )
    valid_df = records.where(is_valid_person_id("patient_id")).where(
        "epistart IS NOT NULL"
    )

    def with_previous_episode(df: DataFrame, groups: GroupOperations) -> DataFrame:
        df = groups.gather(df, PATIENT_KEY)
        df = groups.with_stats(
            df, HEALTH_DEDUP_RULE.key, {"first_id": F.min("record_id")}
        )
        candidates = min_intervals.join(
            df.where("record_id = first_id"), ["diag_01"], "inner"
        )
        order_cols = ["epistart", "record_id"]
        return groups.with_previous(
            candidates, [*PATIENT_KEY, "diag_01"], order_cols, order_cols
        )

    return (
        apply_per_group(
            valid_df.select("record_id", "diag_01", *HEALTH_DEDUP_RULE.key),
            PATIENT_KEY,
            with_previous_episode,
        )
        .withColumn("days_apart", F.datediff("epistart", "previous_epistart"))
        .where("days_apart < min_repeat_days")
        .select(
            "record_id",
            "previous_record_id",
            "diag_01",
            "days_apart",
            "min_repeat_days",
        )
    )


def build_continuous_stays(records: DataFrame) -> DataFrame:
    """Return one row per stay, merging a patient's episodes that share a day, directly or transitively.

    Episodes are pre-aggregated to one row per patient and start date, so the window size is bounded
    by the number of distinct dates, regardless of how many records a patient has.
    """
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("epistart")
    max_previous_end = F.max("epiend").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_stay_start = F.when(F.col("epistart") <= max_previous_end, None).otherwise(
        F.col("epistart")
    )

    def aggregate_stays(df: DataFrame, groups: GroupOperations) -> DataFrame:
        return (
            groups.gather(df, PATIENT_KEY)
            .groupBy(*PATIENT_KEY, "epistart", "epiend")
            .count()
            .groupBy(*PATIENT_KEY, "epistart")
            .agg(
                F.max("epiend").alias("epiend"),
                F.sum("count").alias("records"),
                F.count("*").alias("spans"),
            )
            .withColumn("opening_day", new_stay_start)
            .withColumn("stay_start", F.max("opening_day").over(patient_window))
            .groupBy(*PATIENT_KEY, "stay_start")
            .agg(
                F.max("epiend").alias("stay_end"),
                F.sum("records").alias("records"),
                F.sum("spans").alias("distinct_spans"),
            )
        )

    valid_df = records.where(is_valid_person_id("patient_id")).where(
        "epistart <= epiend"
    )
    return apply_per_group(
        valid_df.select(*PATIENT_KEY, "epistart", "epiend"),
        PATIENT_KEY,
        aggregate_stays,
    )
