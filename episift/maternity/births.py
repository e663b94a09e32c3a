"""Group episodes into deliveries by merging a mother's records that are too close to be separate pregnancies.

Her earliest admission starts a delivery that covers all her admissions in the next 23 weeks, and the first
admission after that starts the next. This requires a sequential scan rather than a comparison of adjacent rows.
Episodes are first aggregated by day, so the scan is bounded by the number of dates regardless of episode count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episift.functions.fields import count_non_null, is_valid_person_id
from episift.maternity.checks import ALL_BORN_ALIVE, MIN_FEASIBLE_WEEKS
from episift.maternity.episodes import FIELDS, MOTHER_ID
from episift.operators.joins import salted_join
from episift.sources.schemas import BABY_SLOTS, BABY_TEXT_FIELDS

MIN_PREGNANCY_DAYS = 7 * MIN_FEASIBLE_WEEKS
ADMISSION_DAY_KEY = (MOTHER_ID, "admidate")
DELIVERY_KEY = (MOTHER_ID, "delivery_no")
BABY_KEY = (*DELIVERY_KEY, "baby_slot")

_BABY_FIELDS = ("dobbaby", *BABY_TEXT_FIELDS)


def screen_episodes(cleaned_episodes: DataFrame) -> DataFrame:
    """Select the columns needed to build deliveries, with each episode's first exclusion reason, if any."""
    exclusion_reason = (
        F.when(F.isnull("year"), "no_year")
        .when(~is_valid_person_id(MOTHER_ID), "no_mother")
        .when(F.isnull("admidate"), "no_admission_date")
        .when(
            F.isnull("numbaby") | ~F.col("numbaby").isin(*BABY_SLOTS),
            "not_one_to_three_babies",
        )
        .when(~F.expr(ALL_BORN_ALIVE), "not_all_born_alive")
    )
    columns = (
        "source_row",
        *ADMISSION_DAY_KEY,
        "numbaby",
        count_non_null(FIELDS).alias("num_filled_fields"),
    )
    return cleaned_episodes.select(*columns, exclusion_reason.alias("excluded_because"))


def find_deliveries(
    screened_episodes: DataFrame, min_days_apart: int = MIN_PREGNANCY_DAYS
) -> DataFrame:
    """Return one row per delivery, numbered from 1 for each mother, with its ``admidates``.

    The most complete of its ``records`` is kept, with ties broken by lowest ``source_row``. That record supplies
    the number of ``babies``, and ``earlier_babies`` is the running total over the mother's previous deliveries.
    """
    most_complete_record = "min(struct(-num_filled_fields, source_row, numbaby))"
    admission_days = screened_episodes.where("excluded_because IS NULL").groupBy(
        *ADMISSION_DAY_KEY
    )
    admission_days = admission_days.agg(
        F.expr(
            f"struct(admidate, count(*) AS records, {most_complete_record} AS fullest) AS day"
        )
    )
    is_next_pregnancy = f"datediff(days[place].admidate, days[element_at(so_far, -1)].admidate) >= {min_days_apart}"
    delivery_starts = f"""aggregate(sequence(0, size(days) - 1), array(0),
        (so_far, place) -> if(place > 0 AND {is_next_pregnancy}, array_append(so_far, place), so_far))"""
    days_by_delivery = """transform(openings,
        (first, number) -> slice(days, first + 1, coalesce(get(openings, number + 1), size(days)) - first))"""
    prior_deliveries_window = (
        Window.partitionBy(MOTHER_ID)
        .orderBy("delivery_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        admission_days.groupBy(MOTHER_ID)
        .agg(F.sort_array(F.collect_list("day")).alias("days"))
        .withColumn("openings", F.expr(delivery_starts))
        .selectExpr(
            MOTHER_ID, f"posexplode_outer({days_by_delivery}) AS (before, days)"
        )
        .selectExpr(
            MOTHER_ID,
            "before + 1 AS delivery_no",
            "days[0].admidate AS first_admidate",
            "days.admidate AS admidates",
            "aggregate(days.records, 0L, (total, more) -> total + more) AS records",
            "array_min(days.fullest).source_row AS kept_source_row",
            "array_min(days.fullest).numbaby AS babies",
        )
        .withColumn(
            "earlier_babies",
            F.coalesce(F.sum("babies").over(prior_deliveries_window), F.lit(0)),
        )
    )


def with_delivery(screened_episodes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each episode's ``delivery_no`` and ``is_kept`` flag. Both are null when ``excluded_because`` is set."""
    delivery_days = deliveries.select(
        *DELIVERY_KEY, "kept_source_row", F.explode("admidates").alias("admidate")
    )
    eligible_episodes = screened_episodes.where("excluded_because IS NULL")
    joined = salted_join(
        eligible_episodes,
        delivery_days,
        ADMISSION_DAY_KEY,
        like=screened_episodes,
        salt_by=["source_row"],
    )
    return joined.unionByName(
        screened_episodes.where("excluded_because IS NOT NULL"),
        allowMissingColumns=True,
    ).selectExpr(
        "source_row",
        *DELIVERY_KEY,
        "CASE source_row = kept_source_row WHEN true THEN 'Y' WHEN false THEN 'N' END AS is_kept",
        "excluded_because",
    )


def extract_babies(deliveries: DataFrame, cleaned_episodes: DataFrame) -> DataFrame:
    """Unpivot the baby slots of each delivery's retained episode into one row per baby."""
    slot_structs = (
        F.struct(
            F.lit(slot).alias("baby_slot"),
            *(F.col(f"{field}{slot}").alias(field) for field in _BABY_FIELDS),
        )
        for slot in BABY_SLOTS
    )
    retained_rows = deliveries.selectExpr(
        *DELIVERY_KEY, "kept_source_row AS source_row"
    )
    unpivoted = cleaned_episodes.select(
        "source_row", "admidate", "procode", F.inline(F.array(*slot_structs)), "numbaby"
    )
    babies = retained_rows.join(unpivoted.where("baby_slot <= numbaby"), "source_row")
    return babies.select(*BABY_KEY, "source_row", "admidate", "procode", *_BABY_FIELDS)
