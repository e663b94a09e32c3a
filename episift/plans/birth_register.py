"""The job that builds a register of live births from maternity episodes."""

from pyspark.sql import DataFrame

from episift.maternity import births
from episift.maternity.episodes import clean_episodes
from episift.operators.keys import assert_unique_key
from episift.operators.skew import write_and_detect_hot_keys
from episift.plans.concurrency import in_background
from episift.sources.output import OutputFolder, Tables
from episift.sources.schemas import TABLES, assert_has_columns

REGISTER = "live_births"
DELIVERIES = "deliveries"
EPISODE_OUTCOMES = "episode_deliveries"


def run_birth_register(
    episodes: DataFrame,
    output_dir: str,
    min_days_apart: int = births.MIN_PREGNANCY_DAYS,
) -> Tables:
    """Build the live birth register, deduplicating births across episodes and providers. Writes:

    - ``deliveries``: each mother's deliveries, with start dates at least ``min_days_apart`` days apart
    - ``live_births``: one row per baby; nothing is committed unless (mother, delivery, slot) is a valid primary key
    - ``episode_deliveries``: each input row's delivery and whether the row is retained, or why it has no delivery
    """
    assert_has_columns(episodes.schema, TABLES["maternity_episodes"])
    spark = episodes.sparkSession
    cleaned = clean_episodes(episodes)
    output = OutputFolder(spark, output_dir)
    with output.update() as txn, in_background(spark) as submit:
        screened = write_and_detect_hot_keys(
            births.screen_episodes(cleaned), births.ADMISSION_DAY_KEY
        )
        deliveries = txn.replace(
            DELIVERIES, births.find_deliveries(screened, min_days_apart)
        )
        submit(
            txn.replace, EPISODE_OUTCOMES, births.with_delivery(screened, deliveries)
        )
        assert_unique_key(
            txn.replace(REGISTER, births.extract_babies(deliveries, cleaned)),
            births.BABY_KEY,
            REGISTER,
        )
    return output.tables()
