"""Cleaning, row numbering and duplicate flagging for raw maternity episodes."""

from dataclasses import replace

from pyspark.sql import DataFrame

from episift.duplicates.families import FamilyRule, flag_duplicates
from episift.functions.text import default_if_blank
from episift.operators import slices
from episift.operators.cleaning import CleaningSpec, clean_columns
from episift.sources.schemas import BABY_SLOTS, BABY_TEXT_FIELDS

MOTHER_ID = "extract_hes_id"
EPISODE_KEY = ("year", "file_row")


def baby_slot_columns(*fields: str) -> tuple[str, ...]:
    """Return the column names for the given baby fields, ordered by slot."""
    return tuple(f"{field}{slot}" for slot in BABY_SLOTS for field in fields)


# The 43 episode fields other than year, in output column order.
IDENTIFYING_FIELDS = (
    "description",
    MOTHER_ID,
    "procode",
    "epistart",
    "epiend",
    "epiorder",
)
CLINICAL_FIELDS = (
    *("dob", "ethnos", "admidate", "sex", "epitype", "matage", "numbaby"),
    *baby_slot_columns("dobbaby", *BABY_TEXT_FIELDS),
)
FIELDS = IDENTIFYING_FIELDS + CLINICAL_FIELDS

# A missing episode order defaults to 98 (not applicable). Letter codes for sex and unknown birth order map to digits.
CLEANING_SPEC = CleaningSpec(
    text=("description", MOTHER_ID, "procode", "ethnos", *baby_slot_columns("delmeth")),
    integers=(
        *("sex", "epitype", "epiorder", "matage", "numbaby"),
        *baby_slot_columns(
            *(field for field in BABY_TEXT_FIELDS if field != "delmeth")
        ),
    ),
    defaults={"epiorder": "98"},
    recodes={"sex": {"M": "1", "F": "2", "U": "0"}}
    | {field: {"X": "9"} for field in baby_slot_columns("birorder")},
)

# Duplicates are matched across years, using the episode order as a string, so '1' and '01' are distinct.
FAMILY_RULE = FamilyRule(
    (MOTHER_ID, "procode", "epistart", "epiend", "epiorder_text"), "source_row", FIELDS
)


def filter_known_year(episodes: DataFrame) -> DataFrame:
    """Return episodes with a reporting year. Those without one cannot be keyed and are never compared."""
    return episodes.where("year IS NOT NULL")


def filter_missing_year(episodes: DataFrame) -> DataFrame:
    """Return episodes with a null year, which :func:`filter_known_year` excludes."""
    return episodes.where("year IS NULL")


def with_file_row(
    episodes: DataFrame, load_order: str = "source_row", like: DataFrame | None = None
) -> DataFrame:
    """Add ``file_row``, a 1-based row number within each year, in load order.

    If ``episodes`` is expensive to compute, pass an upstream DataFrame with the same rows as ``like``.
    """
    return slices.with_row_number(episodes, ["year"], [load_order], "file_row", like)


def clean_episodes(episodes: DataFrame) -> DataFrame:
    """Trim, recode and cast every field, keeping ``epiorder_text`` for the deduplication key. Supports streaming."""
    epiorder_text = default_if_blank("epiorder", CLEANING_SPEC.defaults["epiorder"])
    return clean_columns(
        episodes.withColumn("epiorder_text", epiorder_text), CLEANING_SPEC
    )


def flag_duplicate_episodes(
    cleaned_df: DataFrame, collation: str | None = None
) -> DataFrame:
    """Add the duplicate family ID, populated field count and three duplicate flags to each cleaned episode."""
    return flag_duplicates(
        cleaned_df, replace(FAMILY_RULE, collation=collation), with_family_id=True
    ).withColumnsRenamed(
        {
            "filled_fields": "num_filled_fields",
            "is_first": "keep_first_duplicate",
            "is_most_filled": "keep_max_filled_duplicate",
        }
    )
