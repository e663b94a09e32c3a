"""The 47 data quality checks for cleaned maternity episodes: 12 field-level, 33 intra-record and 2 inter-record."""

from collections.abc import Mapping
from dataclasses import replace

from episift.operators.checks import (
    Case,
    Check,
    Score,
    Values,
    is_in_sql,
    inclusive_range,
    value_cases,
)
from episift.sources.schemas import BABY_SLOTS

Scale = Mapping[Values, Score]

# Value-to-score mappings for the mother's coded fields. Unlisted values score as illegal.
MOTHER_SCALES: dict[str, Scale] = {
    "ethnos": {
        tuple("1234567ABCDEFGHJKLMNPR"): Score.VALID,
        ("8", "S"): Score.OTHER,
        ("9", "Z"): Score.NOT_SPECIFIED,
        "X": Score.UNKNOWN,
    },
    "sex": {
        0: Score.UNKNOWN,
        1: Score.INFEASIBLE,
        2: Score.VALID,
        9: Score.NOT_SPECIFIED,
    },
    "epitype": {inclusive_range(1, 6): Score.VALID},
    "epiorder": {
        inclusive_range(1, 87): Score.VALID,
        98: Score.NOT_SPECIFIED,
        99: Score.UNKNOWN,
    },
    "numbaby": {
        inclusive_range(1, 5): Score.VALID,
        6: Score.INFEASIBLE,
        9: Score.UNKNOWN,
    },
}

# Value-to-score mappings for each baby's fields. Birth weights are in grams; values above 9999 score as valid.
BABY_SCALES: dict[str, Scale] = {
    "delstat": {inclusive_range(1, 3): Score.VALID, 8: Score.OTHER, 9: Score.UNKNOWN},
    "biresus": {
        inclusive_range(1, 6): Score.VALID,
        8: Score.NOT_SPECIFIED,
        9: Score.UNKNOWN,
    },
    "birorder": {
        inclusive_range(1, 7): Score.VALID,
        8: Score.NOT_SPECIFIED,
        9: Score.UNKNOWN,
    },
    "birstat": {inclusive_range(1, 4): Score.VALID, 9: Score.UNKNOWN},
    "birweit": {
        inclusive_range(0, 200): Score.INFEASIBLE,
        inclusive_range(201, 4999): Score.VALID,
        inclusive_range(5000, 7000): Score.INFEASIBLE,
        9999: Score.UNKNOWN,
        inclusive_range(10_000, 2**31 - 1): Score.VALID,
    },
    "delmeth": {tuple("012345678"): Score.VALID, "9": Score.OTHER, "X": Score.UNKNOWN},
    "delplace": {inclusive_range(0, 7): Score.VALID, 8: Score.OTHER, 9: Score.UNKNOWN},
    "gestat": {inclusive_range(10, 49): Score.VALID, 99: Score.UNKNOWN},
    "sexbaby": {0: Score.UNKNOWN, (1, 2): Score.VALID, 9: Score.NOT_SPECIFIED},
}

# Plausible live birth weight ranges in grams (inclusive), keyed by the baby's sex and weeks of gestation.
WEIGHT_LIMITS = {
    (1, 24): (326, 944),
    (1, 25): (379, 1080),
    (1, 26): (430, 1207),
    (1, 42): (2935, 4748),
    (1, 43): (2976, 4781),
    (2, 24): (270, 916),
    (2, 25): (320, 1044),
    (2, 26): (382, 1208),
    (2, 42): (2935, 4748),
    (2, 43): (2909, 4560),
}

# Thresholds for the remaining checks.
INFEASIBLE_MOTHER_AGE = 60
ILLEGAL_REPORTED_AGES = (0, 110)
MAX_PLAUSIBLE_GRAMS = 7000
MIN_FEASIBLE_WEEKS = 23
MAX_DOUBTFUL_WEEKS = 25


def _field_check(field: str, *cases: Case, otherwise: Score = Score.VALID) -> Check:
    return Check(field, "field", ((f"{field} IS NULL", Score.BLANK), *cases), otherwise)


def _coded_field_check(field: str) -> Check:
    return _field_check(
        field, *value_cases(field, MOTHER_SCALES[field]), otherwise=Score.ILLEGAL
    )


FIELD_CHECKS = (
    _field_check("year"),
    _field_check(
        "dob", (f"year >= year(dob) + {INFEASIBLE_MOTHER_AGE}", Score.INFEASIBLE)
    ),
    _coded_field_check("ethnos"),
    _field_check("admidate", ("year <> year(admidate)", Score.INFEASIBLE)),
    _field_check("procode"),
    _coded_field_check("sex"),
    _coded_field_check("epitype"),
    _field_check("epistart"),
    _field_check("epiend"),
    _coded_field_check("epiorder"),
    _field_check("matage", (is_in_sql("matage", ILLEGAL_REPORTED_AGES), Score.ILLEGAL)),
    _coded_field_check("numbaby"),
)


def baby_checks(slot_aware: bool = False) -> tuple[Check, ...]:
    """Build ten checks per baby slot, each validating a field against the reported number of babies.

    The standard checks expect all three slots to be populated whenever there is at least one baby, so
    the unused slots of a singleton birth score as blank. With ``slot_aware``, slots beyond the number
    of babies are expected to be null instead.
    """

    def build_check(
        column: str, min_babies: int, cases: list[Case], missing_count_score: Score
    ) -> Check:
        presence_cases = [
            ("numbaby IS NULL", missing_count_score),
            (f"numbaby < {min_babies} AND {column} IS NULL", Score.VALID),
            (f"numbaby < {min_babies}", Score.ILLEGAL),
            (f"{column} IS NULL", Score.BLANK),
        ]
        return Check(column, "intra", (*presence_cases, *cases), Score.ILLEGAL)

    checks = []
    for slot in BABY_SLOTS:
        min_babies = slot if slot_aware else 1
        born_after_admission = (
            f"admidate IS NULL OR dobbaby{slot} >= admidate",
            Score.VALID,
        )
        # When numbaby is null, birth dates and weights score as valid and coded fields as illegal.
        checks.append(
            build_check(
                f"dobbaby{slot}", min_babies, [born_after_admission], Score.VALID
            )
        )
        for field, scale in BABY_SCALES.items():
            missing_count_score = Score.VALID if field == "birweit" else Score.ILLEGAL
            checks.append(
                build_check(
                    f"{field}{slot}",
                    min_babies,
                    value_cases(f"{field}{slot}", scale),
                    missing_count_score,
                )
            )
    return tuple(checks)


def weight_check(out_of_range_sql: str, slot: int | str = "") -> Check:
    """Build a plausibility check for live birth weight from a SQL condition that matches out-of-range weights."""
    has_valid_inputs = (
        f"birstat{slot} BETWEEN 1 AND 4 AND sexbaby{slot} IN (1, 2) AND gestat{slot} <= 49"
        f" AND birweit{slot} IS NOT NULL"
    )
    cases = (
        (f"({has_valid_inputs}) IS NOT TRUE", Score.BLANK),
        (
            f"birstat{slot} = 1 AND birweit{slot} > {MAX_PLAUSIBLE_GRAMS}",
            Score.DOUBTFUL,
        ),
        (f"birstat{slot} = 1 AND ({out_of_range_sql})", Score.INFEASIBLE),
    )
    return Check(f"realistic_baby_weight{slot}", "intra", cases)


def weight_checks(slot_aware: bool = False) -> tuple[Check, ...]:
    """Build one weight check per slot from the built-in limits. With ``slot_aware``, unused slots may be null."""

    def build_check(slot: int) -> Check:
        when_clauses = (
            f"WHEN gestat{slot} = {weeks} AND sexbaby{slot} = {sex}"
            f" THEN birweit{slot} < {min_grams} OR birweit{slot} > {max_grams}"
            for (sex, weeks), (min_grams, max_grams) in WEIGHT_LIMITS.items()
        )
        base_check = weight_check(f"CASE {' '.join(when_clauses)} END", slot)
        unused_slot_case = (f"numbaby < {slot} AND birweit{slot} IS NULL", Score.VALID)
        return (
            replace(base_check, cases=(unused_slot_case, *base_check.cases))
            if slot_aware
            else base_check
        )

    return tuple(map(build_check, BABY_SLOTS))


def record_checks(slot_aware: bool = False) -> tuple[Check, ...]:
    """Return the 45 row-level checks, which do not depend on other episodes."""
    return FIELD_CHECKS + baby_checks(slot_aware) + weight_checks(slot_aware)


def _combine_slot_terms(operator: str, template: str) -> str:
    return f" {operator} ".join(f"({template.format(slot)})" for slot in BABY_SLOTS)


# True if the episode has one to three babies and all were born alive.
_EACH_BABY_ALIVE = _combine_slot_terms("AND", "numbaby < {0} OR birstat{0} = 1")
ALL_BORN_ALIVE = f"({is_in_sql('numbaby', BABY_SLOTS)} AND {_EACH_BABY_ALIVE}) IS TRUE"

BIRTH_INTERVAL = Check(
    "birth_interval",
    "inter",
    (
        (
            f"all_born_alive AND weeks_between_pregnancies < {MIN_FEASIBLE_WEEKS}",
            Score.INFEASIBLE,
        ),
        (
            f"all_born_alive AND weeks_between_pregnancies <= {MAX_DOUBTFUL_WEEKS}",
            Score.DOUBTFUL,
        ),
    ),
)
IS_DUPLICATE = Check("is_duplicate", "inter", (("is_duplicate = 'Y'", Score.ILLEGAL),))

RECORD_CHECKS = record_checks()
INTER_CHECKS = (BIRTH_INTERVAL, IS_DUPLICATE)
ALL_CHECKS = RECORD_CHECKS + INTER_CHECKS

_AGE_AT_ADMISSION = "(year(admidate) - year(dob) - int((month(admidate), day(admidate)) < (month(dob), day(dob))))"
_SLOTS_USED = _combine_slot_terms(
    "+", "int(coalesce(birstat{0}, birweit{0}, gestat{0}) IS NOT NULL)"
)

# Consistency checks across individually valid fields. Not part of the standard 47, but can be added to a Scoring.
CROSS_FIELD_CHECKS = (
    Check(
        "stated_age",
        "intra",
        (
            ("matage IS NULL OR dob IS NULL OR admidate IS NULL", Score.BLANK),
            (f"matage = {_AGE_AT_ADMISSION}", Score.VALID),
            (f"abs(bigint(matage) - {_AGE_AT_ADMISSION}) = 1", Score.DOUBTFUL),
        ),
        Score.INFEASIBLE,
    ),
    Check(
        "stay_dates",
        "intra",
        (
            ("epiend < epistart OR epistart < admidate", Score.ILLEGAL),
            ("admidate IS NULL OR epistart IS NULL OR epiend IS NULL", Score.BLANK),
        ),
    ),
    Check(
        "born_during_stay",
        "intra",
        (
            (
                _combine_slot_terms(
                    "OR", "dobbaby{0} NOT BETWEEN least(admidate, epistart) AND epiend"
                ),
                Score.INFEASIBLE,
            ),
            (
                "dobbaby1 IS NULL OR least(admidate, epistart) IS NULL OR epiend IS NULL",
                Score.BLANK,
            ),
        ),
    ),
    Check(
        "baby_count",
        "intra",
        (
            ("numbaby IS NULL", Score.BLANK),
            ("numbaby = 9", Score.UNKNOWN),
            (f"least(numbaby, {len(BABY_SLOTS)}) <> {_SLOTS_USED}", Score.ILLEGAL),
        ),
    ),
)
