"""What the maternity queries return, stated in plain DuckDB SQL. The tests compare the two.

The rules are spelt out here a second time, on purpose, so that they check those in ``checks``.
"""

_SLOTS = (1, 2, 3)
_BABY_TEXT_FIELDS = (
    "biresus",
    "delstat",
    "birorder",
    "birstat",
    "birweit",
    "delmeth",
    "delplace",
    "gestat",
    "sexbaby",
)
_FIELDS = [
    *(
        "description",
        "extract_hes_id",
        "procode",
        "epistart",
        "epiend",
        "epiorder",
        "dob",
        "ethnos",
        "admidate",
    ),
    *("sex", "epitype", "matage", "numbaby"),
    *(f"{field}{slot}" for slot in _SLOTS for field in ("dobbaby", *_BABY_TEXT_FIELDS)),
]
_DATE_FIELDS = [
    field
    for field in _FIELDS
    if field.startswith(("dob", "admidate", "epistart", "epiend"))
]
_TEXT_FIELDS = [
    field
    for field in _FIELDS
    if field.startswith(("description", "extract", "procode", "ethnos", "delmeth"))
]
_INTEGER_FIELDS = [
    field for field in _FIELDS if field not in _DATE_FIELDS + _TEXT_FIELDS
]
_HAS_LINKED_MOTHER = "extract_hes_id <> 'UNLINKED'"


def integer(text: str) -> str:
    """The 32-bit integer that text spells, else null."""
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast(trim({text}, ' ') AS INT), NULL)"


def _recode_field(field: str) -> str:
    if field == "sex":
        return "CASE sex WHEN 'M' THEN '1' WHEN 'F' THEN '2' WHEN 'U' THEN '0' ELSE sex END"
    if field == "epiorder":
        return "if(coalesce(trim(epiorder, ' '), '') = '', '98', epiorder)"
    return f"if({field} = 'X', '9', {field})" if field.startswith("birorder") else field


def _clean_field(field: str) -> str:
    if field in _INTEGER_FIELDS:
        return integer(_recode_field(field))
    return field if field in _DATE_FIELDS else f"nullif(trim({field}, ' '), '')"


_MOTHER_RULES = {
    "year": "ELSE 8",
    "dob": "WHEN year - year(dob) >= 60 THEN 2 ELSE 8",
    "ethnos": """WHEN regexp_full_match(ethnos, '[1-7A-HJ-NPR]') THEN 8 WHEN ethnos IN ('8', 'S') THEN 6
        WHEN ethnos IN ('9', 'Z') THEN 5 WHEN ethnos = 'X' THEN 4 ELSE 1""",
    "admidate": "WHEN year(admidate) <> year THEN 2 ELSE 8",
    "procode": "ELSE 8",
    "sex": "WHEN sex = 2 THEN 8 WHEN sex = 9 THEN 5 WHEN sex = 0 THEN 4 WHEN sex = 1 THEN 2 ELSE 1",
    "epitype": "WHEN epitype BETWEEN 1 AND 6 THEN 8 ELSE 1",
    "epistart": "ELSE 8",
    "epiend": "ELSE 8",
    "epiorder": "WHEN epiorder BETWEEN 1 AND 87 THEN 8 WHEN epiorder = 98 THEN 5 WHEN epiorder = 99 THEN 4 ELSE 1",
    "matage": "WHEN matage IN (0, 110) THEN 1 ELSE 8",
    "numbaby": "WHEN numbaby BETWEEN 1 AND 5 THEN 8 WHEN numbaby = 9 THEN 4 WHEN numbaby = 6 THEN 2 ELSE 1",
}
_BABY_RULES = {
    "dobbaby": "WHEN {0} < admidate THEN 1 ELSE 8",
    "delstat": "WHEN {0} BETWEEN 1 AND 3 THEN 8 WHEN {0} = 8 THEN 6 WHEN {0} = 9 THEN 4 ELSE 1",
    "biresus": "WHEN {0} BETWEEN 1 AND 6 THEN 8 WHEN {0} = 8 THEN 5 WHEN {0} = 9 THEN 4 ELSE 1",
    "birorder": "WHEN {0} BETWEEN 1 AND 7 THEN 8 WHEN {0} = 8 THEN 5 WHEN {0} = 9 THEN 4 ELSE 1",
    "birstat": "WHEN {0} BETWEEN 1 AND 4 THEN 8 WHEN {0} = 9 THEN 4 ELSE 1",
    "birweit": """WHEN {0} BETWEEN 201 AND 4999 OR {0} > 9999 THEN 8 WHEN {0} BETWEEN 0 AND 7000 THEN 2
        WHEN {0} = 9999 THEN 4 ELSE 1""",
    "delmeth": "WHEN regexp_full_match({0}, '[0-8]') THEN 8 WHEN {0} = '9' THEN 6 WHEN {0} = 'X' THEN 4 ELSE 1",
    "delplace": "WHEN {0} BETWEEN 0 AND 7 THEN 8 WHEN {0} = 8 THEN 6 WHEN {0} = 9 THEN 4 ELSE 1",
    "gestat": "WHEN {0} BETWEEN 10 AND 49 THEN 8 WHEN {0} = 99 THEN 4 ELSE 1",
    "sexbaby": "WHEN {0} IN (1, 2) THEN 8 WHEN {0} = 9 THEN 5 WHEN {0} = 0 THEN 4 ELSE 1",
}
# Inclusive limits in grams by weeks of gestation, for boys and then for girls.
_WEIGHT_LIMITS = """[
    MAP {24: [326, 944], 25: [379, 1080], 26: [430, 1207], 42: [2935, 4748], 43: [2976, 4781]},
    MAP {24: [270, 916], 25: [320, 1044], 26: [382, 1208], 42: [2935, 4748], 43: [2909, 4560]}]"""


def _baby_scores(slot_aware: bool) -> dict[str, str]:
    return {
        f"dq_intra_{field}{slot}": f"""CASE
            WHEN numbaby IS NULL THEN {8 if field in ("dobbaby", "birweit") else 1}
            WHEN numbaby < {slot if slot_aware else 1} THEN if({field}{slot} IS NULL, 8, 1)
            WHEN {field}{slot} IS NULL THEN 3 {rule.format(f"{field}{slot}")} END"""
        for slot in _SLOTS
        for field, rule in _BABY_RULES.items()
    }


def _weight_score(slot: int | str, limits: str) -> str:
    return f"""CASE
        WHEN birstat{slot} IS NULL OR gestat{slot} IS NULL OR sexbaby{slot} IS NULL OR birweit{slot} IS NULL THEN 3
        WHEN birstat{slot} NOT BETWEEN 1 AND 4 OR sexbaby{slot} NOT IN (1, 2) OR gestat{slot} > 49 THEN 3
        WHEN birstat{slot} <> 1 THEN 8
        WHEN birweit{slot} > 7000 THEN 7
        WHEN birweit{slot} NOT BETWEEN {limits}[1] AND {limits}[2] THEN 2
        ELSE 8 END"""


def _alias_expressions(expressions: dict[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


_FIELD_SCORES = {
    f"dq_field_{name}": f"CASE WHEN {name} IS NULL THEN 3 {rule} END"
    for name, rule in _MOTHER_RULES.items()
}
_WEIGHT_SCORES = {
    f"dq_intra_realistic_baby_weight{slot}": _weight_score(
        slot, f"{_WEIGHT_LIMITS}[sexbaby{slot}][gestat{slot}]"
    )
    for slot in _SLOTS
}
_INTRA_SCORES = _baby_scores(slot_aware=False) | _WEIGHT_SCORES
_RECORD_SCORES = _FIELD_SCORES | _INTRA_SCORES
_CHECK_WEIGHTS = (
    dict.fromkeys(_FIELD_SCORES, 1)
    | dict.fromkeys(_INTRA_SCORES, 10)
    | {"dq_inter_birth_interval": 100, "dq_inter_is_duplicate": 100}
)
_REWEIGHTED_EXPRESSIONS = {
    name: f"{name} * {weight} * avg({name}) OVER (PARTITION BY year) / 8"
    for name, weight in _CHECK_WEIGHTS.items()
}
_CHECK_NAMES = str(list(_CHECK_WEIGHTS))
_CHECK_SCORES = f"[{', '.join(_CHECK_WEIGHTS)}]"
_BIRTH_INTERVAL = """
    lag(source_row) OVER by_admission AS previous_source_row,
    ((admidate - lag(admidate) OVER by_admission) // 7)::INT AS weeks_between_pregnancies,
    CASE WHEN NOT all_live THEN 8
        WHEN weeks_between_pregnancies < 23 THEN 2
        WHEN weeks_between_pregnancies < 26 THEN 7 ELSE 8 END AS dq_inter_birth_interval"""
_ADMISSION_WINDOW = "by_admission AS (PARTITION BY extract_hes_id ORDER BY admidate NULLS LAST, year, source_row)"


def build_scoring_ctes(source: str = "maternity_episodes") -> str:
    """A WITH clause that names the steps ``cleaned``, ``checked``, ``compared`` and ``scored``."""
    return f"""
WITH cleaned AS (
    SELECT source_row, year, {_recode_field("epiorder")} AS order_text,
        {_alias_expressions({field: _clean_field(field) for field in _FIELDS})}
    FROM {source}),
checked AS (
    SELECT *, {" + ".join(_FIELD_SCORES)} AS field_points, {" + ".join(_INTRA_SCORES)} AS intra_points,
        [{", ".join(_RECORD_SCORES)}] AS record_scores
    FROM (
        SELECT *, {_alias_expressions(_RECORD_SCORES)},
            {" + ".join(f"({field} IS NOT NULL)::INT" for field in _FIELDS)} AS filled,
            coalesce(CASE numbaby WHEN 1 THEN birstat1 = 1 WHEN 2 THEN birstat1 = 1 AND birstat2 = 1
                WHEN 3 THEN birstat1 = 1 AND birstat2 = 1 AND birstat3 = 1 END, false) AS all_live
        FROM cleaned)),
compared AS (
    SELECT *,
        row_number() OVER (PARTITION BY year ORDER BY source_row) AS file_row,
        rank() OVER (ORDER BY extract_hes_id, procode, epistart, epiend, order_text) AS record_family_id,
        count(*) OVER same_key AS family_size,
        min(source_row) OVER same_key AS first_row,
        max(filled) OVER same_key AS max_filled
    FROM checked WHERE year IS NOT NULL
    WINDOW same_key AS (PARTITION BY extract_hes_id, procode, epistart, epiend, order_text)),
scored AS (
    SELECT *, dq_inter_birth_interval + dq_inter_is_duplicate AS inter_points,
        field_points + 10 * intra_points + 100 * inter_points AS total_record_score,
        {" + ".join(_REWEIGHTED_EXPRESSIONS.values())} AS reweighted_score
    FROM (
        SELECT *, {_BIRTH_INTERVAL}, if(family_size > 1, 1, 8) AS dq_inter_is_duplicate
        FROM compared WINDOW {_ADMISSION_WINDOW}))"""


def build_episode_table_queries(source: str) -> dict[str, str]:
    """The four published tables of scoring, each led by what identifies its rows and without the row numbers."""
    flags = "filled, family_size > 1, source_row = first_row, filled = max_filled"
    weighted = _alias_expressions(
        {name: f"{name} * {weight}" for name, weight in _CHECK_WEIGHTS.items()}
    )
    factors = _alias_expressions({name: f"avg({name}) / 8" for name in _CHECK_WEIGHTS})
    selections = {
        "final_maternity_episode_data": f"source_row, year, {', '.join(_FIELDS)}, {flags} FROM compared",
        "fin_dq_data": f"source_row, year, {weighted}, total_record_score FROM scored",
        "fin_dq_data_weighted_with_avg": f"source_row, year, {_alias_expressions(_REWEIGHTED_EXPRESSIONS)}, reweighted_score FROM scored",
        "yearly_dq_check_weights": f"year, {factors} FROM scored GROUP BY year",
    }
    return {
        name: f"{build_scoring_ctes(source)} SELECT {selection}"
        for name, selection in selections.items()
    }


_SCORING_CTES = build_scoring_ctes()
_LONG_SCORES = f"""{_SCORING_CTES},
long_scores AS (SELECT source_row, year, procode, unnest({_CHECK_NAMES}) AS check_name, unnest({_CHECK_SCORES}) AS score
    FROM scored)"""

CLEANED_EPISODES = f"{_SCORING_CTES} SELECT year, file_row, source_row, {', '.join(_FIELDS)} FROM compared"

DUPLICATE_FLAGS = f"""{_SCORING_CTES}
SELECT year, file_row, source_row, record_family_id, filled AS num_filled_fields,
    if(family_size > 1, 'Y', 'N') AS is_duplicate,
    if(source_row = first_row, 'Y', 'N') AS keep_first_duplicate,
    if(filled = max_filled, 'Y', 'N') AS keep_max_filled_duplicate
FROM compared
"""

FIELD_SCORES = f"{_SCORING_CTES} SELECT source_row, {_alias_expressions(_FIELD_SCORES)} FROM cleaned"
BABY_SCORES = f"{_SCORING_CTES} SELECT source_row, {_alias_expressions(_baby_scores(slot_aware=False))} FROM cleaned"
SLOT_AWARE_BABY_SCORES = f"{_SCORING_CTES} SELECT source_row, {_alias_expressions(_baby_scores(slot_aware=True))} FROM cleaned"
BIRTH_WEIGHT_SCORES = f"{_SCORING_CTES} SELECT source_row, {_alias_expressions(_WEIGHT_SCORES)} FROM cleaned"

INTER_RECORD_SCORES = f"""{_SCORING_CTES}
SELECT source_row, weeks_between_pregnancies, dq_inter_birth_interval, dq_inter_is_duplicate FROM scored
"""

DEDUPLICATED_INTERVALS = f"""{_SCORING_CTES}
SELECT source_row, {_BIRTH_INTERVAL} FROM compared WHERE source_row = first_row WINDOW {_ADMISSION_WINDOW}
"""

WEIGHTED_SCORES = f"""{_SCORING_CTES}
SELECT year, file_row, {_alias_expressions({name: f"{name} * {weight}" for name, weight in _CHECK_WEIGHTS.items()})}, total_record_score
FROM scored
"""

REWEIGHTED_SCORES = f"""{_SCORING_CTES}
SELECT year, file_row, {_alias_expressions(_REWEIGHTED_EXPRESSIONS)}, reweighted_score AS total_record_score FROM scored
"""

YEARLY_FACTORS = f"""{_SCORING_CTES}
SELECT year, {_alias_expressions({"dq_avg_" + name.split("_", 2)[2]: f"avg({name}) / 8" for name in _CHECK_WEIGHTS})}
FROM scored GROUP BY year
"""

CAST_FAILURES = f"""
SELECT field_name, raw_value, count(*) AS occurrences, min(source_row) AS first_source_row
FROM (
    SELECT source_row, unnest({_INTEGER_FIELDS}) AS field_name, unnest([{", ".join(_INTEGER_FIELDS)}]) AS raw_value,
        unnest([{", ".join(map(_clean_field, _INTEGER_FIELDS))}]) AS number
    FROM maternity_episodes)
WHERE trim(raw_value, ' ') <> '' AND number IS NULL
GROUP BY ALL
"""

FIELD_COMPLETENESS = f"""
SELECT year, field_name, count(*) AS records,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = '') AS blank_count,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    count(nullif(value, '')) / count(*) AS filled_share
FROM (
    SELECT year, unnest({_FIELDS}) AS field_name,
        trim(unnest([{", ".join(f"{field}::VARCHAR" for field in _FIELDS)}]), ' ') AS value
    FROM maternity_episodes)
GROUP BY year, field_name
"""

SCHEME_RANKS = f"""{_SCORING_CTES},
totals AS (
    SELECT source_row, scheme, year, field_points + intra * intra_points + inter * inter_points AS total_record_score
    FROM scored, (VALUES ('1_10_100', 10, 100), ('1_5_10', 5, 10), ('1_1_1', 1, 1)) AS schemes(scheme, intra, inter))
SELECT *, year_rank - max(year_rank) FILTER (scheme = '1_10_100') OVER (PARTITION BY source_row) AS rank_shift
FROM (SELECT *, rank() OVER (PARTITION BY scheme, year ORDER BY total_record_score DESC) AS year_rank FROM totals)
"""

CHARTED_WEIGHT_SCORES = f"""{_SCORING_CTES},
babies AS (
    SELECT source_row, unnest([1, 2, 3]) AS baby,
        unnest([birstat1, birstat2, birstat3]) AS birstat, unnest([gestat1, gestat2, gestat3]) AS gestat,
        unnest([sexbaby1, sexbaby2, sexbaby3]) AS sexbaby, unnest([birweit1, birweit2, birweit3]) AS birweit
    FROM cleaned)
SELECT source_row, baby, birweit, min_grams, max_grams, {_weight_score("", "[min_grams, max_grams]")} AS score
FROM babies LEFT JOIN birth_weight_limits USING (sexbaby, gestat)
WHERE coalesce(birstat, gestat, sexbaby, birweit) IS NOT NULL
"""

SITE_RULE_SCORES = f"""
WITH cells AS (
    SELECT source_row, unnest({_TEXT_FIELDS + _INTEGER_FIELDS}) AS field_name,
        nullif(trim(unnest([{", ".join(_TEXT_FIELDS + _INTEGER_FIELDS)}]), ' '), '') AS value
    FROM maternity_episodes),
tried AS (
    SELECT *, value IS NOT NULL AND if(
        match_text IS NULL,
        {integer("value")} BETWEEN coalesce(min_value, -2147483648) AND coalesce(max_value, 2147483647),
        value = match_text) AS matches
    FROM cells JOIN check_rules USING (field_name))
SELECT source_row, field_name, min(rule_id) FILTER (matches) AS rule_id,
    coalesce(arg_min(score, tried.rule_id) FILTER (matches), if(value IS NULL, 3, 1)) AS score
FROM tried GROUP BY source_row, field_name, value
"""

MOTHER_CONSISTENCY = f"""{_SCORING_CTES}
SELECT source_row, lag(source_row) OVER in_time AS previous_source_row,
    coalesce(dob <> lag(dob) OVER in_time, false) AS dob_changed,
    coalesce(ethnos <> lag(ethnos) OVER in_time, false) AS ethnos_changed,
    coalesce(matage < lag(matage) OVER in_time, false) AS age_fell,
    coalesce(epistart < lag(epiend) OVER in_time, false) AS stays_overlap
FROM cleaned WHERE {_HAS_LINKED_MOTHER} AND admidate IS NOT NULL
WINDOW in_time AS (PARTITION BY extract_hes_id ORDER BY admidate, source_row)
QUALIFY previous_source_row IS NOT NULL
"""

ETHNIC_CROSSWALK = f"""{_SCORING_CTES},
recorded AS (SELECT DISTINCT extract_hes_id, ethnos FROM cleaned WHERE {_HAS_LINKED_MOTHER})
SELECT digit.ethnos AS old_code, letter.ethnos AS new_code, count(*) AS mothers,
    mothers / sum(mothers) OVER (PARTITION BY old_code) AS share,
    row_number() OVER (PARTITION BY old_code ORDER BY mothers DESC, new_code) = 1 AS is_best
FROM recorded AS digit JOIN recorded AS letter USING (extract_hes_id)
WHERE regexp_full_match(digit.ethnos, '[1-9]') AND regexp_full_match(letter.ethnos, '[A-HJ-NPRSZ]')
GROUP BY old_code, new_code
"""

SCORE_DISTRIBUTION = f"""{_LONG_SCORES}
SELECT year, check_name, split_part(check_name, '_', 2) AS check_level, score, count(*) AS records,
    records / sum(records) OVER (PARTITION BY year, check_name) AS share
FROM long_scores GROUP BY year, check_name, score
"""

LEAGUE_TABLE = f"""{_SCORING_CTES},
means AS (
    SELECT year, procode, count(*) AS records, sum(total_record_score)::DOUBLE / count(*) AS mean_score,
        median(total_record_score) AS median_score
    FROM scored GROUP BY year, procode)
SELECT this.*, rank() OVER (PARTITION BY this.year ORDER BY this.mean_score DESC)::INT AS provider_rank,
    this.mean_score - earlier.mean_score AS mean_change
FROM means AS this LEFT JOIN means AS earlier
    ON earlier.procode IS NOT DISTINCT FROM this.procode AND earlier.year = this.year::BIGINT - 1
"""

WEAK_CHECKS = f"""{_LONG_SCORES},
overall AS (
    SELECT check_name, avg(score) AS overall_mean, if(min(score) < max(score), stddev_pop(score), NULL) AS deviation
    FROM long_scores GROUP BY check_name)
SELECT procode, check_name, count(*) AS records, avg(score) AS provider_mean, overall_mean,
    (provider_mean - overall_mean) * sqrt(records) / deviation AS z_score, coalesce(z_score < -3, false) AS is_weak
FROM long_scores JOIN overall USING (check_name)
GROUP BY procode, check_name, overall_mean, deviation
"""

WORST_RECORDS = f"""{_LONG_SCORES},
failures AS (
    SELECT source_row,
        coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (score <= 2), '') AS failed_checks
    FROM long_scores GROUP BY source_row)
SELECT procode, year,
    row_number() OVER (PARTITION BY procode, year ORDER BY total_record_score, source_row)::INT AS review_rank,
    source_row, total_record_score, failed_checks
FROM scored JOIN failures USING (source_row)
QUALIFY review_rank <= 10
"""

BEST_SCORING_DUPLICATES = f"""{_SCORING_CTES}
SELECT first_row AS first_source_row, family_size, source_row AS best_source_row,
    field_points + 10 * intra_points AS best_score,
    best_score - first_value(best_score) OVER (PARTITION BY first_row ORDER BY source_row) AS gain
FROM compared WHERE family_size > 1
QUALIFY row_number() OVER (PARTITION BY first_row ORDER BY best_score DESC, source_row) = 1
"""

RESEARCH_OUTCOMES = f"""{_SCORING_CTES}
SELECT source_row, year,
    CASE WHEN source_row > first_row THEN 'duplicate' WHEN 1 IN record_scores THEN 'illegal'
        WHEN 2 IN record_scores THEN 'infeasible' ELSE 'kept' END AS outcome
FROM compared
UNION ALL SELECT source_row, year, 'no_year' FROM cleaned WHERE year IS NULL
"""

SCORECARD = f"""{_SCORING_CTES},
quality AS (
    SELECT procode AS provider, year, count(*) AS episodes, avg(total_record_score) AS mean_score,
        avg((family_size > 1)::INT) AS duplicate_share
    FROM scored GROUP BY ALL),
coding AS (
    SELECT trim(healthcare_provider, ' ') AS provider, year, count(*) AS records,
        avg(list_count([diag_01, diag_02, diag_03])) AS mean_diagnoses,
        avg((coalesce(oper_01, oper_02) IS NOT NULL)::INT) AS operation_share
    FROM patient_records GROUP BY ALL)
SELECT provider, year, area, coalesce(episodes, 0) AS maternity_records, mean_score, duplicate_share,
    coalesce(records, 0) AS coded_records, mean_diagnoses, operation_share
FROM quality FULL JOIN coding USING (provider, year) LEFT JOIN providers ON healthcare_provider = provider
WHERE provider <> '' AND year IS NOT NULL
"""

TRIMMED_WEIGHT_LIMITS = f"""
WITH RECURSIVE births AS ({_SCORING_CTES}
    SELECT sexbaby1 AS sexbaby, gestat1 AS gestat, list(birweit1::HUGEINT) AS weights FROM cleaned
    WHERE numbaby = 1 AND birstat1 = 1 AND sexbaby1 IN (1, 2) AND gestat1 BETWEEN 10 AND 49
        AND birweit1 BETWEEN 1 AND 9998
    GROUP BY ALL),
trimmed AS (
    SELECT sexbaby, gestat, len(weights) AS births, 0 AS rounds, weights FROM births
    UNION ALL
    SELECT sexbaby, gestat, births, rounds + 1, remaining
    FROM (
        SELECT *, [w FOR w IN weights IF (n * w - s) * (n * w - s) <= 9 * (n * q - s * s)] AS remaining
        FROM (
            SELECT *, len(weights) AS n, list_sum(weights) AS s, list_sum([w * w FOR w IN weights]) AS q
            FROM trimmed))
    WHERE len(remaining) < n)
SELECT sexbaby, gestat, births, rounds, len(weights) AS kept, list_avg(weights) AS mean_grams,
    list_min(weights)::INT AS min_grams, list_max(weights)::INT AS max_grams
FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY sexbaby, gestat)
"""

_SPARE_OR_WEIGHT_SCORE = (
    "if(numbaby < {0} AND birweit{0} IS NULL, 8, dq_intra_realistic_baby_weight{0})"
)
_REFINED_INTRA_SCORES = [
    *_baby_scores(slot_aware=True).values(),
    *map(_SPARE_OR_WEIGHT_SCORE.format, _SLOTS),
]

REFINED_SCORES = f"""{_SCORING_CTES}
SELECT source_row, year, field_points AS field_score, 10 * ({" + ".join(_REFINED_INTRA_SCORES)}) AS intra_score,
    100 * (coalesce(dq_inter_birth_interval, 8) + if(family_size > 1, 1, 8)) AS inter_score,
    field_score + intra_score + inter_score AS total_record_score
FROM compared LEFT JOIN ({DEDUPLICATED_INTERVALS}) USING (source_row)
"""

CROSS_FIELD_SCORES = f"""{_SCORING_CTES}
SELECT source_row,
    CASE WHEN years_off IS NULL THEN 3 WHEN years_off = 0 THEN 8 WHEN years_off = 1 THEN 7 ELSE 2 END
        AS dq_intra_stated_age,
    CASE admidate <= epistart AND epistart <= epiend WHEN true THEN 8 WHEN false THEN 1 ELSE 3 END
        AS dq_intra_stay_dates,
    CASE WHEN greatest(dobbaby1, dobbaby2, dobbaby3) > epiend THEN 2
        WHEN least(dobbaby1, dobbaby2, dobbaby3) < least(admidate, epistart) THEN 2
        WHEN dobbaby1 <= epiend AND (dobbaby1 >= admidate OR dobbaby1 >= epistart) THEN 8 ELSE 3 END
        AS dq_intra_born_during_stay,
    CASE WHEN numbaby IS NULL THEN 3 WHEN numbaby = 9 THEN 4 WHEN least(numbaby, 3) = slots_used THEN 8 ELSE 1 END
        AS dq_intra_baby_count
FROM (
    SELECT *,
        abs(matage - floor((strftime(admidate, '%Y%m%d')::INT - strftime(dob, '%Y%m%d')::INT) / 10000)) AS years_off,
        list_count([{", ".join(f"coalesce(birstat{slot}, birweit{slot}, gestat{slot})" for slot in _SLOTS)}])
            AS slots_used
    FROM cleaned)
"""

WEIGHT_ROUNDING = f"""{_SCORING_CTES},
counts AS (
    SELECT procode, count(*) AS weights, count(*) FILTER (grams % 100 = 0) AS rounded
    FROM (SELECT procode, unnest([birweit1, birweit2, birweit3]) AS grams FROM cleaned)
    WHERE grams BETWEEN 201 AND 7000 GROUP BY procode),
everyone AS (SELECT sum(weights) AS n, sum(rounded) AS k, k / n AS p FROM counts)
SELECT counts.*, rounded / weights AS rounded_share, (k - rounded) / nullif(n - weights, 0) AS share_elsewhere,
    (rounded_share - share_elsewhere) * sqrt(weights * (n - weights) / nullif(n * p * (1 - p), 0)) AS z_score
FROM counts, everyone
"""

_CHECKED_FIELDS = {
    name: name.split("_", 2)[2]
    for name in _FIELD_SCORES | _baby_scores(slot_aware=False)
}
FAILED_VALUES = f"""{_SCORING_CTES}
SELECT procode, check_name, value, score, count(*) AS episodes, min(source_row) AS first_source_row
FROM (
    SELECT procode, source_row, unnest({list(_CHECKED_FIELDS)}) AS check_name,
        unnest([{", ".join(f"{field}::VARCHAR" for field in _CHECKED_FIELDS.values())}]) AS value,
        unnest([{", ".join(_CHECKED_FIELDS)}]) AS score
    FROM checked WHERE year IS NOT NULL)
WHERE score <= 2 GROUP BY ALL
"""

_DELIVERY_CTES = f"""{_SCORING_CTES.replace("WITH", "WITH RECURSIVE", 1)},
births AS (FROM checked WHERE year IS NOT NULL AND {_HAS_LINKED_MOTHER} AND admidate IS NOT NULL AND all_live),
openings AS (
    SELECT extract_hes_id, 1 AS delivery_no, min(admidate) AS first_admidate FROM births GROUP BY ALL
    UNION ALL
    SELECT extract_hes_id, delivery_no + 1, min(admidate) FROM openings JOIN births USING (extract_hes_id)
    WHERE admidate - first_admidate >= 161 GROUP BY extract_hes_id, delivery_no),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY extract_hes_id, delivery_no ORDER BY filled DESC, source_row) = 1 AS kept
    FROM openings JOIN births USING (extract_hes_id) WHERE admidate - first_admidate BETWEEN 0 AND 160)"""

DELIVERIES = f"""{_DELIVERY_CTES}
SELECT *, (sum(babies) OVER (PARTITION BY extract_hes_id ORDER BY delivery_no) - babies)::BIGINT AS earlier_babies
FROM (
    SELECT extract_hes_id, delivery_no, first_admidate, count(*) AS records,
        min(source_row) FILTER (kept) AS kept_source_row, min(numbaby) FILTER (kept) AS babies
    FROM placed GROUP BY ALL)
"""

EPISODE_DELIVERIES = f"""{_DELIVERY_CTES}
SELECT source_row, delivery_no, CASE WHEN kept THEN 'Y' WHEN NOT kept THEN 'N' END AS is_kept
FROM maternity_episodes LEFT JOIN placed USING (source_row)
"""

LIVE_BIRTHS = f"""{_DELIVERY_CTES}
SELECT extract_hes_id, delivery_no, baby_slot, source_row, admidate, procode,
    {_alias_expressions({field: f"[{field}1, {field}2, {field}3][baby_slot]" for field in ("dobbaby", *_BABY_TEXT_FIELDS)})}
FROM placed JOIN (VALUES (1), (2), (3)) AS slots(baby_slot) ON kept AND baby_slot <= numbaby
"""
