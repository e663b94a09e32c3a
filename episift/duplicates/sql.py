"""What the duplicate queries return, stated in plain DuckDB SQL. The tests compare the two."""

from itertools import combinations

_KEY = "patient_id, dob, epistart, epiend"
_FIELDS = f"{_KEY}, sex, ethnicity, diag_01, diag_02, diag_03"
_NON_NULL_COUNT = " + ".join(
    f"({field} IS NOT NULL)::INT" for field in _FIELDS.split(", ")
)
_KEY_HAS_NULL = (
    "(patient_id IS NULL OR dob IS NULL OR epistart IS NULL OR epiend IS NULL)"
)
_HAS_VALID_PATIENT_ID = "patient_id NOT IN ('', 'UNLINKED')"


def build_flagged_subquery(source: str = "health_records") -> str:
    """A subquery that adds family facts and flags to health records."""
    return f"""(
        SELECT *,
            if(record_id = first_id, 'Y', 'N') AS is_first,
            if(filled = max_filled, 'Y', 'N') AS is_most_filled
        FROM (
            SELECT *,
                rank() OVER (ORDER BY {_KEY}) AS record_family_id,
                count(*) OVER same_key AS family_size,
                min(record_id) OVER same_key AS first_id,
                max(filled) OVER same_key AS max_filled
            FROM (SELECT *, {_NON_NULL_COUNT} AS filled FROM {source})
            WINDOW same_key AS (PARTITION BY {_KEY})))"""


FLAGGED_RECORDS = f"SELECT record_id, {_FIELDS}, record_family_id, is_first, is_most_filled FROM {build_flagged_subquery()}"

DUPLICATE_GROUPS_COLLATED = f"""
SELECT record_id, {_KEY}, rank() OVER (ORDER BY patient_id COLLATE en, {_KEY}) AS record_family_id,
    count(*) OVER (PARTITION BY {_KEY}) AS family_size
FROM health_records
"""

KEY_VIOLATIONS = f"""
SELECT {_KEY}, count(*) AS records, min(record_id) AS first_record_id,
    count(*) > 1 AS is_repeated, {_KEY_HAS_NULL} AS has_null
FROM health_records
GROUP BY {_KEY}
HAVING is_repeated OR has_null
"""

STRATEGY_CHECKS = f"""
WITH strategies(strategy) AS (VALUES ('all'), ('first'), ('most_filled')),
flagged AS {build_flagged_subquery()},
kept AS (
    SELECT 'all' AS strategy, * FROM flagged
    UNION ALL SELECT 'first', * FROM flagged WHERE is_first = 'Y'
    UNION ALL SELECT 'most_filled', * FROM flagged WHERE is_most_filled = 'Y'),
per_key AS (SELECT strategy, {_KEY_HAS_NULL} AS has_null, count(*) AS n FROM kept GROUP BY strategy, {_KEY})
SELECT strategy,
    coalesce(sum(n), 0)::BIGINT AS kept_rows,
    count(*) FILTER (n > 1) AS repeated_keys,
    coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
    coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
    repeated_keys = 0 AND null_key_rows = 0 AS passes
FROM strategies LEFT JOIN per_key USING (strategy)
GROUP BY strategy
"""

COMPLETENESS_RANKS = f"""
SELECT record_id, filled AS filled_fields, family_size,
    row_number() OVER fullest_first AS ith_duplicate,
    first_value(record_id) OVER fullest_first AS kept_record_id,
    if(ith_duplicate = 1, 'Y', 'N') AS is_kept
FROM {build_flagged_subquery()}
WINDOW fullest_first AS (PARTITION BY first_id ORDER BY filled DESC, record_id)
"""

MERGED_DUPLICATES = f"""
SELECT * EXCLUDE (max_filled), {_NON_NULL_COUNT} - max_filled AS borrowed_fields
FROM (
    SELECT min(record_id) FILTER (is_most_filled = 'Y') AS record_id, {_KEY},
        any_value(COLUMNS('sex|ethnicity|diag_.*') ORDER BY filled DESC, copies.record_id), family_size, max_filled
    FROM {build_flagged_subquery()} AS copies
    WHERE patient_id NOT IN ('', 'UNLINKED') GROUP BY {_KEY}, family_size, max_filled)
UNION ALL
SELECT * EXCLUDE (received_at), 1, 0 FROM health_records WHERE coalesce(patient_id, '') IN ('', 'UNLINKED')
"""

MOST_PLAUSIBLE_DUPLICATES = f"""
WITH conflicts AS (
    SELECT record_id, count(*) FILTER (sex IN ('1', '2') AND only_sex <> sex)::INT AS sex_conflicts
    FROM (SELECT record_id, sex, unnest([diag_01, diag_02, diag_03]) AS code FROM health_records)
    LEFT JOIN code_catalog USING (code)
    GROUP BY record_id)
SELECT record_id, sex_conflicts,
    if(row_number() OVER (PARTITION BY first_id ORDER BY sex_conflicts, filled DESC, record_id) = 1, 'Y', 'N')
        AS is_kept,
    is_kept = 'Y' AND filled < max_filled AS overrules_most_filled
FROM {build_flagged_subquery()} JOIN conflicts USING (record_id)
"""

FIELD_CONFLICTS = f"""
WITH cells AS (
    SELECT year(epistart)::INT AS year, first_id, is_first,
        unnest(['sex', 'ethnicity', 'diag_01', 'diag_02', 'diag_03']) AS field_name,
        unnest([sex, ethnicity, diag_01, diag_02, diag_03]) AS value
    FROM {build_flagged_subquery()} WHERE family_size > 1),
per_family AS (
    SELECT year, field_name, count(DISTINCT value) AS variants, bool_or(value IS NULL) AS has_gap,
        bool_or(value IS NULL AND is_first = 'Y') AS first_is_null
    FROM cells GROUP BY year, field_name, first_id)
SELECT year, field_name,
    count(*) FILTER (variants = 0) AS all_null,
    count(*) FILTER (variants = 1 AND NOT has_gap) AS agreeing,
    count(*) FILTER (variants = 1 AND has_gap) AS with_gaps,
    count(*) FILTER (variants > 1) AS conflicting,
    count(*) FILTER (variants > 0 AND first_is_null) AS lost_by_first
FROM per_family GROUP BY year, field_name
"""

CODE_COUNTS_BY_STRATEGY = f"""
SELECT year(epistart)::INT AS year, code, count(*) AS raw_count,
    count(*) FILTER (is_first = 'Y') AS first_count,
    count(*) FILTER (is_most_filled = 'Y') AS most_filled_count
FROM (SELECT *, unnest([diag_01, diag_02, diag_03]) AS code FROM {build_flagged_subquery()})
WHERE code IS NOT NULL
GROUP BY ALL
"""

PREMATURE_REPEATS = f"""
SELECT record_id, previous_record_id, diag_01, days_apart, min_repeat_days
FROM (
    SELECT *, lag(record_id) OVER in_time AS previous_record_id,
        (epistart - lag(epistart) OVER in_time)::INT AS days_apart
    FROM {build_flagged_subquery()}
    WHERE is_first = 'Y' AND {_HAS_VALID_PATIENT_ID} AND epistart IS NOT NULL
    WINDOW in_time AS (PARTITION BY patient_id, diag_01 ORDER BY epistart, record_id))
JOIN code_catalog ON code = diag_01
WHERE days_apart < min_repeat_days
"""

CONTINUOUS_STAYS = f"""
WITH spans AS (
    SELECT patient_id, epistart, epiend, count(*) AS copies
    FROM health_records WHERE {_HAS_VALID_PATIENT_ID} AND epistart <= epiend GROUP BY ALL),
openings AS (
    SELECT DISTINCT patient_id, epistart AS stay_start FROM spans AS span
    WHERE NOT EXISTS (
        SELECT 1 FROM spans AS earlier
        WHERE earlier.patient_id = span.patient_id
            AND earlier.epistart < span.epistart AND earlier.epiend >= span.epistart))
SELECT spans.patient_id, stay_start, max(epiend) AS stay_end, sum(copies)::BIGINT AS records, count(*) AS distinct_spans
FROM spans ASOF JOIN openings ON spans.patient_id = openings.patient_id AND epistart >= stay_start
GROUP BY ALL
"""

NEAR_PAIRS = f"""
WITH families AS (
    SELECT {_KEY}, min(record_id) AS id FROM health_records WHERE {_HAS_VALID_PATIENT_ID} AND NOT {_KEY_HAS_NULL} GROUP BY ALL)
SELECT a.id AS left_record_id, b.id AS right_record_id, 'dob' AS differing_field
FROM families a JOIN families b USING (patient_id, epistart, epiend) WHERE a.id < b.id
UNION ALL
SELECT a.id, b.id, 'epistart' FROM families a JOIN families b USING (patient_id, dob, epiend)
WHERE a.id < b.id AND abs(a.epistart - b.epistart) <= 2
UNION ALL
SELECT a.id, b.id, 'epiend' FROM families a JOIN families b USING (patient_id, dob, epistart)
WHERE a.id < b.id AND abs(a.epiend - b.epiend) <= 2
UNION ALL
SELECT a.id, b.id, 'patient_id' FROM families a JOIN families b USING (dob, epistart, epiend)
WHERE a.id < b.id AND length(a.patient_id) = length(b.patient_id)
    AND len([i FOR i IN generate_series(1, length(a.patient_id)) IF a.patient_id[i] <> b.patient_id[i]]) = 1
"""

NEAR_CLUSTERS = f"""
WITH RECURSIVE pairs AS ({NEAR_PAIRS}),
edges(one, other) AS (
    SELECT left_record_id, right_record_id FROM pairs UNION ALL SELECT right_record_id, left_record_id FROM pairs),
reach(first_id, reached) AS (
    SELECT one, one FROM edges
    UNION
    SELECT first_id, other FROM reach JOIN edges ON one = reached),
lowest AS (SELECT first_id, min(reached) AS reached FROM reach GROUP BY first_id)
SELECT record_id,
    if({_HAS_VALID_PATIENT_ID} AND NOT {_KEY_HAS_NULL}, coalesce(reached, first_id), record_id) AS cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM {build_flagged_subquery()} LEFT JOIN lowest USING (first_id)
"""


def _build_candidate_key_query(fields: tuple[str, ...]) -> str:
    matches = " AND ".join(
        f"a.{field} IS NOT DISTINCT FROM b.{field}" for field in fields
    )
    return f"""
SELECT '{",".join(fields)}' AS key_fields, * FROM (
    SELECT count(*) AS families, coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS duplicate_rows,
        coalesce(max(size), 0) AS largest_family
    FROM (SELECT count(*) AS size FROM health_records GROUP BY {", ".join(fields)})
) POSITIONAL JOIN (
    SELECT count(*) FILTER (same_episode = 1 AND {matches}) AS true_matches,
        count(*) FILTER (same_episode = 1 AND NOT ({matches})) AS missed_matches,
        count(*) FILTER (same_episode = 0 AND {matches}) AS false_matches
    FROM reviewed_pairs
    JOIN health_records a ON left_record_id = a.record_id JOIN health_records b ON right_record_id = b.record_id)
"""


KEY_COMPARISON = "UNION ALL".join(
    _build_candidate_key_query(fields)
    for size in range(1, 7)
    for fields in combinations([*_KEY.split(", "), "sex", "ethnicity"], size)
)
