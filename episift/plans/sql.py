"""What the jobs return, stated in plain DuckDB SQL. The tests compare the two."""

from episift.codes.sql import coded
from episift.duplicates.sql import build_flagged_subquery
from episift.maternity.sql import (
    build_episode_table_queries,
    integer,
    build_scoring_ctes,
)
from episift.sources.schemas import (
    ADMISSION_RECORD,
    HEALTH_RECORD,
    MATERNITY_RECORD,
    PATIENT_RECORD,
)

_IS_BEFORE_CUTOFF = "received_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_MATERNITY_FIELDS = ", ".join(MATERNITY_RECORD.names)


def _parse_date_sql(text: str) -> str:
    has_shape = f"regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND {text} NOT LIKE '%0000'"
    return f"if({has_shape}, try_strptime({text}, '%d/%m/%Y')::DATE, NULL)"


VALIDATED_LINES = f"""(
    SELECT *,
        CASE WHEN NOT regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'quoting'
            WHEN len(fields) <> if(layout = 'maternity', 44, 8) THEN 'field_count'
            WHEN year_text IS NOT NULL AND {integer("year_text")} IS NULL THEN 'bad_year'
            WHEN year_text IS NULL AND layout = 'maternity' THEN 'missing_year'
            WHEN list_count(days) > list_count([{_parse_date_sql("written")} FOR written IN days]) THEN 'bad_date' END AS reason
    FROM (
        SELECT *, CASE layout WHEN 'patient' THEN fields[2] WHEN 'maternity' THEN fields[1] END AS year_text,
            CASE layout WHEN 'admission' THEN [fields[2]]
                WHEN 'maternity' THEN list_select(fields, [4, 6, 10, 11, 15, 25, 35]) END AS days
        FROM (
            SELECT *, [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
                FOR field IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1)] AS fields
            FROM extract_lines WHERE line_no <> 1 AND layout IN ('patient', 'admission', 'maternity'))))"""


def _accepted_records_sql(layout: str, schema) -> str:
    readers = {"int": integer, "date": _parse_date_sql, "string": str}
    columns = (
        f"{readers[field.dataType.simpleString()](f'fields[{place}]')} AS {field.name}"
        for place, field in enumerate(schema, start=1)
    )
    return f"(SELECT line_id, {', '.join(columns)} FROM {VALIDATED_LINES} WHERE layout = '{layout}' AND reason IS NULL)"


def _reports_sql(
    steps: str,
    time: str = "year",
    time_name: str = "year",
    all_occurrences: bool = False,
) -> str:
    both = f"healthcare_provider, {time}"
    grains = {
        f"provider_{time_name}": both,
        "provider": "healthcare_provider",
        time_name: time,
    }
    if all_occurrences:
        grains["general"] = "NULL::INT AS year"
    counts = {
        "single_code": f"code, count({'*' if all_occurrences else f'DISTINCT ({both})'}) AS frequency FROM cells",
        "coloc_frequency": "code, other_code, count(*) AS frequency FROM pairs",
        "sparse_diag": "list_count(diag)::INT AS num_filled, count(*) AS frequency FROM records",
        "sparse_oper": "list_count(oper)::INT AS num_filled, count(*) AS frequency FROM records",
    }
    reports = " UNION ALL BY NAME ".join(
        f"SELECT '{subject}_{grain}' AS report, {columns}, {count} GROUP BY ALL"
        for subject, count in counts.items()
        for grain, columns in grains.items()
    )
    return f"{steps} SELECT report, {both}, code, other_code, num_filled, frequency FROM ({reports})"


REJECTED_LINES = f"SELECT line_id, file_name, line_no, reason, line_text FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"

LOADED_PATIENTS = f"SELECT * EXCLUDE (line_id) FROM {_accepted_records_sql('patient', PATIENT_RECORD)}"

LOADED_ADMISSIONS = f"""
SELECT patient_id, admission_date, year(admission_date)::INT AS year, month(admission_date)::INT AS month,
    week(admission_date)::INT AS week, * EXCLUDE (line_id, patient_id, admission_date)
FROM {_accepted_records_sql("admission", ADMISSION_RECORD)}
"""

LOADED_MATERNITY = f"""
SELECT year, row_number() OVER (PARTITION BY year ORDER BY line_id) AS file_row, * EXCLUDE (line_id, year)
FROM {_accepted_records_sql("maternity", MATERNITY_RECORD)}
"""

REPORTS_BY_YEAR = _reports_sql(coded())

WITH_WEEK = "*, week(admission_date)::INT AS week, year(admission_date)::INT AS year"
REPORTS_BY_WEEK = _reports_sql(
    coded(f"(SELECT {WITH_WEEK} FROM admission_records)"),
    "week, year",
    "admission_date",
)

_WITH_ISO_YEAR = f"(SELECT * REPLACE (isoyear(admission_date)::INT AS year) FROM ({LOADED_ADMISSIONS}))"
SUBMITTED_REPORTS_BY_ISO_WEEK = _reports_sql(
    coded(_WITH_ISO_YEAR), "week, year", "admission_date", all_occurrences=True
)

_CONTROL_TOTALS = """count(frequency) AS row_count, coalesce(sum(frequency), 0)::BIGINT AS total_frequency,
    coalesce(max(frequency), 0) AS max_frequency"""

FULL_WIDTH_CONTROL_TOTALS = f"""
SELECT report, year, {_CONTROL_TOTALS} FROM ({_reports_sql(coded("coded_episodes", 20, 24))}) GROUP BY report, year
"""

SUBMITTED_CONTROL_TOTALS = f"""
SELECT report, {_CONTROL_TOTALS}
FROM (
    SELECT subject || grain AS report
    FROM unnest(['single_code', 'coloc_frequency', 'sparse_diag', 'sparse_oper']) AS subjects(subject),
        unnest(['_provider_year', '_provider', '_year']) AS grains(grain))
LEFT JOIN ({_reports_sql(coded(f"({LOADED_PATIENTS})"))}) USING (report)
GROUP BY report
"""

EXPORTED_PROVIDER_REPORT = f"""
SELECT row_number() OVER (ORDER BY healthcare_provider NULLS LAST, frequency DESC, code) AS row_no,
    healthcare_provider, code, frequency
FROM ({REPORTS_BY_YEAR}) WHERE report = 'single_code_provider'
"""


def _revised_flags_sql(before: str, after: str) -> str:
    return f"""
SELECT record_id, now.family_size, now.is_first, now.is_most_filled,
    CASE WHEN was.family_size IS NULL THEN 'inserted'
        WHEN (was.family_size, was.is_first, was.is_most_filled) = (now.family_size, now.is_first, now.is_most_filled)
        THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM {build_flagged_subquery(after)} AS now LEFT JOIN {build_flagged_subquery(before)} AS was USING (record_id)
"""


MERGED_FLAGS = _revised_flags_sql(
    f"health_records WHERE {_IS_BEFORE_CUTOFF}", "health_records"
)

_SUPERSEDED_IDS = """(
    SELECT least(left_record_id, right_record_id) FROM reviewed_pairs
    WHERE same_episode = 1 AND left_record_id <> right_record_id)"""
FLAGS_AFTER_WITHDRAWALS = _revised_flags_sql(
    "health_records", f"health_records WHERE record_id NOT IN {_SUPERSEDED_IDS}"
)

MERGED_CODE_REPORT = f"""{coded(f"(SELECT DISTINCT {WITH_WEEK} FROM admission_records)")}
SELECT year, code, count(*) AS occurrences, count(DISTINCT [healthcare_provider]) AS frequency,
    CASE WHEN bool_and({_IS_BEFORE_CUTOFF}) THEN 'unchanged' WHEN bool_or({_IS_BEFORE_CUTOFF}) THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM cells GROUP BY year, code
"""

SUBMITTED_SCORE_SUMMARY = f"""
{build_scoring_ctes(f"(SELECT *, line_id AS source_row FROM {_accepted_records_sql('maternity', MATERNITY_RECORD)})")}
SELECT year, file_row, field_points AS field_score, 10 * intra_points AS intra_score, 100 * inter_points AS inter_score,
    total_record_score, reweighted_score
FROM scored
"""

CORRECTED_EPISODES = f"""
SELECT source_row, correction_id, {_MATERNITY_FIELDS}
FROM (
    FROM maternity_corrections
    QUALIFY row_number() OVER (PARTITION BY source_row ORDER BY corrected_at DESC, correction_id DESC) = 1)
WHERE change_kind <> 'withdraw'
UNION ALL
SELECT source_row, NULL, {_MATERNITY_FIELDS} FROM maternity_episodes ANTI JOIN maternity_corrections USING (source_row)
"""

CORRECTED_SCORES = f"""
SELECT source_row, now.year, was.total_record_score AS previous_score, now.total_record_score, now.reweighted_score
FROM ({build_scoring_ctes(f"({CORRECTED_EPISODES})")} FROM scored) AS now
LEFT JOIN ({build_scoring_ctes()} FROM scored) AS was USING (source_row)
"""


def _release_rows_sql(health_records: str, episodes: str, patient_records: str) -> str:
    """Every row of a release as its ``table_name``, its ``identity``, and its values as ``texts`` or ``numbers``."""
    flagged = (
        f"SELECT record_id, {', '.join(HEALTH_RECORD.names)}, is_first, is_most_filled"
    )
    tables = {
        "health_records_duplicates_flagged": f"{flagged} FROM {build_flagged_subquery(health_records)}"
    }
    parts = [f"""SELECT 'final_' || report AS table_name, [frequency::VARCHAR] AS texts,
            to_json((healthcare_provider, year, code, other_code, num_filled))::VARCHAR AS identity
        FROM ({_reports_sql(coded(patient_records))})"""]
    for name, rows in (tables | build_episode_table_queries(episodes)).items():
        kind, values = (
            ("DOUBLE", "numbers") if "weight" in name else ("VARCHAR", "texts")
        )
        parts.append(
            f"""SELECT '{name}' AS table_name, identity, [*COLUMNS(* EXCLUDE (identity))] AS {values}
            FROM (SELECT #1::VARCHAR AS identity, COLUMNS(*)::{kind} FROM ({rows}))"""
        )
    return f"({' UNION ALL BY NAME '.join(parts)})"


_OLD_RELEASE = _release_rows_sql(
    f"health_records WHERE {_IS_BEFORE_CUTOFF}",
    "maternity_episodes WHERE year < 2023",
    "patient_records WHERE year < 2023",
)
_PUBLISHED_TABLES = [
    "health_records_duplicates_flagged",
    *build_episode_table_queries("maternity_episodes"),
    *(
        f"final_{subject}_{grain}"
        for subject in ("single_code", "coloc_frequency", "sparse_diag", "sparse_oper")
        for grain in ("provider_year", "provider", "year")
    ),
]

RELEASE_CHANGES = f"""
SELECT table_name, count(*) FILTER (is_new) AS added_rows, count(*) FILTER (is_gone) AS removed_rows,
    count(*) FILTER (differing > 0) AS changed_rows, count(*) FILTER (differing = 0) AS unchanged_rows,
    coalesce(sum(differing), 0)::BIGINT AS changed_values
FROM unnest({_PUBLISHED_TABLES}) AS published(table_name)
LEFT JOIN (
    SELECT table_name, was.identity IS NULL AS is_new, now.identity IS NULL AS is_gone,
        if(is_new OR is_gone, NULL,
            len([1 FOR pair IN list_zip(was.texts, now.texts) IF pair[1] IS DISTINCT FROM pair[2]])
            + len([1 FOR pair IN list_zip(was.numbers, now.numbers) IF abs(pair[1] - pair[2]) > 1e-9])) AS differing
    FROM {_OLD_RELEASE} AS was
    FULL JOIN {_release_rows_sql("health_records", f"({CORRECTED_EPISODES})", "patient_records")} AS now
        USING (table_name, identity)) USING (table_name)
GROUP BY table_name
"""
