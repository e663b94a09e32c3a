"""DuckDB reference queries for the final state of the streaming jobs. Tests compare job output against these."""

from episift.codes.sql import coded
from episift.duplicates.sql import build_flagged_subquery
from episift.maternity.sql import build_scoring_ctes
from episift.plans.sql import VALIDATED_LINES, WITH_WEEK

_ADMISSIONS = coded(f"(SELECT DISTINCT {WITH_WEEK} FROM admission_records)")

FILE_RECEIPTS = f"""
SELECT file_name, layout, count(*) FILTER (line_no = 1) AS header_lines,
    count(*) FILTER (line_no <> 1 AND reason IS NULL) AS accepted, count(reason) AS rejected
FROM extract_lines LEFT JOIN (SELECT line_id, reason FROM {VALIDATED_LINES}) USING (line_id)
WHERE layout IN ('patient', 'admission', 'maternity')
GROUP BY file_name, layout
"""

WEEKLY_CODE_COUNTS = f"""{_ADMISSIONS}
SELECT year, week, code, count(*) AS occurrences, count(DISTINCT [healthcare_provider]) AS frequency
FROM cells GROUP BY ALL
"""

YEARLY_COLOCATED_COUNTS = f"""{_ADMISSIONS}
SELECT year, code, other_code, count(*) AS total_occurrences FROM pairs GROUP BY ALL
"""

WEEKLY_COMPLETENESS = f"""{_ADMISSIONS}
SELECT week_start, count(*) FILTER (on_time) AS on_time_records, count(*) FILTER (NOT on_time) AS late_records,
    avg(list_count(diag)) FILTER (on_time) AS mean_diag_filled,
    avg(list_count(oper)) FILTER (on_time) AS mean_oper_filled
FROM (
    SELECT *, date_trunc('week', admission_date)::DATE AS week_start,
        epoch_us(received_at) < epoch_us(week_start + 35) AS on_time
    FROM records WHERE admission_date IS NOT NULL)
GROUP BY week_start
"""

DUPLICATE_GROUP_SUMMARIES = f"""
SELECT first_id AS first_record_id, family_size, max_filled, min(record_id) AS most_filled_record_id
FROM {build_flagged_subquery()} WHERE is_most_filled = 'Y' GROUP BY ALL
"""

ROUTED_EPISODES = f"""{build_scoring_ctes()}
SELECT source_row, field_points AS field_score, 10 * intra_points AS intra_score,
    len([score FOR score IN record_scores IF score <= 2])::INT AS failed_checks,
    if(list_min(record_scores) <= 2 OR year IS NULL, 'review', 'accept') AS route
FROM checked
"""

BIRTH_INTERVAL_ALERTS = f"""{build_scoring_ctes()}
SELECT source_row, previous_source_row, weeks_between_pregnancies, dq_inter_birth_interval AS score
FROM scored WHERE extract_hes_id <> 'UNLINKED' AND dq_inter_birth_interval < 8
"""

EPISODE_TOTALS = f"""{build_scoring_ctes()}
SELECT source_row, year, weeks_between_pregnancies, field_points AS field_score, 10 * intra_points AS intra_score,
    100 * inter_points AS inter_score, total_record_score, reweighted_score
FROM scored
"""
