"""What the code queries return, stated in plain DuckDB SQL. The tests compare the two."""


def _numbered_columns(name: str, count: int) -> list[str]:
    return [f"{name}_{number:02d}" for number in range(1, count + 1)]


def coded(
    source: str = "patient_records", diagnoses: int = 3, operations: int = 2
) -> str:
    """A WITH clause naming ``records``, their filled ``cells``, the codes ``held`` and the co-located ``pairs``."""
    return f"""
WITH RECURSIVE records AS MATERIALIZED (
    SELECT row_number() OVER () AS id, COLUMNS(lambda name: name NOT SIMILAR TO '(diag|oper)_.*'),
        [{", ".join(_numbered_columns("diag", diagnoses))}] AS diag, [{", ".join(_numbered_columns("oper", operations))}] AS oper
    FROM {source}),
cells AS (
    SELECT * FROM (
        SELECT * EXCLUDE (diag, oper), 'diag' AS kind, unnest(diag) AS code FROM records
        UNION ALL SELECT * EXCLUDE (diag, oper), 'oper', unnest(oper) FROM records)
    WHERE code IS NOT NULL),
held AS (SELECT DISTINCT * EXCLUDE (kind) FROM cells WHERE code <> ''),
holders AS (SELECT code, count(*) AS holders FROM held GROUP BY code),
together AS (
    SELECT a.code, b.code AS other_code, count(*) AS episodes FROM held a JOIN held b USING (id)
    WHERE a.code <> b.code GROUP BY ALL),
pairs AS (
    SELECT a.*, b.code AS other_code
    FROM (SELECT DISTINCT * EXCLUDE (kind) FROM cells) a JOIN cells b USING (id)
    WHERE b.code NOT IN ('', a.code) AND a.healthcare_provider IS NOT NULL AND a.year IS NOT NULL)"""


_RECORDS_CTE = coded()
_EPISODES_CTE = coded("coded_episodes", 20, 24)
_ADMISSIONS_CTE = coded(
    "(SELECT DISTINCT * FROM admission_records WHERE admission_date IS NOT NULL)"
)
_GRAIN_EXPR = "['provider_year', 'provider', 'year', 'general'][grouping(healthcare_provider, year) + 1] AS grain"
_KNOWN_PROVIDER_YEAR_CTE = coded(
    "patient_records WHERE healthcare_provider IS NOT NULL AND year IS NOT NULL"
)

CODE_USAGE_AT_ALL_GRAINS = f"""{_RECORDS_CTE}
SELECT {_GRAIN_EXPR}, healthcare_provider, year, code, count(*) AS occurrences, count(DISTINCT id) AS records,
    count(DISTINCT (healthcare_provider, year)) AS frequency
FROM cells GROUP BY code, CUBE (healthcare_provider, year)
"""

SUPPRESSED_COUNTS = f"""
WITH RECURSIVE steps AS (
    SELECT 0 AS step, grain, healthcare_provider, year, code, records, if(records < 5, 'small', 'shown') AS status,
        true AS is_new
    FROM ({CODE_USAGE_AT_ALL_GRAINS})
    UNION ALL
    SELECT step + 1, grain, healthcare_provider, year, code, records, if(chosen, 'protecting', status), chosen
    FROM (
        SELECT *, status <> 'shown' AS hidden,
            grain IN ('provider', 'general') AS all_years, grain IN ('year', 'general') AS all_providers,
            count(*) FILTER (hidden) OVER across = 1
                AND row_number() OVER (across ORDER BY hidden, records, all_years, year) = 1
            OR count(*) FILTER (hidden) OVER down = 1
                AND row_number() OVER (down ORDER BY hidden, records, all_providers, healthcare_provider) = 1 AS chosen
        FROM steps
        WINDOW across AS (PARTITION BY code, all_providers, healthcare_provider),
            down AS (PARTITION BY code, all_years, year)
        QUALIFY bool_or(is_new) OVER (PARTITION BY code)))
SELECT grain, healthcare_provider, year, code, status, if(status = 'shown', records, NULL) AS published_records
FROM steps QUALIFY step = max(step) OVER (PARTITION BY code)
"""

COLOCATED_AT_ALL_GRAINS = f"""{_RECORDS_CTE}
SELECT {_GRAIN_EXPR}, healthcare_provider, year, code, other_code, count(*) AS total_occurrences
FROM pairs GROUP BY code, other_code, CUBE (healthcare_provider, year)
"""

SPARSENESS_AT_ALL_GRAINS = f"""{_EPISODES_CTE}
SELECT field_group, {_GRAIN_EXPR}, healthcare_provider, year, num_filled, count(*) AS frequency
FROM (
    SELECT *, unnest(['diag', 'oper', 'both']) AS field_group,
        list_count(unnest([diag, oper, diag || oper]))::INT AS num_filled
    FROM records)
GROUP BY field_group, num_filled, CUBE (healthcare_provider, year)
"""

COUNTS_BY_PERIOD = f"""{_ADMISSIONS_CTE}
SELECT 'month' AS period_kind, year(admission_date)::INT AS period_year, month(admission_date)::INT AS period_number,
    date_trunc('month', admission_date)::DATE AS period_start, code,
    count(*) AS occurrences, count(DISTINCT healthcare_provider) AS provider_count
FROM cells GROUP BY ALL
UNION ALL
SELECT 'iso_week', isoyear(admission_date)::INT, week(admission_date)::INT, date_trunc('week', admission_date)::DATE,
    code, count(*), count(DISTINCT healthcare_provider)
FROM cells GROUP BY ALL
"""

WEEKLY_SPIKES = f"""{_ADMISSIONS_CTE},
weekly AS (
    SELECT date_trunc('week', admission_date)::DATE AS week_start, code, count(DISTINCT id) AS records
    FROM cells WHERE kind = 'diag' AND code <> '' GROUP BY ALL)
SELECT this.*, coalesce(sum(earlier.records), 0) / 8 AS baseline,
    this.records >= 5 AND this.records >= 3 * baseline AS is_spike
FROM weekly AS this LEFT JOIN weekly AS earlier
    ON earlier.code = this.code AND earlier.week_start BETWEEN this.week_start - 56 AND this.week_start - 7
GROUP BY this.week_start, this.code, this.records
"""

YEAR_OVER_YEAR = f"""{_RECORDS_CTE},
sizes AS (SELECT year, count(*) AS size FROM records GROUP BY year),
years AS (
    SELECT this.year, this.size, earlier.size AS previous_size
    FROM sizes AS this JOIN sizes AS earlier ON earlier.year = this.year::BIGINT - 1)
SELECT years.year, code,
    count(*) FILTER (held.year = years.year) AS records, count(*) FILTER (held.year < years.year) AS previous_records,
    1000 * records / size AS per_1000, 1000 * previous_records / previous_size AS previous_per_1000,
    CASE 0 WHEN previous_records THEN 'new' WHEN records THEN 'gone' ELSE 'continuing' END AS status
FROM years JOIN held ON held.year BETWEEN years.year::BIGINT - 1 AND years.year
GROUP BY years.year, code, size, previous_size
"""

PAIR_TRENDS = f"""{coded("patient_records WHERE year <> 1900")},
spread AS (SELECT avg(year) AS mean_year, var_pop(year) * count(*) AS squares FROM records)
SELECT a.code, b.code AS other_code, count(*) AS records, min(a.year) AS first_year, max(a.year) AS last_year,
    sum(a.year - mean_year) / nullif(squares, 0) AS yearly_slope
FROM held a JOIN held b USING (id), spread
WHERE a.code < b.code
GROUP BY a.code, b.code, squares HAVING count(*) >= 5
"""

CODE_SEQUENCE_FREQUENCY = f"""{_RECORDS_CTE}
SELECT ',' || coalesce(list_aggregate([code || ',' FOR code IN diag || oper], 'string_agg', ''), '')
        AS whole_coding_phrase,
    count(*) AS records, count(DISTINCT healthcare_provider) AS provider_count
FROM records GROUP BY ALL
"""

FIELD_FILL_RATES = f"""{_EPISODES_CTE},
series AS (SELECT healthcare_provider, unnest(['diag', 'oper']) AS name, unnest([diag, oper]) AS codes FROM records),
slots AS (SELECT *, generate_subscripts(codes, 1) AS slot FROM series)
SELECT healthcare_provider, printf('%s_%02d', name, slot) AS field_name, count(codes[slot]) AS filled,
    filled / count(*) AS fill_rate,
    count(codes[slot]) FILTER (slot > 1 AND codes[slot - 1] IS NULL) AS after_gap,
    count(codes[slot]) FILTER (list_contains(codes[1:slot - 1], codes[slot])) AS repeats
FROM slots GROUP BY healthcare_provider, field_name
"""

RATES_BY_AREA = f"""{coded("patient_records LEFT JOIN providers USING (healthcare_provider)")},
sizes AS (SELECT id, count(*) OVER (PARTITION BY area, year) AS size FROM records)
SELECT area, year, code, count(*) AS records, 1000 * count(*) / size AS per_1000
FROM held JOIN sizes USING (id) GROUP BY area, year, code, size
"""

TOP_CODES = f"""{_RECORDS_CTE}
SELECT healthcare_provider, year, kind, row_number() OVER (same_group ORDER BY count(*) DESC, code)::INT AS code_rank,
    code, count(*) AS occurrences, count(*) / sum(count(*)) OVER same_group AS share
FROM cells WHERE code <> '' GROUP BY healthcare_provider, year, kind, code
WINDOW same_group AS (PARTITION BY healthcare_provider, year, kind)
QUALIFY code_rank <= 10
"""

INVALID_CODES = f"""{_RECORDS_CTE}
SELECT healthcare_provider,
    CASE WHEN trim(code, ' ') = '' THEN 'blank'
        WHEN listed.kind IS NULL THEN if(
            translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                IN (SELECT code FROM code_catalog),
            'misspelt', 'unknown')
        WHEN listed.kind <> cells.kind THEN 'wrong_kind'
        WHEN year > last_valid_year THEN 'retired' END AS problem,
    code, count(*) AS occurrences
FROM cells LEFT JOIN code_catalog AS listed USING (code)
GROUP BY 1, 2, 3 HAVING problem IS NOT NULL
"""

HIERARCHY_ROLLUP = f"""{_RECORDS_CTE},
covers(code, above) AS (
    SELECT code, code FROM code_catalog
    UNION
    SELECT covers.code, parent_code FROM covers JOIN code_catalog AS step ON step.code = above
    WHERE parent_code IN (SELECT code FROM code_catalog))
SELECT year, above AS code, count(*) FILTER (cells.code = above) AS own_occurrences, count(*) AS occurrences,
    count(DISTINCT id) AS records
FROM cells JOIN covers USING (code) GROUP BY year, above
"""

PROVIDER_OUTLIERS = f"""{_KNOWN_PROVIDER_YEAR_CTE},
observed AS (SELECT healthcare_provider, code, count(*) AS observed FROM held GROUP BY ALL HAVING count(*) >= 5),
volumes AS (
    SELECT healthcare_provider, year, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_of_year
    FROM records GROUP BY healthcare_provider, year),
yearly AS (SELECT year, code, count(*) AS holding FROM held GROUP BY ALL)
SELECT healthcare_provider, code, observed, sum(share_of_year * holding) AS expected, observed / expected AS ratio,
    (observed - expected) / sqrt(expected) AS z_score
FROM observed JOIN volumes USING (healthcare_provider) JOIN yearly USING (year, code)
GROUP BY healthcare_provider, code, observed
"""

PROVIDER_SIMILARITY = f"""{_RECORDS_CTE},
profiles AS (
    SELECT healthcare_provider AS provider, code,
        count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY healthcare_provider)) AS weight
    FROM held GROUP BY healthcare_provider, code)
SELECT a.provider AS provider_a, b.provider AS provider_b, count(*) AS shared_codes, sum(a.weight * b.weight) AS cosine
FROM profiles a JOIN profiles b USING (code) WHERE a.provider < b.provider GROUP BY ALL
"""

PROVIDER_DRIFT = f"""{_KNOWN_PROVIDER_YEAR_CTE},
shares AS (
    SELECT healthcare_provider, year, code,
        count(*) / sum(count(*)) OVER (PARTITION BY healthcare_provider, year) AS share
    FROM cells WHERE code <> '' GROUP BY healthcare_provider, year, code),
earlier AS (SELECT healthcare_provider, year::BIGINT + 1 AS year, code, share AS earlier_share FROM shares)
SELECT healthcare_provider, year::INT AS year, sum(abs(coalesce(share, 0) - coalesce(earlier_share, 0))) / 2 AS drift,
    count(*) - count(earlier_share) AS codes_added, count(*) - count(share) AS codes_dropped
FROM shares FULL JOIN earlier USING (healthcare_provider, year, code)
GROUP BY healthcare_provider, year HAVING count(share) > 0 AND count(earlier_share) > 0
"""

DELIVERY_TIMELINESS = """
SELECT healthcare_provider, year(admission_date)::INT AS year, count(*) AS admissions,
    sum(copies - 1)::BIGINT AS redeliveries, median(days) AS median_days, quantile_cont(days, 0.95) AS p95_days,
    max(days) AS max_days
FROM (
    SELECT *, (make_timestamp(epoch_us(received_at))::DATE - admission_date)::INT AS days, count(*) AS copies
    FROM admission_records WHERE admission_date IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

TOP_COOCCURRING_CODES = f"""{_EPISODES_CTE}
SELECT code, row_number() OVER (PARTITION BY code ORDER BY episodes DESC, other_code)::INT AS companion_rank,
    other_code, episodes, episodes / holders AS share
FROM together JOIN holders USING (code)
QUALIFY companion_rank <= 5
"""

DIAGNOSIS_OPERATION_LIFT = f"""{_EPISODES_CTE},
roles AS (
    SELECT *, count(*) OVER (PARTITION BY kind, code) AS holding
    FROM (SELECT DISTINCT id, kind, code FROM cells WHERE code <> ''))
SELECT d.code AS diag_code, o.code AS oper_code, count(*) AS episodes, episodes / d.holding AS confidence,
    confidence / (o.holding / (SELECT count(*) FROM records)) AS lift
FROM roles d JOIN roles o USING (id) WHERE d.kind = 'diag' AND o.kind = 'oper'
GROUP BY d.code, o.code, d.holding, o.holding HAVING count(*) >= 3
"""

FREQUENT_SETS = f"""{_EPISODES_CTE},
threshold AS (SELECT greatest(5, count(*) / 1000) AS needed FROM records),
twos AS (
    SELECT id, a.code AS code_1, b.code AS code_2 FROM held a JOIN held b USING (id) WHERE a.code < b.code
    QUALIFY count(*) OVER (PARTITION BY code_1, code_2) >= (FROM threshold)),
threes AS (
    SELECT twos.*, code AS code_3 FROM twos JOIN held USING (id) WHERE code > code_2
    QUALIFY count(*) OVER (PARTITION BY code_1, code_2, code_3) >= (FROM threshold)),
fours AS (
    SELECT threes.*, code AS code_4 FROM threes JOIN held USING (id) WHERE code > code_3
    QUALIFY count(*) OVER (PARTITION BY code_1, code_2, code_3, code_4) >= (FROM threshold))
SELECT code_1, code_2, code_3, code_4, list_count([code_1, code_2, code_3, code_4])::INT AS set_size,
    count(*) AS episodes
FROM (FROM twos UNION ALL BY NAME FROM threes UNION ALL BY NAME FROM fours) GROUP BY ALL
"""

COMMON_PAIRS = f"""{_EPISODES_CTE}
SELECT code, other_code, episodes AS approx_episodes FROM together
WHERE code < other_code AND 500 * episodes >= (SELECT count(*) FROM records)
"""

NETWORK_COMPONENTS = f"""{_RECORDS_CTE},
edges AS (
    SELECT together.code, other_code FROM together JOIN holders a USING (code) JOIN holders b ON b.code = other_code
    WHERE episodes >= 3 AND 10 * episodes >= a.holders + b.holders - episodes),
lowest(code, component) USING KEY (code) AS (
    SELECT code, code FROM holders
    UNION ALL
    SELECT other_code, min(lowest.component)
    FROM lowest JOIN edges USING (code) JOIN recurring.lowest AS known ON known.code = other_code
    WHERE lowest.component < known.component GROUP BY other_code)
SELECT code, (SELECT count(*) FROM edges WHERE edges.code = lowest.code) AS links, component,
    count(*) OVER (PARTITION BY component) AS component_size
FROM lowest
"""

CODE_TRANSITIONS = f"""{_ADMISSIONS_CTE},
visit_codes AS (SELECT DISTINCT patient_id, admission_date, code FROM held),
steps AS (
    SELECT *, lead(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date) AS next_date
    FROM (SELECT DISTINCT patient_id, admission_date FROM records)
    WHERE patient_id NOT IN ('', 'UNLINKED') AND admission_date <> DATE '1900-01-01'),
departures AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS total
    FROM steps JOIN visit_codes USING (patient_id, admission_date) WHERE next_date IS NOT NULL)
SELECT a.code, b.code AS next_code, count(*) AS successions, count(DISTINCT a.patient_id) AS patients,
    avg(a.next_date - a.admission_date) AS mean_days, count(*) / max(total) AS share
FROM departures a JOIN visit_codes b ON a.patient_id = b.patient_id AND a.next_date = b.admission_date
GROUP BY a.code, b.code
"""
