"""Tests that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pytest

from episift.codes import queries as code_queries
from episift.codes.sql import coded
from episift.codes.usage import estimate_patients_per_code
from episift.maternity import queries as maternity_queries
from episift.maternity.sql import build_scoring_ctes
from tests.support import run_sql, tuples


def assert_quantiles(estimates, groups, quantiles, tolerance):
    values_by_key = {
        tuple(row.values())[:-1]: np.array(row["numbers"]) for row in groups.to_pylist()
    }
    assert len(estimates) == len(values_by_key)
    for row in estimates:
        *key, group_size = row[: -len(quantiles)]
        values = values_by_key[tuple(key)]
        assert group_size == len(values)
        for quantile, estimate in zip(quantiles, row[-len(quantiles) :]):
            assert estimate in values
            assert (
                (values < estimate).mean() - tolerance
                <= quantile
                <= (values <= estimate).mean() + tolerance
            )


def test_score_quantiles(spark, awkward_dir):
    sql = f"{build_scoring_ctes()} SELECT year, list(total_record_score) AS numbers FROM scored GROUP BY year"
    estimates = tuples(maternity_queries.approx_score_quantiles(spark, awkward_dir))
    assert_quantiles(
        estimates,
        run_sql(awkward_dir, sql),
        [0.05, 0.25, 0.5, 0.75, 0.95],
        tolerance=0.002,
    )


def test_birth_weight_centiles(spark, data_root):
    sql = f"""{build_scoring_ctes()} SELECT sexbaby1, gestat1, list(birweit1) AS numbers FROM cleaned
        WHERE numbaby = 1 AND birstat1 = 1 AND sexbaby1 IN (1, 2) AND gestat1 BETWEEN 10 AND 49
            AND birweit1 BETWEEN 201 AND 7000 GROUP BY 1, 2"""
    estimates = tuples(
        maternity_queries.approx_birth_weight_centiles(spark, str(data_root / "sf0.1"))
    )
    assert_quantiles(
        estimates, run_sql(data_root / "sf0.1", sql), [0.03, 0.5, 0.97], tolerance=0.002
    )


def test_patients_per_code_excludes_placeholder_ids(spark, awkward_dir):
    sql = f"""{coded()}
        SELECT if(grouping(year) = 1, 'general', 'year'), year, code, count(*), count(DISTINCT patient_id)
        FROM held WHERE patient_id NOT IN ('', 'UNLINKED') GROUP BY code, ROLLUP (year)"""
    exact_counts = {
        tuple(key): patient_count
        for *key, patient_count in map(
            dict.values, run_sql(awkward_dir, sql).to_pylist()
        )
    }
    estimates = tuples(code_queries.approx_patients_per_code(spark, awkward_dir))
    assert {row[:4]: row[4] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05
    )


def test_overall_count_deduplicates_patients_across_years(spark):
    records_df = spark.range(150_000).selectExpr(
        "string(id % 50000) AS patient_id", "int(id % 3) AS year", "'A' AS diag"
    )
    assert [
        row[-1] for row in tuples(estimate_patients_per_code(records_df, ["diag"]))
    ] == pytest.approx([50_000] * 4, rel=0.05)
