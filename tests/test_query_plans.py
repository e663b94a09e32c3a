"""Tests for shuffle counts and file scans in the physical plans of the main queries."""

import re

import pytest

from episift.codes import queries as code_queries
from episift.duplicates import queries as duplicate_queries
from episift.maternity import queries as maternity_queries


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return (
        lambda query: query(session, str(data_root / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (maternity_queries.dq_baby_checks, 0),
        (maternity_queries.dq_birth_weight_limit_lookup, 0),
        (maternity_queries.dq_inter_record_checks, 1),
        (maternity_queries.dq_refined_scores, 1),
        (duplicate_queries.keep_single_most_filled, 1),
        (duplicate_queries.too_soon_repeat_episodes, 1),
        (duplicate_queries.overlapping_episode_groups, 1),
        (code_queries.code_frequency_all_levels, 2),
        (code_queries.sparseness_all_levels, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_number_of_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert plan.count("- Exchange ") == shuffles
    assert "SinglePartition" not in plan


def test_all_four_grains_come_from_one_scan(plan_of):
    assert plan_of(code_queries.colocated_all_levels).count("FileScan") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(maternity_queries.dq_inter_record_checks)
    assert "PushedFilters: [IsNotNull(year)]" in plan
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        *(
            "source_row",
            "year",
            "extract_hes_id",
            "procode",
            "admidate",
            "epistart",
            "epiend",
            "epiorder",
        ),
        *("numbaby", "birstat1", "birstat2", "birstat3"),
    }


@pytest.mark.parametrize(
    "query",
    [maternity_queries.dq_worst_records, code_queries.top_codes_per_provider_year],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of(query))
