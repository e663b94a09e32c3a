"""Tests that code pairs are counted in fixed-size tasks. All records are synthetic."""

import pytest

from episift import settings
from episift.codes import counts
from episift.codes.fields import BY_YEAR
from tests.support import count_fixed_shuffle_partitions, create_session, tuples


@pytest.mark.parametrize("copies", [0, 100_000])
def test_partitions_scale_with_pair_count_without_skew_from_frequent_pair(
    spark, copies
):
    session = create_session(spark, {settings.ROWS_PER_TASK: "100"})
    num_tasks = spark.sparkContext.defaultParallelism + 2
    num_rare = 50 * num_tasks
    records_df = session.range(num_rare + copies).selectExpr(
        "string(id % 2) AS healthcare_provider",
        "2020 AS year",
        "'x' AS one",
        f"string(least(id, {num_rare})) AS two",
    )
    pairs_df = counts.count_colocated_pairs(records_df, ["one", "two"], BY_YEAR.columns)
    result_df = counts.expand_pair_directions(
        counts.roll_up_all_grains(
            pairs_df, BY_YEAR, counts.PAIR_COLUMNS, counts.DIRECTIONS
        )
    )
    assert count_fixed_shuffle_partitions(result_df, "code") == num_tasks
    actual = tuples(result_df, "grain", "total_occurrences")
    for grain, num_groups in {
        "provider_year": 2,
        "provider": 2,
        "year": 1,
        "general": 1,
    }.items():
        frequent_pair_counts = [copies // num_groups] * 2 * num_groups if copies else []
        assert [count for name, count in actual if name == grain] == [
            1
        ] * 2 * num_rare + frequent_pair_counts
