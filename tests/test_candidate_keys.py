"""Test candidate key comparison against hand-computed results. All records and match labels are synthetic."""

from episift import settings
from episift.duplicates.candidate_keys import compare_keys
from tests.support import (
    count_fixed_shuffle_partitions,
    create_df,
    create_session,
    tuples,
)


def test_counts_duplicate_groups_and_labelled_pairs_for_every_key_subset(spark):
    records = [
        (1, "A", None),
        (2, "A", None),
        (3, "A", "1"),
        (4, "a", "1"),
        (5, None, ""),
    ]
    labelled_pairs = [
        (1, 2, 1),
        (2, 1, 1),
        (1, 2, 0),
        (1, 3, 1),
        (3, 4, 0),
        (5, 5, 1),
        (1, 9, 1),
        (1, 2, None),
        (1, 2, 2),
    ]
    comparison_df = compare_keys(
        create_df(spark, "record_id long, person string, sex string", records),
        create_df(
            spark,
            "left_record_id long, right_record_id long, same_episode int",
            labelled_pairs,
        ),
        ["person", "sex"],
    )
    assert tuples(comparison_df) == [
        ("person", 3, 3, 3, 4, 0, 1),
        ("person,sex", 4, 2, 2, 3, 1, 1),
        ("sex", 3, 4, 2, 3, 1, 2),
    ]


def test_partitions_scale_with_row_count_without_placeholder_id_skew(spark):
    session = create_session(spark, {settings.ROWS_PER_TASK: "100"})
    labelled_pairs_df = create_df(
        session, "left_record_id long, right_record_id long, same_episode int", []
    )
    num_partitions = spark.sparkContext.defaultParallelism + 2
    num_people = 50 * num_partitions
    records_df = session.range(num_people + 300, numPartitions=2).selectExpr(
        "id AS record_id",
        "if(id < 300, 'UNLINKED', string(id)) AS person",
        "string(id % 2) AS sex",
    )
    comparison_df = compare_keys(records_df, labelled_pairs_df, ["person", "sex"])
    assert count_fixed_shuffle_partitions(comparison_df, "person") == num_partitions
    assert tuples(
        comparison_df, "key_fields", "families", "duplicate_rows", "largest_family"
    ) == [
        ("person", num_people + 1, 300, 300),
        ("person,sex", num_people + 2, 300, 150),
        ("sex", 2, num_people + 300, num_people // 2 + 150),
    ]
