"""Tests that skew-resistant operators match standard windows and joins while keeping partitions balanced."""

import random

import pytest
from pyspark.sql import functions as F

from episift.operators import groups, slices
from episift.operators.joins import Lookup, join_on
from episift.operators.keys import KeyViolationError, assert_unique_key, key_violations
from episift.operators.samples import weighted_sample
from episift.operators.skew import salt_buckets_per_key, write_and_detect_hot_keys
from tests.support import create_df, count_spark_jobs, tuples

ORDERED_WINDOW = "OVER (PARTITION BY key ORDER BY day NULLS LAST, id)"


@pytest.fixture(scope="module")
def skewed(crowded_spark):
    """Return 3000 rows: a third share one hot key and day, a tenth have a null key, and the rest form small groups."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 1000
        + [None] * 300
        + [rng.choice("a𝔸～'\"\\") + str(rng.randrange(100)) for _ in range(1700)]
    )
    ids = rng.sample(range(-(2**62), 2**62 - 1), len(keys))
    rows = [
        (id_, key, 3 if key == "hot" else rng.choice([1, 2, 3, None]))
        for id_, key in zip(ids, keys)
    ]
    return create_df(crowded_spark, "id bigint, key string, day int", rows)


def largest_task_share(df, column):
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(column))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def find_skewed_keys(df):
    return tuples(
        df.select("key", salt_buckets_per_key(df, ["key"]).alias("pieces"))
        .where("pieces > 1")
        .distinct()
    )


def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    numbered_df = slices.with_row_number(skewed, ["key"], ["day", "id"], "number")
    assert tuples(numbered_df) == tuples(skewed, "*", f"row_number() {ORDERED_WINDOW}")
    assert largest_task_share(numbered_df, "number") < 0.2


def test_with_previous_matches_lag_across_range_partitions(skewed):
    lagged_df = groups.with_previous(skewed, ["key"], ["day", "id"], ["id", "day"])
    assert tuples(lagged_df) == tuples(
        skewed, "*", f"lag(id) {ORDERED_WINDOW}", f"lag(day) {ORDERED_WINDOW}"
    )
    assert largest_task_share(lagged_df, "previous_id") < 0.2


def test_global_rank_matches_window_rank(skewed):
    ranked_df = slices.with_rank(
        skewed,
        ["key", "day"],
        "rank",
        "id",
        {"size": F.count("*"), "first": F.min("id")},
    )
    tie_window = "OVER (PARTITION BY key, day)"
    expected_exprs = [
        "rank() OVER (ORDER BY key NULLS LAST, day NULLS LAST)",
        f"count(*) {tie_window}",
        f"min(id) {tie_window}",
    ]
    assert tuples(ranked_df) == tuples(skewed, "*", *expected_exprs)
    assert largest_task_share(ranked_df, "rank") < 0.2


def test_rank_uses_single_shuffle(skewed):
    plan = (
        slices.with_rank(skewed, ["key"], "rank", "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("+- Exchange") == 1
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_row_numbers_are_independent_of_partition_count(spark, skewed, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    numbered_df = slices.with_row_number(
        session.createDataFrame(skewed.toArrow()), ["key"], ["day", "id"], "number"
    )
    assert tuples(numbered_df) == tuples(skewed, "*", f"row_number() {ORDERED_WINDOW}")


def test_range_boundaries_are_computed_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    slices.RangePartitioner(
        spark.range(50_000).mapInArrow(count_rows, "id long"), ["id"]
    )
    assert rows_read.value == 50_000


def test_weighted_sample_is_bounded_and_unbiased_across_uneven_partitions(spark):
    df = spark.range(0, 900_000, 1, 3).union(spark.range(900_000, 1_000_000, 1, 40))
    sample = tuples(weighted_sample(df, 2000))
    assert 1900 < len(sample) <= 2000
    for bound in (100_000, 500_000, 900_000, 1_000_000):
        assert sum(
            weight for row_id, weight in sample if row_id < bound
        ) == pytest.approx(bound, abs=60_000)
    assert tuples(weighted_sample(spark.range(0, 9, 1, 2), 10**9)) == [
        (row_id, 1) for row_id in range(9)
    ]
    assert tuples(weighted_sample(df.limit(0), 10)) == []


@pytest.mark.parametrize("collation", ["en", "sv", "UNICODE_CI_AI"])
def test_collation_orders_ranks_without_merging_keys(skewed, collation):
    prefixed_key_expr = "concat(element_at(array('a', 'A', 'ä', 'B', 'z', ' '), int(pmod(id, 6)) + 1), key)"
    df = skewed.withColumn("key", F.expr(f"if(key = 'hot', key, {prefixed_key_expr})"))
    ranked_df = slices.with_rank(
        df, ["key", "day"], "rank", "id", {"size": F.count("*")}, collation
    )
    order_by = f"key COLLATE {collation} NULLS LAST, key, day NULLS LAST"
    expected_exprs = [
        f"rank() OVER (ORDER BY {order_by})",
        "count(*) OVER (PARTITION BY key, day)",
    ]
    assert tuples(ranked_df) == tuples(df, "*", *expected_exprs)
    assert largest_task_share(ranked_df, "rank") < 0.25


def test_rank_order_depends_on_collation_locale(spark):
    df = create_df(
        spark,
        "id int, name string",
        list(enumerate(["Zoe", "ada", "Ada", "ada", "Åsa", None])),
    )
    ranks_by_collation = {
        None: [2, 3, 1, 3, 5, 6],
        "en": [5, 1, 3, 1, 4, 6],
        "sv": [4, 1, 3, 1, 5, 6],
    }
    for collation, expected in ranks_by_collation.items():
        ranked_df = slices.with_rank(df, ["name"], "rank", "id", collation=collation)
        assert tuples(ranked_df, "id", "rank") == list(enumerate(expected))


def test_hot_keys_detected_on_write_need_no_extra_scan(skewed):
    spark = skewed.sparkSession
    stored_df = write_and_detect_hot_keys(skewed, ["key"])
    assert (
        count_spark_jobs(spark, lambda: salt_buckets_per_key(stored_df, ["key"])) == 0
    )
    assert count_spark_jobs(spark, lambda: salt_buckets_per_key(stored_df, ["day"])) > 0
    assert find_skewed_keys(stored_df) == [("hot", 6), (None, 2)]
    stats_df = groups.with_group_stats(
        stored_df.drop("day"), ["key"], {"size": F.count("*")}, like=stored_df
    )
    assert tuples(stats_df) == tuples(
        skewed, "id", "key", "count(*) OVER (PARTITION BY key)"
    )
    assert (
        salt_buckets_per_key(
            write_and_detect_hot_keys(skewed.limit(0), ["key"]), ["key"]
        )
        is None
    )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id > 1775000 THEN -2 ELSE id END AS key"
    )
    assert find_skewed_keys(
        write_and_detect_hot_keys(
            session.range(2_000_000).selectExpr(key_expr), ["key"]
        )
    ) == [(-2, 2), (-1, 7)]


def test_group_stats_match_window_aggregate_on_skewed_keys(skewed):
    stats_df = groups.with_group_stats(skewed, ["key"], {"size": F.count("*")})
    assert tuples(stats_df) == tuples(skewed, "*", "count(*) OVER (PARTITION BY key)")


def test_only_hot_keys_get_multiple_salt_buckets(skewed):
    buckets_by_key = dict(
        tuples(skewed.select("key", salt_buckets_per_key(skewed, ["key"])).distinct())
    )
    assert buckets_by_key["hot"] >= 5
    assert buckets_by_key[None] == 2
    assert sum(count > 1 for count in buckets_by_key.values()) < 8
    assert salt_buckets_per_key(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_is_salted(skewed, how):
    lookup_df = create_df(
        skewed.sparkSession,
        "key string, note int",
        [("hot", 1), ("hot", 2), (None, 3), ("a1", 4)],
    )
    lookup = Lookup.of(lookup_df)
    assert not lookup.is_small
    assert tuples(lookup.join(skewed, ["key"], how)) == tuples(
        join_on(skewed, lookup_df, ["key"], how)
    )


def test_lookup_size_is_measured_in_bytes(spark):
    assert Lookup.of(spark.range(100).selectExpr("id", "'short' AS text")).is_small
    assert not Lookup.of(
        spark.range(100).selectExpr("id", "repeat(string(id), 500000) AS text")
    ).is_small


def test_key_must_be_unique_and_non_null(spark):
    df = create_df(spark, "a int, b string", [(1, "x"), (1, "x"), (1, ""), (2, None)])
    assert tuples(key_violations(df, ["a", "b"])) == [
        (1, "x", 2, True, False),
        (2, None, 1, False, True),
    ]
    with pytest.raises(KeyViolationError, match="visits"):
        assert_unique_key(df, ["a", "b"], "visits")
    assert_unique_key(df.where("b = ''"), ["a", "b"])
