"""Tests that salted joins match standard join row counts and distribute a hot key across partitions."""

import pytest
from pyspark.sql import functions as F

from episift.operators.joins import salted_join
from tests.support import create_df, tuples


@pytest.mark.parametrize(
    "how, matched",
    [("inner", 4000), ("left", 4800), ("left_semi", 4000), ("left_anti", 800)],
)
def test_salted_join_distributes_hot_key_with_identical_rows(
    crowded_spark, how, matched
):
    skewed_df = crowded_spark.range(4800, numPartitions=48).selectExpr(
        "if(id % 6 = 0, 'unlisted', NULL) AS code"
    )
    lookup_df = create_df(
        crowded_spark, "code string, name string", [(None, "missing"), ("A", "unused")]
    )
    partition_ids_df = salted_join(skewed_df, lookup_df, ["code"], how).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = [
        size for _, size in tuples(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == matched
    assert max(partition_sizes) <= 2000
