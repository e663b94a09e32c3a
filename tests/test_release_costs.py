"""Tests for the per-row cost of building a release. All records are synthetic."""

import re
from itertools import groupby

import pytest

from episift import settings
from episift.functions.fields import checksum
from episift.maternity.episodes import clean_episodes
from episift.operators import sums
from episift.sources.folders import materialize
from tests.support import get_physical_plan, records, create_session, tuples


def deduplicate_consecutive(values):
    return [value for value, _ in groupby(values)]


@pytest.mark.parametrize(
    ("size", "rows_per_task"), [(0, 10**6), (3000, 10**6), (3000, 20)]
)
def test_multi_grain_rollup_matches_spark_aggregation(spark, size, rows_per_task):
    conf = {
        settings.ROWS_PER_TASK: str(rows_per_task),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    counts_df = (
        create_session(spark, conf)
        .range(size)
        .selectExpr(
            "date_add(DATE '2020-01-01', nullif(int(id % 3), 0)) AS day",
            "nullif(id % 7, 0) AS site",
            "array('a', 'A', 'a ', '', NULL)[int(id % 5)] AS code",
            "int(2147483647 - id) AS n",
        )
    )
    grains = [("site",), ("site", "day"), (), ("day",)]
    actual = tuples(sums.roll_up_to_grains(counts_df, ["code"], grains, ["n"], tasks=7))
    for grain_index, grain in enumerate(grains):
        columns = (
            name if name in grain else f"int(NULL) AS {name}"
            for name in ("day", "site")
        )
        expected = tuples(
            sums.roll_up(counts_df, [*grain, "code"], ["n"]), *columns, "code", "n"
        )
        assert [row[1:] for row in actual if row[0] == grain_index] == expected


def test_group_keys_do_not_collide_when_key_space_exceeds_64_bits(spark):
    group_cols = [f"group{i}" for i in range(8)]
    df = spark.range(512).selectExpr(
        *(f"id % 256 AS {name}" for name in group_cols), "id DIV 256 AS code", "1 AS n"
    )
    rollup_df = sums.roll_up_to_grains(df, ["code"], [group_cols], ["n"], tasks=1)
    assert tuples(rollup_df.drop("grain_no")) == tuples(df)


@pytest.mark.parametrize("size", [0, 1000])
def test_checksum_is_exact_hash_sum_without_per_row_decimals(spark, size):
    df = spark.range(size).selectExpr("id % 7 AS a", "nullif(string(id % 3), '0') AS b")
    checksum_df = df.agg(checksum(["b", "a"]).alias("checksum"))
    assert checksum_df.first()[0] == sum(
        value for (value,) in tuples(df, "xxhash64(a IS NULL, a, b IS NULL, b)")
    )
    assert re.fullmatch(r"-?\d+", str(checksum_df.first()[0]))
    [partial_aggregate] = re.findall(
        r"partial_sum.*", get_physical_plan(df.agg(checksum(["b", "a"])))
    )
    assert "decimal" not in partial_aggregate


def test_clean_episodes_codegen_stays_within_jit_method_size_limit(spark):
    session = create_session(spark, {"spark.sql.codegen.hugeMethodLimit": "65535"})
    episodes_df = materialize(
        records(session.range(1), "maternity_episodes").selectExpr(
            "*", "1L AS file_row"
        )
    )
    stages = clean_episodes(episodes_df)._jdf.queryExecution().debug().codegenToSeq()
    assert (
        0
        < max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        <= 8000
    )
