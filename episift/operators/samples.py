"""Single-pass, bounded-size sampling of a table with an unknown row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT_COLUMN = "_weight"
# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
ROWS_PER_TASK_ID = 2**33

_FULLY_SAMPLED_ROWS = 256


def weighted_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` rows, adding ``_weight``, the number of input rows each one represents.

    The total weight of any subset is an unbiased estimate of its input row count. Each task keeps its first
    256 rows, then keeps row n with probability 256 / n and weights it by the inverse. A task therefore emits
    a few thousand rows regardless of input size, none weighing more than 1/256 of its input. The samples are
    merged by hashing rows into ``sample_size`` buckets. Each bucket selects one row with probability
    proportional to its weight and assigns it the bucket's total weight.

    The sample depends on the input partitioning. Use it for load balancing, not for computing results.
    """
    indexed = df.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
    )
    weighted = indexed.withColumn(
        WEIGHT_COLUMN,
        F.expr(f"greatest(1, serial % {ROWS_PER_TASK_ID} / {_FULLY_SAMPLED_ROWS})"),
    )
    buckets = weighted.where(
        f"{_deterministic_uniform(0)} * {WEIGHT_COLUMN} <= 1"
    ).groupBy(F.expr(f"pmod(xxhash64(serial), {sample_size})"))
    merged = buckets.agg(
        F.expr(
            f"min_by(row, -ln({_deterministic_uniform(1)}) / {WEIGHT_COLUMN}) AS row"
        ),
        F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
    )
    return merged.select("row.*", WEIGHT_COLUMN)


def _deterministic_uniform(seed: int) -> str:
    """Build a SQL expression for a uniform pseudorandom number in (0, 1] that is stable across task retries."""
    return f"((pmod(xxhash64({seed}, serial), {2**53}) + 1) / {2**53})"
