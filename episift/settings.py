"""Spark configuration used by the library, and a session builder with recommended defaults."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.episift.broadcastBytes"
SKEWED_GROUP_MIN_ROWS = "spark.episift.hotGroupMinRows"
ROWS_PER_TASK = "spark.episift.rowsPerTask"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods above 8000 bytes, which codegen for a 50-column stage can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs on wide tables generate more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "episift", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended configuration and any ``conf_overrides`` applied."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(conf_overrides or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_skewed_group_min_rows(spark: SparkSession) -> int:
    """Return the row count that a group in a large table must exceed to be split for skew."""
    return int(spark.conf.get(SKEWED_GROUP_MIN_ROWS, "100000"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows to aggregate per task in steps with high row fan-out."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))
