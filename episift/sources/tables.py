"""Readers for the input tables. Each is a ``NAME.parquet`` file or folder, read with its declared schema."""

import re

from pyspark.sql import DataFrame, SparkSession

from episift.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    # A file stream source requires a folder or a glob. This glob matches the table as either a file or a folder.
    glob_pattern = (
        re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{data_dir}/{name}") + "[.]parquet"
    )
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(glob_pattern)
    )
