"""Row positions within a set of files that are split and read in parallel."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episift.operators.joins import Lookup
from episift.operators.slices import with_exclusive_prefix_sum
from episift.sources.folders import materialize

_SPLIT_KEY = ["_path", "_split_start"]
_METADATA_EXPRS = {
    "_path": "_metadata.file_path",
    "_split_start": "_metadata.file_block_start",
    "_serial": "monotonically_increasing_id()",
}
_POSITION_EXPRS = {
    "file_name": "url_decode(replace(substring_index(_path, '/', -1), '+', '%2B'))",
    "row_in_file": "_serial - _first + _before - _before_file + 1",
    "row_overall": "_serial - _first + _before + 1",
}


def with_file_position(
    scan_df: DataFrame,
    add_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
    **aliases: str
) -> DataFrame:
    """Add any of ``file_name``, ``row_in_file`` and ``row_overall`` to a file scan, under the given aliases.

    Positions are 1-based, and files are ordered by name. ``add_columns`` is a row-wise transformation
    whose result is materialized in the same pass.

    Rows are numbered within each split on read and materialized, then offset by the row counts
    of the preceding splits. The offsets table has one row per split and is never collected to the driver.
    """
    metadata_columns = {name: F.expr(expr) for name, expr in _METADATA_EXPRS.items()}
    numbered_df = materialize(add_columns(scan_df.withColumns(metadata_columns)))
    splits_df = numbered_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offsets_df = with_exclusive_prefix_sum(
        materialize(splits_df), _SPLIT_KEY, "_rows", "_before"
    )
    offsets_df = offsets_df.withColumn(
        "_before_file", F.min("_before").over(Window.partitionBy("_path"))
    )
    position_columns = {
        alias: F.expr(_POSITION_EXPRS[position]) for position, alias in aliases.items()
    }
    return (
        Lookup.stored(offsets_df)
        .join(numbered_df, _SPLIT_KEY)
        .withColumns(position_columns)
        .drop(*_METADATA_EXPRS, *offsets_df.columns)
    )
