"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episift.operators.joins import Lookup
from episift.operators.windows import top_n_per_group
from episift.sources.folders import materialize


def pack_columns(df: DataFrame, **keys: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``keys`` as top-level columns."""
    return df.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def unpack_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Undo :func:`pack_columns`, also keeping ``extra_columns``, which replace packed columns of the same name."""
    original_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in original_columns),
        *extra_columns,
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to make collisions negligible in any corpus."""
    # xxhash64 skips nulls, so hash a null flag for each column too.
    hash_inputs = [*map(F.isnull, columns), *columns]
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *hash_inputs)), 16, "0")
        for seed in range(2)
    )
    return F.unhex(F.concat(*hex_hashes))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across reruns and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bounded_sample(
    df: DataFrame, max_rows: int, sample_key: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest :func:`uniform` ``sample_key``, overall or per ``group_by`` group.

    Groups are first downsampled to a few times that size, which bounds the number of rows any task sorts.
    """
    keyed = materialize(
        df.withColumns({"_draw": sample_key, "_group": F.xxhash64(F.lit(0), *group_by)})
    )
    group_sizes = Lookup.stored(
        keyed.groupBy("_group").agg(F.count("*").alias("_size"))
    )
    downsampled = group_sizes.join(keyed, ["_group"]).where(
        f"_draw * _size < {2 * max_rows + 100}"
    )
    order_by = [F.col(name) for name in ("_draw", *df.columns)]
    return top_n_per_group(
        downsampled, ["_group"], order_by, max_rows, "_place"
    ).select(*df.columns)
