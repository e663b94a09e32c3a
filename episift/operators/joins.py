"""Null-safe joins that handle key skew by broadcasting or salting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift import settings
from episift.functions.sql_text import format_identifiers, quoted
from episift.operators.skew import salt_buckets_per_key
from episift.sources.folders import materialize_with_metric

_SALT_COLUMN = "_salt"
_FIXED_WIDTH_TYPES = {
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "date",
    "timestamp",
}


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on same-named keys, with the left columns first."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a shuffle join that salts the hot keys of ``left`` and replicates only their matches in ``right``.

    The salt is a hash of the partition ID and the ``salt_by`` columns (all columns by default). This spreads even
    duplicate rows, and a retried task assigns each row the same salt regardless of read order.
    Pass ``like`` to detect hot keys from a table that has the same keys but is cheaper to scan.
    """
    num_buckets = salt_buckets_per_key(left if like is None else like, keys)
    if num_buckets is None:
        return join_on(left, right, keys, how)
    salt = F.expr(
        f"hash(spark_partition_id(), {format_identifiers(salt_by or left.columns)})"
    )
    salted_left = left.withColumn(_SALT_COLUMN, F.pmod(salt, num_buckets))
    replicated_right = right.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_on(salted_left, replicated_right, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table that uses a broadcast join if its measured size is small enough, and a salted join otherwise."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Create a lookup by scanning the table to measure its size. The table should be cheap to re-read."""
        return cls(table, table.selectExpr(_fits_broadcast(table)).first()[0])

    @classmethod
    def stored(cls, table: DataFrame) -> "Lookup":
        """Create a lookup by materializing the table to scratch storage, measuring its size during the write."""
        return cls(*materialize_with_metric(table, _fits_broadcast(table)))

    def renamed(self, column_mapping: Mapping[str, str]) -> "Lookup":
        """Return a copy with renamed columns, reusing the size measurement."""
        return replace(self, table=self.table.withColumnsRenamed(dict(column_mapping)))

    def where(self, condition: str) -> "Lookup":
        """Return a filtered copy, reusing the size measurement."""
        return replace(self, table=self.table.where(condition))

    def join(
        self,
        left: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        like: DataFrame | None = None,
        salt_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``left`` to the lookup table. See :func:`salted_join` for ``like`` and ``salt_by``."""
        if self.is_small:
            return join_on(left, F.broadcast(self.table), keys, how)
        return salted_join(left, self.table, keys, how, like, salt_by)

    def join_to(
        self, right: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the lookup table, as the left side, to a much larger table. Neither side may have hot keys.

        A small lookup pre-filters ``right`` with a broadcast semi join, so the full table is scanned but not shuffled.
        """
        if self.is_small:
            right = join_on(
                right, F.broadcast(self.table.select(*keys)), keys, "left_semi"
            )
        return join_on(self.table, right, keys, how)


def _fits_broadcast(table: DataFrame) -> str:
    """Build a SQL aggregate that checks whether the table's estimated memory size is within the broadcast threshold."""
    size_exprs = [f"{16 + 8 * len(table.columns)}L"] + [
        f"coalesce(octet_length(string({quoted(name)})), 0)"
        for name, dtype in table.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    return f"coalesce(sum({' + '.join(size_exprs)}), 0) <= {settings.get_broadcast_threshold(table.sparkSession)}"
