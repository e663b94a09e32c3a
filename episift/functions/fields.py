"""Expressions over the fields of one record."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from episift.functions.sql_text import (
    break_codegen_if_wide,
    format_literals,
    quoted,
    build_balanced_sum,
)

# Sentinel IDs that do not identify a single person.
PLACEHOLDER_IDS = ("", "UNLINKED")


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null columns in each row. Empty strings count as non-null."""
    count_sql = build_balanced_sum(
        [f"int({quoted(column)} IS NOT NULL)" for column in columns]
    )
    return F.expr(break_codegen_if_wide(count_sql, len(columns)))


def any_null(columns: Sequence[str]) -> Column:
    """Check whether any of the columns is null."""
    return F.expr(
        " OR ".join(f"{quoted(column)} IS NULL" for column in columns) or "false"
    )


def to_yes_no_flag(condition: str) -> Column:
    """Convert an SQL condition to a 'Y' or 'N' flag; null maps to 'N'."""
    return F.expr(f"if({condition}, 'Y', 'N')")


def is_valid_person_id(column: str) -> Column:
    """Check that an ID is neither null nor a placeholder."""
    return F.expr(
        f"{quoted(column)} IS NOT NULL AND {quoted(column)} NOT IN ({format_literals(PLACEHOLDER_IDS)})"
    )


def checksum(columns: Sequence[str]) -> Column:
    """Build an order-independent checksum aggregate. Null indicators are included because hashing skips nulls.

    The checksum is the exact sum of the row hashes. Each hash is split into three chunks, summed as 64-bit
    integers with headroom for 2^41 rows, because a decimal sum allocates several objects per row.
    """
    hash_inputs = ", ".join(
        f"{quoted(column)} IS NULL, {quoted(column)}" for column in sorted(columns)
    )
    masks = {0: 2**22 - 1, 22: 2**22 - 1, 44: -1}
    partial_sums = [
        f"cast(sum(shiftright(xxhash64({hash_inputs}), {shift}) & {mask}) AS DECIMAL(19)) * {2**shift}BD"
        for shift, mask in masks.items()
    ]
    return F.expr(f"coalesce({build_balanced_sum(partial_sums)}, 0)")
