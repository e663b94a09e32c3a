"""Expressions that combine a record's sparse code columns.

A code is the entire column value and is matched exactly. The standard reports count empty strings
as codes; analyses that interpret the codes exclude them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from episift.functions.sql_text import break_codegen_if_wide, format_identifiers, quoted


def non_empty_codes(fields: Sequence[str]) -> Column:
    """Return an array of the non-null, non-empty values in field order, including duplicates."""
    values_sql = ", ".join(f"coalesce({quoted(field)}, '')" for field in fields)
    return F.expr(
        break_codegen_if_wide(
            f"array_remove(cast(array({values_sql}) AS ARRAY<STRING>), '')", len(fields)
        )
    )


def distinct_codes(fields: Sequence[str]) -> Column:
    """Return an array of the distinct non-null, non-empty values, sorted by code point."""
    return F.sort_array(F.array_distinct(non_empty_codes(fields)))


def concat_codes(fields: Sequence[str]) -> Column:
    """Join and enclose the non-null values with commas, such as ``,a,b,``, or ``,`` if all are null."""
    return F.expr(f"concat_ws(',', '', {format_identifiers(fields)}, '')")
