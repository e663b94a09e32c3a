"""Expressions for cleaning and parsing raw string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from episift.functions.sql_text import literal, quoted


def blank_to_null(column: str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty. Tabs are not trimmed."""
    return F.expr(f"nullif(trim({quoted(column)}), '')")


def default_if_blank(column: str, default: str) -> Column:
    """Replace null or blank strings with ``default``, leaving other values untrimmed."""
    quoted_col = quoted(column)
    return F.expr(f"if(trim({quoted_col}) <> '', {quoted_col}, {literal(default)})")


def recode(column: str, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches. Unmatched values become null if blank and otherwise pass through untrimmed."""
    quoted_col = quoted(column)
    when_clauses = " ".join(
        f"WHEN {quoted_col} = {literal(old)} THEN {literal(new)}"
        for old, new in replacements.items()
    )
    return F.expr(
        f"CASE {when_clauses} WHEN trim({quoted_col}) <> '' THEN {quoted_col} END"
    )


def whole_number(column: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a 32-bit integer, or null if invalid.

    The regex rejects tabs and newlines, which ``try_cast`` alone ignores. It also avoids the much
    slower exception that the cast throws and catches internally for each invalid value.
    """
    quoted_col = quoted(column)
    return F.expr(
        rf"if({quoted_col} RLIKE r'\A *+[+-]?[0-9]++ *+\z', try_cast({quoted_col} AS INT), NULL)"
    )


def ascii_upper(column: str) -> Column:
    """Convert a-z to uppercase, leaving all other characters unchanged."""
    return F.translate(
        column, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )
