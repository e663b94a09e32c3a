"""Date expressions that are independent of the session's time zone and parser policy."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from episift.functions.sql_text import literal, quoted

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def day_first_date(column: str, separator: str = "/") -> Column:
    """Strictly parse a ``dd/MM/yyyy`` date using the given separator, returning null if invalid."""
    quoted_col = quoted(column)
    pattern = literal(
        rf"\Q{separator}\E".join([r"\A[0-9]{2}", "[0-9]{2}", r"(?!0000)[0-9]{4}\z"])
    )
    iso_date_sql = f"concat_ws('-', substr({quoted_col}, 7), substr({quoted_col}, 4, 2), substr({quoted_col}, 1, 2))"
    return F.expr(
        f"if({quoted_col} RLIKE {pattern}, try_cast({iso_date_sql} AS DATE), NULL)"
    )


def week_start(column: str) -> Column:
    """Return the Monday on or before the date."""
    return F.expr(f"date_sub({quoted(column)}, weekday({quoted(column)}))")


def month_start(column: str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(column, "month")


def iso_year(column: str) -> Column:
    """Return the ISO week-numbering year. For example, 2021-01-01 falls in the last week of 2020."""
    return F.expr(f"extract(YEAROFWEEK FROM {quoted(column)})")


def whole_weeks_between(start_col: str, end_col: str) -> Column:
    """Return the number of completed weeks from ``start_col`` to ``end_col``."""
    return F.expr(f"int(datediff({quoted(end_col)}, {quoted(start_col)}) DIV 7)")


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({quoted(column)})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, 86400000000)) DIV 86400000000))"
    )


def is_before(column: str, cutoff: datetime) -> Column:
    """Check whether a timestamp precedes ``cutoff``, which must be timezone-aware."""
    return F.expr(
        f"{quoted(column)} < timestamp_micros({(cutoff - _EPOCH) // timedelta(microseconds=1)})"
    )
