"""Native expressions over arrays and spans of text, none of them quadratic in the length of a row."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Running totals, or with ``F.greatest`` maxima, of an array of natural numbers. Each pass doubles its reach."""

    def extend(totals: Column, step: Column) -> Column:
        reach = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            totals,
            lambda total, at: combine(
                total, F.coalesce(F.get(totals, at - reach), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, extend
        )

    return let(numbers, scan)


def span(start: Column, end: Column) -> Column:
    """A stretch of a text in code points, from 0, without its ``end``."""
    return F.struct(start.alias("start"), end.alias("end"))


def extract_spans(text: Column, spans: Column) -> Column:
    """The text under each span. It is cut in UTF-32, where a position is found without a scan from the start."""

    def cut(wide: Column, at: Column) -> Column:
        piece = F.substring(wide, 4 * at["start"] + 1, 4 * (at["end"] - at["start"]))
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), piece), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda wide: F.transform(spans, lambda at: cut(wide, at)),
    )


def text_or_empty(column: str) -> Column:
    """A column as text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
