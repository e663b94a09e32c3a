"""Finding and masking personal data, in native expressions that need no shuffle.

A pattern proposes spans, a checksum or a rule of form confirms them, and the words nearby raise or
lower their score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episift.llm.expressions import extract_spans, let, prefix_scan, span, text_or_empty

MIN_SCORE = 0.45
_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.25, 0.2
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    Every match of ``pattern`` holds a character of the class ``trigger``; texts without any are not
    searched. Kinds without a trigger are searched for in every text, after the others. A match that
    ``confirms`` accepts starts at ``score``. ``supporting`` and ``doubting`` are alternatives of
    lower-case words, looked for on both sides, up to the kind's next match.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str = "order|invoice|serial|tracking|isbn|version|example|sample"
    trigger: str | None = "0-9"


def passes_luhn(value: Column) -> Column:
    """Whether there are 13 to 19 digits, of which the last is the Luhn check digit."""

    def check(digits: Column) -> Column:
        terms = F.transform(
            F.reverse(digits), lambda digit, place: digit * (1 + place % 2)
        )
        total = F.aggregate(
            terms,
            F.lit(0),
            lambda total, term: total + F.when(term > 9, term - 9).otherwise(term),
        )
        return F.size(digits).between(13, 19) & (total % 10 == 0)

    return let(_extract_digits(value), check)


def passes_mod_97(value: Column) -> Column:
    """Whether an international bank account number has a possible length and the right check digits."""

    def append(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    symbols = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))),
        F.lit("[A-Z0-9]"),
        0,
    )
    numbers = F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int"))
    return let(
        numbers,
        lambda each: F.size(each).between(15, 34)
        & (F.aggregate(each, F.lit(0), append) == 1),
    )


def passes_mod_11(value: Column) -> Column:
    """Whether ten digits, weighted from 10 down to 1, add up to a multiple of 11."""
    terms = F.transform(
        _extract_digits(value), lambda digit, place: digit * (10 - place)
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 11 == 0


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


# Lookbehinds and possessive repeats change no match. They keep the search linear, and its stack
# flat, on very long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.9,
        "e-?mail|mailto|contact|write",
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda part: part.cast("double") <= 255
        ),
        0.7,
        "ip|address|host|server|client|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        passes_luhn,
        0.8,
        "card|credit|debit|visa|mastercard|amex|payment",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.size(_extract_digits(value)).between(9, 15),
        0.7,
        "(tele)?phone|tel|call|mobile|fax",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.8,
        "iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        0.5,
        "ssn|social security",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        lambda value: value.rlike(r"^\(?[2-9]"),
        0.5,
        "(tele)?phone|tel|call|mobile|fax",
    ),
    Recognizer(
        "patient_number",
        r"(?<![0-9])[0-9]{3} ?[0-9]{3} ?[0-9]{4}(?![0-9])",
        passes_mod_11,
        0.3,
        "nhs|patient|hospital",
    ),
)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of all personal data, by kind and then start.

    Positions are code points, without the end. Each kind takes its leftmost matches that do not
    overlap, and does not try a failed one again; different kinds may overlap. At the default
    ``min_score``, no context removes a confirmed email, ip, card, phone or iban.

    Null and empty texts have no spans, and texts of any length are searched whole. Each row,
    repeated or not, is searched by itself. Other columns are kept, except one named ``spans``, and
    an empty table stays empty.
    """
    return docs.withColumn(
        "spans", _find_all_spans(text_or_empty(text), recognizers, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace what :func:`find_personal_data` finds by a mark such as ``<EMAIL>``, and change nothing else.

    Spans that overlap become one mark, of the kind that starts first. A null text stays null.
    """
    whole = F.col(text).cast("string")

    def masked(spans: Column) -> Column:
        in_order = F.transform(
            spans,
            lambda at: F.struct(
                at["start"].alias("start"), -at["end"], at.alias("found")
            ),
        )
        in_order = F.sort_array(in_order)["found"]
        return F.when(F.size(spans) == 0, whole).otherwise(
            let(in_order, lambda each: _mask_spans(whole, each))
        )

    return docs.withColumn(
        text, let(_find_all_spans(text_or_empty(text), recognizers, min_score), masked)
    )


def _find_all_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    def likely(kinds: Sequence[Recognizer]) -> Column:
        confirmed = F.concat(
            *(_find_confirmed_spans(text, recognizer) for recognizer in kinds)
        )
        return F.filter(confirmed, lambda found: found["score"] >= min_score)

    spans = F.array().cast(_SPANS_TYPE)
    if triggered := [recognizer for recognizer in recognizers if recognizer.trigger]:
        worth_searching = text.rlike(
            f"[{''.join(sorted({recognizer.trigger for recognizer in triggered}))}]"
        )
        spans = F.when(worth_searching, likely(triggered)).otherwise(spans)
    others = [recognizer for recognizer in recognizers if not recognizer.trigger]
    return F.concat(spans, likely(others)) if others else spans


def _find_confirmed_spans(text: Column, recognizer: Recognizer) -> Column:
    """Matches alternate with the gaps between them, so running lengths give positions and the gaps give context."""

    def described(values: Column, gaps: Column, ends: Column) -> Column:
        def describe(value: Column, place: Column) -> Column:
            found = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (ends[place] - F.length(value)).alias("start"),
                ends[place].alias("end"),
                _score(recognizer, gaps[place], gaps[place + 1]).alias("score"),
            )
            return F.when(recognizer.confirms(value), found)

        return F.filter(F.transform(values, describe), lambda found: found.isNotNull())

    def located(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, place: F.length(gaps[place]) + F.length(value)
        )
        return let(prefix_scan(steps), lambda ends: described(values, gaps, ends))

    def if_any(values: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: located(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), if_any)


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    nearby = F.concat_ws(
        " ",
        F.substr(before, F.lit(-_CONTEXT_BEFORE)),
        F.substring(after, 1, _CONTEXT_AFTER),
    )
    support, doubt = (
        nearby.rlike(rf"(?i)\b(?:{words})\b").cast("int")
        for words in (recognizer.supporting, recognizer.doubting)
    )
    return F.round(
        F.least(F.lit(1.0), recognizer.score + _SUPPORT * support - _DOUBT * doubt), 6
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def rebuilt(masked_until: Column) -> Column:
        def gap(start: Column, place: Column) -> Column:
            return span(
                start,
                F.greatest(
                    start, F.coalesce(F.get(spans, place)["start"], F.length(text))
                ),
            )

        def mark(found: Column, place: Column) -> Column:
            name = F.concat(F.lit("<"), F.upper(found["kind"]), F.lit(">"))
            return F.when(found["start"] >= masked_until[place], name)

        kept = extract_spans(text, F.transform(masked_until, gap))
        return F.array_join(
            F.zip_with(
                kept, F.transform(spans, mark), lambda a, b: F.concat_ws("", a, b)
            ),
            "",
        )

    return let(
        prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest), rebuilt
    )
