"""Detect credentials in text using fixed regex patterns and formats learned from examples.

A probabilistic automaton (:mod:`.automata`) is fitted to each label's examples. The examples also define
the token shape: its allowed punctuation and minimum length. Every corpus token that matches a shape is
then scored by the log-likelihood ratio of its best format against ordinary text or a random baseline.
This detects keys of a known format even when the surrounding text gives no hint.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from episift.llm.automata import (
    ALPHABET,
    Automaton,
    baseline_log_likelihood,
    infer_format,
    fit_markov_chain,
)
from episift.llm.batches import iter_chunks, configure_arrow_batch_size, iter_values
from episift.llm.expressions import text_or_empty
from episift.llm.frames import bounded_sample, uniform
from episift.llm.pii import Recognizer

ORDINARY = "ordinary"
LEARNED = "learned"
MAX_LABELS = 256


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. The credential in capture ``group`` must have at least ``shortest`` characters."""

    kind: str
    expression: str
    group: int = 0
    shortest: int = 1

    def as_recognizer(self) -> Recognizer:
        """Convert the pattern to a ``secret`` recognizer for :mod:`.pii`, which detects and masks within the JVM."""

        def is_long_enough(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, self.expression, self.group))
                >= self.shortest
            )

        return Recognizer(
            "secret",
            self.expression,
            is_long_enough,
            0.9,
            "key|secret|token|password",
            trigger=None,
        )


class Shape(NamedTuple):
    """Token constraints: allowed punctuation ``marks``, those disallowed at the start or end, and minimum length."""

    marks: str
    never_first: str
    never_last: str
    shortest: int

    @classmethod
    def of(cls, examples: Collection[str]) -> "Shape":
        """Infer the most restrictive shape that matches all the examples."""
        marks = {char for example in examples for char in example if not char.isalnum()}
        disallowed_at_ends = (
            marks - {example[index] for example in examples} for index in (0, -1)
        )
        return cls(
            *("".join(sorted(chars)) for chars in (marks, *disallowed_at_ends)),
            min(map(len, examples)),
        )

    def tokens_in(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(start, token)`` for each maximal token in the text that matches this shape."""
        for match in re.finditer(
            f"[A-Za-z0-9{re.escape(self.marks)}]{{{self.shortest},}}", text
        ):
            left_stripped = match[0].lstrip(self.never_first)
            if len(token := left_stripped.rstrip(self.never_last)) >= self.shortest:
                yield match.end() - len(left_stripped), token


class Formats(NamedTuple):
    """Learned formats: an automaton per credential label, one for ordinary tokens, and the credential shapes."""

    credentials: dict[str, Automaton]
    ordinary: Automaton
    shapes: tuple[Shape, ...]

    def judge(self, token: str) -> tuple[str | None, float | None]:
        """Return a token's most likely format and its log-likelihood margin in bits over ordinary and random text."""
        if not self.credentials:
            return None, None
        best_score, label = max(
            (automaton.log_likelihood(token), label)
            for label, automaton in self.credentials.items()
        )
        return label, best_score - max(
            self.ordinary.log_likelihood(token), baseline_log_likelihood(token)
        )


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
_LONG_TOKEN = r"[A-Za-z0-9+/_-]{20,}"
_WHOLE_WORD = r"(?<=\s)[A-Za-z0-9+/_.=-]+(?=\s)"
_WORDS_FROM_CHARACTERS = 24
_SCORE_CACHE_SIZE = 2**16
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "format": pa.string(),
    "bits": pa.float64(),
}
_SPAN_LIST_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


def label_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Extract ``label`` and ``token`` training examples from a corpus: fixed-pattern matches and ``ordinary`` tokens.

    All other long tokens are labelled ordinary. Short tokens are plentiful, so only a few words from the middle
    of each text are sampled. Null and empty texts yield no examples, and long texts are not truncated. Duplicate
    rows yield duplicate examples. Other columns are ignored, and empty input returns an empty result.
    """
    full_text, stack_args = text_or_empty(text), []
    for pattern in PATTERNS:
        tokens = F.regexp_extract_all(
            full_text, F.lit(pattern.expression), pattern.group
        )
        stack_args += [F.lit(pattern.kind), F.lit(pattern.shortest), tokens]
    middle_text = F.substring(
        full_text, (F.length(full_text) / 2).cast("int"), _WORDS_FROM_CHARACTERS
    )
    for source_text, regex in ((full_text, _LONG_TOKEN), (middle_text, _WHOLE_WORD)):
        stack_args += [
            F.lit(ORDINARY),
            F.lit(1),
            F.regexp_extract_all(source_text, F.lit(regex), 0),
        ]
    tokens_by_label = docs.select(
        F.stack(F.lit(len(stack_args) // 3), *stack_args).alias(
            "label", "shortest", "tokens"
        )
    )
    tokens = tokens_by_label.withColumn("token", F.explode("tokens")).where(
        "length(token) >= shortest"
    )
    is_credential = F.col("token").rlike(
        "|".join(f"(?:{pattern.expression})" for pattern in PATTERNS)
    )
    return tokens.where((F.col("label") != ORDINARY) | ~is_credential).select(
        "label", "token"
    )


def learn_formats(
    examples: DataFrame, examples_per_label: int = 1000, max_token_length: int = 256
) -> Formats:
    """Learn a format for each ``label`` from its ``token`` values. The label ``ordinary`` marks non-secret tokens.

    Training uses at most ``examples_per_label`` distinct tokens per label, sampled by hash, of up
    to ``max_token_length`` characters. Nulls and tokens with characters outside the credential alphabet
    are ignored. Raises ``ValueError`` if there are more than 256 labels.
    """
    is_valid_token = F.col("token").rlike(
        rf"\A[{re.escape(ALPHABET)}]{{1,{max_token_length}}}\z"
    )
    valid_examples = examples.selectExpr("string(label)", "string(token)").where(
        F.col("label").isNotNull() & is_valid_token
    )
    sample = bounded_sample(
        valid_examples.distinct(), examples_per_label, uniform("token"), ["label"]
    )
    tokens_by_label = defaultdict(list)
    for label, token in sample.take(MAX_LABELS * examples_per_label + 1):
        tokens_by_label[label].append(token)
    if len(tokens_by_label) > MAX_LABELS:
        raise ValueError(f"Formats can be learned for at most {MAX_LABELS} labels")
    ordinary_tokens = set(tokens_by_label.pop(ORDINARY, ())).difference(
        *tokens_by_label.values()
    )
    # Deduplicate shapes that differ only in minimum length: the shortest matches all of their tokens.
    shapes = {
        shape[:-1]: shape
        for shape in sorted(map(Shape.of, tokens_by_label.values()), reverse=True)
    }
    automata = {
        label: infer_format(tokens) for label, tokens in tokens_by_label.items()
    }
    return Formats(automata, fit_markov_chain(ordinary_tokens), tuple(shapes.values()))


def find_secrets(
    docs: DataFrame, formats: Formats, text: str = "text", min_bits: float = 10.0
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each secret, with its best ``format`` and score in ``bits``.

    Every fixed-pattern match is reported regardless of score. A token that matches the shape of any format is
    reported as kind ``learned`` if it scores at least ``min_bits`` and is not fully covered by pattern matches or
    higher-scoring tokens. Offsets are in code points, end-exclusive. Spans are sorted by start, then in listed kind order.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned independently,
    including duplicates. Other columns are preserved, an existing ``spans`` column is overwritten, and
    empty input returns an empty result. Calls :func:`.batches.configure_arrow_batch_size`.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(_SPAN_LIST_TYPE))
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_token = lru_cache(_SCORE_CACHE_SIZE)(formats.judge)
        for texts in iter_chunks(iter_values(batches)):
            yield pa.array(
                [
                    _find_secret_spans(doc_text, formats.shapes, score_token, min_bits)
                    for doc_text in texts
                ],
                _SPAN_LIST_TYPE,
            )

    return docs.withColumn("spans", scan_texts(F.make_valid_utf8(text_or_empty(text))))


def _find_secret_spans(
    text: str,
    shapes: Iterable[Shape],
    score_token: Callable[[str], tuple],
    min_bits: float,
) -> list[tuple]:
    spans, coverage_mask = [], bytearray(len(text))

    def add_span(kind: str, start: int, end: int, credential: str) -> None:
        spans.append((kind, start, end, *score_token(credential)))
        coverage_mask[start:end] = b"\1" * (end - start)

    for kind, regex, group, min_length in PATTERNS:
        for match in re.finditer(regex, text, re.ASCII):
            if len(match[group]) >= min_length:
                add_span(kind, *match.span(), match[group])
    candidates = [
        candidate
        for shape in shapes
        for candidate in shape.tokens_in(text)
        if score_token(candidate[1])[1] >= min_bits
    ]
    for start, token in sorted(
        candidates, key=lambda candidate: -score_token(candidate[1])[1]
    ):
        if not all(coverage_mask[start : start + len(token)]):
            add_span(LEARNED, start, start + len(token), token)
    return sorted(spans, key=lambda span: span[1])
