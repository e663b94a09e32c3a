"""Segment texts into single-language passages using the per-position labels from :mod:`.language_id`.

Those labels are noisy on names, numbers and words shared between languages. They are smoothed by
minimizing the number of relabelled code points plus a penalty for each language change. The Viterbi
algorithm finds the exact optimum, with one step per run of identical labels.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from episift.llm.batches import iter_values
from episift.llm.expressions import extract_spans
from episift.llm.frames import pack_columns, unpack_columns
from episift.llm.language_id import UNDETERMINED, LanguageModel, identify_languages

_PASSAGES_TYPE = pa.list_(
    pa.struct({"lang_pred": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def split_by_language(
    docs: DataFrame,
    model: LanguageModel,
    change_cost: int = 30,
    text_column: str = "text",
) -> DataFrame:
    """Split ``text_column`` into one row per passage, adding ``lang_pred`` and code point offsets ``start`` and ``end``.

    A text's passages are contiguous. A language change costs as much as relabelling ``change_cost`` code points, so
    a passage must be longer than that at either end of a text, and more than twice that in the middle. Ties go
    to keeping the current language, then to the language name that sorts first by code point.

    A text that is null or has no letters becomes a single ``und`` passage. Long texts are never truncated. Each row,
    including duplicates, is processed independently, so there is no shuffle. Other columns are copied to each passage
    unless an added column has the same name, and empty input gives an empty result.
    """
    if change_cost < 0:
        raise ValueError(f"A change of language cannot cost {change_cost}")

    @F.arrow_udf(from_arrow_type(_PASSAGES_TYPE))
    def smooth_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    smooth_language_spans(spans, change_cost)
                    for spans in iter_values([batch])
                ],
                _PASSAGES_TYPE,
            )

    labelled = identify_languages(
        pack_columns(docs, text=F.col(text_column).cast("string")),
        model,
        with_spans=True,
    )
    segmented = labelled.select(
        "row",
        F.make_valid_utf8("text").alias("text"),
        smooth_spans("lang_spans").alias("spans"),
    )
    fallback_spans = f"array(struct('{UNDETERMINED}' AS lang_pred, 0 AS start, coalesce(length(text), 0) AS `end`))"
    segmented = segmented.withColumn(
        "spans", F.expr(f"if(size(spans) > 0, spans, {fallback_spans})")
    )
    passage_texts = F.when(
        F.size("spans") > 1, extract_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.array("text"))
    # Drop the full text before exploding so that it is not copied to every passage.
    without_full_text = segmented.select(
        F.col("row").withField(text_column, F.lit("")).alias("row"),
        "spans",
        passage_texts.alias("texts"),
    )
    passages = without_full_text.select(
        "row", F.inline_outer(F.arrays_zip("spans", "texts"))
    )
    passages = passages.select(
        F.col("row").withField(text_column, F.col("texts")).alias("row"), "spans.*"
    )
    return unpack_columns(passages, *_PASSAGES_TYPE.value_type.names)


def smooth_language_spans(
    spans: list[dict], change_cost: int
) -> list[tuple[str, int, int]]:
    """Smooth a text's ``lang_spans`` with the Viterbi algorithm and return each passage's language, start and end."""
    # For each language, the lowest-cost path so far that ends in it, as (cost, linked list of passages).
    best_paths = {
        language: (0, (language, 0, None))
        for language in sorted({span["lang"] for span in spans})
    }
    for span in spans:
        min_cost, min_cost_path = min(best_paths.values(), key=lambda entry: entry[0])
        for language, (cost, path) in best_paths.items():
            if min_cost + change_cost < cost:
                cost = min_cost + change_cost
                path = (language, span["start"], min_cost_path)
            best_paths[language] = (
                cost + (span["end"] - span["start"]) * (language != span["lang"]),
                path,
            )
    _, path = min(best_paths.values(), key=lambda entry: entry[0], default=(0, None))
    reversed_passages = []
    while path:
        language, start, path = path
        reversed_passages.append(
            (
                language,
                start,
                reversed_passages[-1][1] if reversed_passages else spans[-1]["end"],
            )
        )
    return reversed_passages[::-1]
