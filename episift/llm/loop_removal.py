"""Remove periodic repeats (:mod:`.periodic_runs`) from texts, preserving the remaining content and formatting."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from episift.llm.batches import iter_values
from episift.llm.frames import pack_columns, unpack_columns
from episift.llm.periodic_runs import RunRule, find_periodic_runs

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_periodic_repeats(
    docs: DataFrame, rule: RunRule = RunRule(), text: str = "text"
) -> DataFrame:
    """Remove the words after the first period of each run, along with the whitespace preceding each word.

    Keeps the same words as the ``collapsed`` column, but preserves line breaks and indentation. ``cut_spans`` holds the
    ``start`` and ``end`` of each removed span as code point offsets into the original; overlapping spans are merged.

    Texts without runs, including null and empty texts, are unchanged and have no spans. Texts of any length are
    processed in full, and every row, including duplicates, is processed independently, so there is no shuffle and
    streaming is supported. Other columns are preserved, except an existing ``cut_spans``. Empty input gives empty output.
    """

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def collapse_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_collapse_runs(**row) for row in iter_values([batch])], _RESULT_TYPE
            )

    with_runs = find_periodic_runs(
        pack_columns(docs, text=F.col(text).cast("string")), rule
    )
    # Only texts that contain a run are serialized to Python a second time.
    repetitive_text = F.when(F.size("runs") > 0, F.make_valid_utf8("text"))
    result = with_runs.withColumn(
        "cut", collapse_runs_udf(F.struct(repetitive_text.alias("text"), "runs"))
    )
    updated_row = F.col("row").withField(text, F.coalesce("cut.text", "text"))
    return unpack_columns(
        result.select(updated_row.alias("row"), F.col("cut.spans").alias("cut_spans")),
        "cut_spans",
    )


def _collapse_runs(text: str | None, runs: list[dict]) -> dict:
    if text is None:
        return {"text": None, "spans": []}
    word_ends = [word.end() for word in _WORD_PATTERN.finditer(text)]
    spans = []
    for start_word, end_word in sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    ):
        start, end = word_ends[start_word - 1], word_ends[end_word - 1]
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return {
        "text": "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        ),
        "spans": spans,
    }
