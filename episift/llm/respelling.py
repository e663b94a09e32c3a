"""Normalize spelling by replacing variants with their canonical forms, or roots (:mod:`.spelling_variants`).

The variants table grows with the corpus, so no task is required to hold all of it. Each text's words are
joined against the table, and only the corrections that text needs are passed to the UDF that rewrites it.
"""

import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from episift.llm.batches import configure_arrow_batch_size, iter_values
from episift.llm.frames import fingerprint, pack_columns, unpack_columns
from episift.llm.spelling_variants import LATIN_LETTERS, extract_words
from episift.operators.joins import Lookup

_RESPELL_RESULT_TYPE = pa.struct({"text": pa.string(), "n_respelled": pa.int64()})
_TO_LOWERCASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPERCASE = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def respell(
    docs: DataFrame,
    variants: DataFrame,
    text: str = "text",
    letters: str = LATIN_LETTERS,
) -> DataFrame:
    """Replace each ``word`` in ``variants`` with its ``root``, and add the replacement count as ``n_respelled``.

    Words are maximal runs of ``letters``, as in :func:`.spelling_variants.extract_words`. All-caps words stay
    uppercase, and a leading capital (A-Z) is preserved. If a word has several roots, the one that sorts first is used.

    Texts with no variants, including null and empty ones, are unchanged. Long texts are not truncated.
    Variants with a null word or root are ignored. Duplicate rows and other columns are preserved, but an
    existing ``n_respelled`` column is overwritten. Empty input returns an empty DataFrame.
    Calls :func:`.batches.configure_arrow_batch_size`.
    """
    configure_arrow_batch_size(docs.sparkSession)
    roots = Lookup.stored(
        variants.where("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    original = F.col(text).cast("string")
    packed_docs = pack_columns(docs, text=original, text_key=fingerprint(original))
    matched_words = roots.join(
        extract_words(packed_docs.drop("row"), letters=letters), ["word"], "inner"
    )
    corrections = Lookup.stored(
        matched_words.groupBy("text_key").agg(
            F.collect_set(F.struct("word", "root")).alias("fixes")
        )
    )

    @F.arrow_udf(from_arrow_type(_RESPELL_RESULT_TYPE))
    def respell_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = (
                (row["text"], dict(row["roots"] or ())) for row in iter_values([batch])
            )
            yield pa.array(
                [_respell_text(*args, letters) for args in inputs], _RESPELL_RESULT_TYPE
            )

    # Only send texts that contain a variant to the Python worker.
    text_to_fix = F.when(F.isnotnull("fixes"), F.make_valid_utf8("text"))
    udf_input = F.struct(
        text_to_fix.alias("text"), F.map_from_entries("fixes").alias("roots")
    )
    result = corrections.join(
        packed_docs, ["text_key"], salt_by=["text_key"]
    ).withColumn("new", respell_batches(udf_input))
    updated_row = F.col("row").withField(text, F.coalesce("new.text", "text"))
    return unpack_columns(
        result.select(updated_row.alias("row"), "new.n_respelled"), "n_respelled"
    )


def _respell_text(
    text: str | None, roots: Mapping[str, str], letters: str
) -> tuple[str | None, int]:
    if text is None:
        return None, 0
    parts, last_end = [], 0
    for match in regex.finditer(f"[{letters}]+", text):
        if (root := roots.get(match[0].translate(_TO_LOWERCASE))) is not None:
            parts.append(text[last_end : match.start()] + _match_case(match[0], root))
            last_end = match.end()
    return "".join(parts) + text[last_end:], len(parts)


def _match_case(original: str, root: str) -> str:
    if len(original) > 1 and original.isupper():
        return root.translate(_TO_UPPERCASE)
    return (
        root[:1].translate(_TO_UPPERCASE) + root[1:]
        if original[0] in string.ascii_uppercase
        else root
    )
