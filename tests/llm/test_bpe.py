"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from episift.llm import queries
from episift.llm.bpe import Vocabulary, decode_texts, encode_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    numbered,
    get_executed_plan,
    with_extra_columns,
)
from tests.support import create_df, tuples


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_bpe_vocabulary()


def test_encode_matches_library_on_random_text(library, vocabulary):
    # Synthetic text, deliberately randomized for this test.
    fragments = [
        *"aaeeth  \n\t\r'-=.0019",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|",
        "é",
        "日本",
        "😀",
        "\x00",
        "\x1c",
        "\x85",
    ]
    fragments += ["\xa0", " ", "²", "՘", "\U000323b0", "\U00010d4a", " the", "ing"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(4000)]
    texts += [chr(rng.randrange(0xE000, 0x34000)).join("a1! ") for _ in range(4000)]
    texts += [
        pattern * repeats
        for pattern in ("a", "ab", "=", " ", "\n", "0", "aab")
        for repeats in (*range(70), 30_001)
    ]
    ids = vocabulary.encode(texts)
    assert ids.to_pylist() == [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("texts", [[], [""], ["a"], ["<|endoftext|>"], [" a", ""]])
def test_encode_matches_library_on_trivial_batches(library, vocabulary, texts):
    assert vocabulary.encode(texts).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_decode_matches_library_on_random_ids(library, vocabulary):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(94, 256), 262, 50256, 60000], k=rng.randrange(9))
        for _ in range(2000)
    ]
    decoded = vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary):
    input_df = with_extra_columns(
        numbered(spark, EDGE_CASE_TEXTS), "token_ids", "decoded", "other"
    )
    decoded_df = decode_texts(
        encode_texts(input_df.union(input_df), vocabulary), vocabulary
    )
    assert decoded_df.columns == input_df.columns
    assert tuples(decoded_df, "doc_id", "decoded") == sorted(
        [*enumerate(text or "" for text in EDGE_CASE_TEXTS)] * 2
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert encode_texts(input_df.limit(0), vocabulary).count() == 0
    invalid_ids_df = create_df(
        spark, "token_ids array<long>", [(None,), ([None, 64, -1],)]
    )
    assert tuples(decode_texts(invalid_ids_df, vocabulary), "decoded") == [
        ("",),
        ("a",),
    ]


def test_round_trip_report_encodes_each_document_once(spark, data_root, library):
    expected = []
    for doc in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                digest(",".join(map(str, ids))),
                digest(doc["text"] or ""),
            )
        )
    report_df = queries.token_round_trip(spark, f"{data_root}/sf0.01")
    assert get_executed_plan(report_df).count("ArrowEvalPython") == 1
    assert tuples(report_df) == sorted(expected)
