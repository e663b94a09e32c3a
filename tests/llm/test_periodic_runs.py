"""Test periodic run detection and its recompression grammar against brute force on synthetic texts."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from episift.llm import queries
from episift.llm.loop_removal import remove_periodic_repeats
from episift.llm.periodic_runs import RunRule, find_periodic_runs
from episift.llm.recompression import BACKWARD, FORWARD, Grammar
from tests.llm.brute_force import (
    collapse_runs,
    build_periodic_run_report,
    runs_in,
    split_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    numbered,
    get_executed_plan,
    with_extra_columns,
)
from tests.support import create_df, tuples


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(["a", "A", "b", "é", "😀"], k=rng.randint(1, 3))
    return [
        word
        for _ in range(2)
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


def generate_repetitive_texts():
    rng = random.Random(1)
    sequences = [rng.choices("ab", k=rng.randrange(60)) for _ in range(300)]
    sequences += [
        generate_nested_repeats(rng, depth)[rng.randrange(3) :]
        for depth in [1, 2, 2] * 60 + [3] * 10
    ]
    sequences += [list(map(str, fibonacci_word(700))), *[["a"] * 3] * 4]
    sequences += [
        (generate_words(period, period) * 9)[:length]
        for period in (1, 2, 3, 17)
        for length in range(72)
    ]
    return [
        "".join(word + rng.choice([" ", "\n", "\t\x0b\x0c\r "]) for word in words)
        for words in sequences
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=4), st.integers(1, 6)),
        max_size=5,
    )
)
def test_longest_common_extensions_match_brute_force(segments):
    symbols = [symbol for pattern, repeats in segments for symbol in pattern * repeats]
    left_offsets, right_offsets = np.nonzero(~np.eye(len(symbols) + 1, dtype=bool))
    grammar = Grammar(np.array(symbols, np.int32))
    for direction, slice_from in {
        FORWARD: lambda offset: symbols[offset:],
        BACKWARD: lambda offset: symbols[:offset][::-1],
    }.items():
        expected = [
            len(os.path.commonprefix([slice_from(a), slice_from(b)]))
            for a, b in zip(left_offsets, right_offsets)
        ]
        assert (
            grammar.extensions(left_offsets, right_offsets, direction).tolist()
            == expected
        )


def test_repetitive_sequence_compresses_to_small_grammar():
    assert Grammar(np.array(fibonacci_word(200_000))).size < 250
    assert Grammar(np.zeros(200_000, np.int32)).size == 3


@pytest.mark.parametrize(
    "rule",
    [
        RunRule(),
        RunRule(min_words=1, min_repeats=2),
        RunRule(min_words=11, min_repeats=3),
    ],
)
def test_runs_and_collapsed_texts_match_brute_force(spark, rule):
    texts = generate_repetitive_texts()
    runs_df = find_periodic_runs(numbered(spark, texts), rule)
    for text, (_, runs, collapsed) in zip(
        texts, tuples(runs_df, "doc_id", "runs", "collapsed"), strict=True
    ):
        expected = runs_in(split_words(text), rule.min_words, rule.min_repeats)
        assert [tuple(run.values()) for run in runs] == expected, text
        assert collapsed == collapse_runs(split_words(text), expected), text
    assert "Exchange" not in get_executed_plan(runs_df)


def test_report_selects_first_longest_run(spark):
    texts = [*generate_repetitive_texts(), *EDGE_CASE_TEXTS, "a b " * 4 + "c " * 8]
    report = tuples(
        queries.run_digests(
            with_extra_columns(numbered(spark, texts), "longest", "start")
        )
    )
    assert report == [
        build_periodic_run_report(doc_id, split_words(text))
        for doc_id, text in enumerate(texts)
    ]
    assert report[-1][1:6] == (2, 0, 8, 2, 4000)


def test_finds_runs_in_text_longer_than_one_chunk(spark):
    passage = [f"word{index}" for index in range(90_000)]
    text = " ".join(["first", *passage * 4, *["la"] * 300_000])
    ((runs, collapsed),) = tuples(
        find_periodic_runs(numbered(spark, [text])), "runs", "collapsed"
    )
    assert [tuple(run.values()) for run in runs] == [
        (1, 360_000, 90_000),
        (360_001, 300_000, 1),
    ]
    assert collapsed == " ".join(["first", *passage, "la"])


def test_run_detection_handles_edge_cases(spark):
    rows = [(1, "no " * 6), (1, "no " * 6), (2, "no\xa0" * 9), (3, " \n"), (None, None)]
    docs = with_extra_columns(
        create_df(spark, "doc_id long, body string", rows), "runs", "collapsed", "text"
    )
    runs_df = find_periodic_runs(docs, text="body")
    assert runs_df.columns == docs.columns
    expected = [
        (1, [6], "no"),
        (1, [6], "no"),
        (2, [], "no\xa0" * 9),
        (3, [], ""),
        (None, [], ""),
    ]
    assert tuples(runs_df, "doc_id", "runs.length", "collapsed") == expected
    assert tuples(find_periodic_runs(docs.limit(0), text="body"), "runs") == []
    assert tuples(
        find_periodic_runs(spark.sql("SELECT string(X'61FF') AS text")), "collapsed"
    ) == [("a�",)]
    with pytest.raises(ValueError, match="at least twice"):
        RunRule(min_repeats=1)


def test_repeat_removal_matches_brute_force_and_removes_only_reported_spans(spark):
    texts = generate_repetitive_texts()
    cleaned_df = remove_periodic_repeats(numbered(spark, texts))
    for text, (_, cleaned_text, spans) in zip(texts, tuples(cleaned_df), strict=True):
        assert " ".join(split_words(cleaned_text)) == collapse_runs(
            split_words(text), runs_in(split_words(text), 6, 4)
        )
        removed = [
            offset for span in spans for offset in range(span["start"], span["end"])
        ]
        assert cleaned_text == "".join(
            np.delete(np.array(list(text), object), removed)
        ) and removed == sorted(set(removed))
    assert "Exchange" not in get_executed_plan(cleaned_df)


def test_repeat_removal_preserves_whitespace_and_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "Title\n\n  go on" + " go on" * 50_000 + "\n\tThe end\n"]
    docs = with_extra_columns(
        numbered(spark, texts).withColumnRenamed("text", "body"),
        "text",
        "runs",
        "row",
        "cut_spans",
    )
    cleaned_df = remove_periodic_repeats(docs.union(docs), text="body")
    expected = [(doc_id, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (6, "Title\n\n  go on\n\tThe end\n", 1)
    ]
    assert (
        cleaned_df.columns == docs.columns
        and tuples(cleaned_df, "doc_id", "body", "size(cut_spans)")[::2] == expected
    )
    assert (
        cleaned_df.count() == 14
        and tuples(remove_periodic_repeats(docs.limit(0), text="body"), "body") == []
    )
