"""Test spelling variants against an all-pairs comparison. The words and their misspellings are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from episift.llm import spelling_variants
from episift.llm.respelling import respell
from episift.llm.sorted_scan import SortedWords
from episift.llm.spelling_variants import (
    VariantRule,
    group_spelling_variants,
    extract_words,
)
from tests.llm.brute_force import (
    extract_letter_tokens,
    is_one_edit_apart,
    build_variant_report,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    numbered,
    with_extra_columns,
)
from tests.support import create_df, tuples


def create_words_df(spark, words):
    return create_df(spark, "word string", [(word,) for word in words])


def repeat_with_skew(words):
    rng = random.Random(1)
    return [
        word
        for word in sorted(words)
        for _ in range(rng.choice([1, 2, 2, 2, 3, 19, 20, 20, 30, 200]))
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sets(st.text("ab\x00😀", min_size=1, max_size=6), min_size=1, max_size=40),
        min_size=1,
        max_size=3,
    )
)
def test_scan_finds_all_pairs_within_blocks_and_none_across_blocks(blocks):
    entries = [
        (block_id, word)
        for block_id, words in enumerate(blocks)
        for word in sorted(words)
    ]
    block_ids, words = zip(*entries)
    expected = [
        (i, j)
        for i, j in combinations(range(len(words)), 2)
        if block_ids[i] == block_ids[j] and is_one_edit_apart(words[i], words[j])
    ]
    left_indices, right_indices, _ = SortedWords(
        words, np.diff(block_ids, prepend=-1) != 0
    ).near_pairs()
    assert sorted(zip(left_indices, right_indices)) == expected


def test_scan_reuses_rows_and_skips_ranges(monkeypatch):
    words = sorted(set(generate_words(1, 20_000)))
    add_row = SortedWords._add_row
    row_counts = []
    monkeypatch.setattr(
        SortedWords,
        "_add_row",
        lambda *args: row_counts.append(len(args[2])) or add_row(*args),
    )
    SortedWords(words, np.arange(len(words)) == 0).near_pairs()
    assert len(words) > 7000 and sum(row_counts) < 100 * len(words)


@pytest.mark.parametrize(
    "rule", [VariantRule(), VariantRule(min_length=1, min_count=1, dominance=1.5)]
)
def test_variant_groups_match_brute_force(spark, rule):
    rng = random.Random(2)
    tokens = repeat_with_skew(
        {"".join(rng.choices("aaé～𝔸", k=rng.randint(1, 9))) for _ in range(2500)}
    )
    expected = build_variant_report(
        tokens, rule.min_length, rule.min_count, rule.dominance
    )
    assert (
        tuples(group_spelling_variants(create_words_df(spark, tokens), rule))
        == expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_words_with_shared_prefix_and_suffix_are_split_into_bounded_blocks(
    crowded_spark, monkeypatch
):
    original_scan = spelling_variants._scan

    def scan_with_size_limit(blocks):
        if max(blocks["block"].value_counts().field("counts").to_pylist()) > 40:
            raise MemoryError("A block is above its 600 letters")
        return original_scan(blocks)

    monkeypatch.setattr(spelling_variants, "_scan", scan_with_size_limit)
    rng = random.Random(3)
    tokens = repeat_with_skew(
        {
            f"counter{''.join(rng.choices('abc', k=rng.randint(5, 7)))}ing"
            for _ in range(900)
        }
    )
    assert tuples(
        group_spelling_variants(
            create_words_df(crowded_spark, tokens), block_letters=600
        )
    ) == build_variant_report(tokens)


def test_variant_chains_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = {"abcdefgh"[:length]: 2**length for length in range(1, 9)} | {
        "xa": 1,
        "xé": 4,
        "xz": 4,
    }
    words_df = create_words_df(
        spark, [word for word, n in counts.items() for _ in range(n)]
    )
    actual = {
        word: rest
        for word, *rest in tuples(
            group_spelling_variants(words_df, VariantRule(1, 1, dominance=2))
        )
    }
    assert actual["a"] == ["ab", "abcdefgh", 2, 2, 4]
    assert actual["abcdefgh"] == [None, "abcdefgh", 256, 1, None]
    assert actual["xa"] == ["xz", "xz", 1, 3, 4]


def test_extract_words_tokenizes_latin_letters_and_lowercases_only_ascii(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉTÉ Straße, x×y don't ŒUF a1B"]
    docs_df = with_extra_columns(numbered(spark, texts), "word", "n")
    assert extract_words(docs_df).columns == ["doc_id", "word", "n"]
    expected = sorted(
        (doc_id, word)
        for doc_id, text in enumerate(texts)
        for word in extract_letter_tokens(text) * 2
    )
    assert tuples(extract_words(docs_df.union(docs_df)), "doc_id", "word") == expected
    assert (6, "ÉtÉ") in expected


def test_variant_grouping_handles_edge_cases(spark):
    long_word = "x" * 20_000
    tokens = [
        None,
        "",
        "a b c d",
        "a b c d",
        *[long_word] * 20,
        *[long_word[1:], long_word[:9000] + "y" + long_word[9001:]] * 2,
    ]
    words_df = with_extra_columns(
        create_words_df(spark, tokens), "n", "form", "root", "block"
    )
    assert tuples(group_spelling_variants(words_df)) == build_variant_report(tokens)
    assert tuples(group_spelling_variants(words_df.limit(0))) == []
    with pytest.raises(ValueError, match="commoner"):
        VariantRule(dominance=1)


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_respelled_words_match_brute_force_roots(request, session):
    rng = random.Random(4)
    tokens = repeat_with_skew(
        {"".join(rng.choices("abé", k=rng.randint(7, 8))) for _ in range(500)}
    )
    rng.shuffle(tokens)
    texts = [
        ", ".join(tokens[start : start + 40]).title()
        for start in range(0, len(tokens), 40)
    ]
    texts += [texts[0]] * len(texts)
    roots = {
        word: root
        for word, _, root, *_ in build_variant_report(
            extract_letter_tokens(" ".join(texts))
        )
    }
    docs_df = numbered(request.getfixturevalue(session), texts)
    respelled = tuples(
        respell(docs_df, group_spelling_variants(extract_words(docs_df)))
    )
    for text, (_, rewritten, count) in zip(texts, respelled, strict=True):
        assert extract_letter_tokens(rewritten) == [
            roots.get(word, word) for word in extract_letter_tokens(text)
        ]
        assert count == sum(
            roots.get(word, word) != word for word in extract_letter_tokens(text)
        )
    assert sum(count for *_, count in respelled) > 100


def test_respell_preserves_case_formatting_and_edge_case_rows(spark):
    variant_rows = [
        ("hosptal", "hostal"),
        ("hosptal", "hospital"),
        ("one", "one"),
        ("one", None),
        (None, "text"),
    ]
    variants_df = create_df(spark, "word string, root string", variant_rows)
    texts = [*EDGE_CASE_TEXTS, "Hosptal,\n HOSPTAL 😀hosptal9 hosptals\n" * 20_000]
    docs_df = with_extra_columns(
        numbered(spark, texts).withColumnRenamed("text", "body"),
        "text",
        "word",
        "row",
        "n_respelled",
    )
    respelled_df = respell(docs_df, variants_df, text="body")
    expected = [(text, 0) for text in EDGE_CASE_TEXTS] + [
        ("Hospital,\n HOSPITAL 😀hospital9 hosptals\n" * 20_000, 60_000)
    ]
    assert [
        row[1:] for row in tuples(respelled_df, "doc_id", "body", "n_respelled")
    ] == expected
    assert (
        respelled_df.columns == docs_df.columns
        and tuples(respell(docs_df.limit(0), variants_df, text="body"), "body") == []
    )
