"""Test secret scanning. All credentials are synthetic, generated from random characters."""

import random
import re
import string

import numpy as np

from episift.llm import queries
from episift.llm.automata import infer_format
from episift.llm.secret_scan import find_secrets, label_tokens, learn_formats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    generate_words,
    numbered,
    with_extra_columns,
)
from tests.support import create_df, tuples

LETTERS_AND_DIGITS = string.ascii_letters + string.digits
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def generate_tokens(seed, count, prefix, alphabet, length):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_state_merging_preserves_prefix_and_collapses_random_suffix_into_loop():
    automaton = infer_format(generate_tokens(1, 400, "kq_", LETTERS_AND_DIGITS, 30))
    (unseen_suffix,) = generate_tokens(2, 1, "", LETTERS_AND_DIGITS, 30)
    assert len(automaton.moves) <= 10
    assert (
        automaton.log_likelihood("kq_" + unseen_suffix)
        > automaton.log_likelihood("qk_" + unseen_suffix) + 20
    )
    np.testing.assert_allclose(np.exp2(automaton.bits).sum(axis=1), 1)


def test_detects_held_out_credentials_by_format_alone(spark):
    tokens_by_label = {
        "vendor": generate_tokens(1, 300, "kqx_", LETTERS_AND_DIGITS, 32),
        "cloud": generate_tokens(
            2, 300, "ZQXW", string.ascii_uppercase + string.digits, 16
        ),
        "capital_hex": generate_tokens(3, 300, "", "0123456789ABCDEF", 32),
        "ordinary": ["_".join(generate_words(seed, 7)) for seed in range(300)],
    }
    examples = [
        (label, token)
        for label, tokens in tokens_by_label.items()
        for token in tokens[:200]
    ] + [(None, "a"), ("x", "é")]
    formats = learn_formats(
        create_df(spark, "label string, token string", examples), examples_per_label=150
    )
    held_out = {label: tokens[200:] for label, tokens in tokens_by_label.items()}
    held_out["ordinary"] += generate_tokens(
        4, 100, "", string.digits, 22
    ) + generate_tokens(5, 100, "", LETTERS_AND_DIGITS + "+/", 44)
    texts = [
        (label, f"see {token}.")
        for label, tokens in held_out.items()
        for token in tokens
    ]
    findings = tuples(
        find_secrets(create_df(spark, "label string, text string", texts), formats),
        "label",
        "spans.format",
    )
    for label, tokens in held_out.items():
        assert findings.count(
            (label, [] if label == "ordinary" else [label])
        ) >= 0.97 * len(tokens), label


def test_detects_short_and_dotted_credentials_excluding_surrounding_punctuation(spark):
    dotted_parts = zip(
        generate_tokens(6, 500, "VX.", LETTERS_AND_DIGITS, 16),
        generate_tokens(7, 500, ".", LETTERS_AND_DIGITS, 16),
    )
    tokens_by_label = {
        "nineteen": generate_tokens(1, 500, "pk_", LETTERS_AND_DIGITS, 16),
        "tiny": generate_tokens(2, 500, "Q7Z-", string.digits, 5),
        "padded": [
            token + "=="
            for token in generate_tokens(3, 500, "+ab/", LETTERS_AND_DIGITS, 10)
        ],
        "dotted": list(map("".join, dotted_parts)),
        "ordinary": [
            separator.join(generate_words(seed, 1 + seed % 4))
            for seed, separator in enumerate("_.-/" * 125)
        ],
    }
    examples = [
        (label, token)
        for label, tokens in tokens_by_label.items()
        for token in tokens[:400]
    ]
    formats = learn_formats(create_df(spark, "label string, token string", examples))
    texts = [
        (label, token, f"see ...{token}. Then")
        for label, tokens in tokens_by_label.items()
        for token in tokens[400:]
    ]
    findings_df = find_secrets(
        create_df(spark, "label string, token string, text string", texts), formats
    )
    is_exact_match = "exists(spans, at -> at.format = label AND substr(text, at.start + 1, at.end - at.start) = token)"
    outcomes = tuples(findings_df, "label", "size(spans)", is_exact_match)
    for label in tokens_by_label:
        assert (
            outcomes.count(
                (label, 0, False) if label == "ordinary" else (label, 1, True)
            )
            >= 97
        ), label


def test_report_includes_all_regex_matches_and_adds_learned_matches(spark, tmp_path):
    fragments = [*"=:\"'  \n.é😀", "token", "PassWord", "api_key", "ſecret"]
    fragments += ["AKIA", "AKIA0123456789", "ABCDEFGH", "abcdef0123"]
    rng = random.Random(1)
    *assigned_tokens, standalone_token = generate_tokens(
        1, 2000, "kqx_", LETTERS_AND_DIGITS, 32
    )
    texts = [f"secret: {token}" for token in assigned_tokens]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ] + [f"😀 {standalone_token}"]
    numbered(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = tuples(queries.secret_findings(spark, str(tmp_path)))
    for text, row in zip(texts, report, strict=True):
        matches_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        ]
        sorted_matches = sorted(
            (match for spans in matches_by_kind for match in spans),
            key=lambda match: match[1],
        )
        expected = ["{}:{}:{}".format(*match) for match in sorted_matches]
        assert row[1:5] == (
            *map(len, matches_by_kind),
            digest(",".join(expected)),
        ), text
        assert [
            match
            for match in row[5].split(",")
            if match.startswith(tuple(REFERENCE_RULES))
        ] == expected
    assert report[-1][5:7] == ("learned:2:38", "assign") and float(report[-1][7]) > 10


def test_handles_edge_cases_and_empty_training_set(spark):
    docs = with_extra_columns(
        numbered(spark, [*EDGE_CASE_TEXTS, "a" * 100_000]), "spans", "label", "token"
    )
    formats = learn_formats(label_tokens(docs))
    findings = tuples(find_secrets(docs.union(docs), formats), "doc_id", "spans.end")
    assert findings == sorted(
        [*enumerate([[]] * len(EDGE_CASE_TEXTS) + [[100_000]])] * 2
    )
    assert (
        find_secrets(docs.limit(0), learn_formats(label_tokens(docs.limit(0)))).count()
        == 0
    )
