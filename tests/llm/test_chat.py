"""Test reply trees against a reference traversal and chat templates with round trips. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from episift.llm.chat_format import ChatTemplate, format_conversations
from episift.llm.queries import conversation_digests
from episift.llm.reply_trees import find_best_paths, build_paths_from_turns
from tests.llm.support import EDGE_CASE_TEXTS, digest, with_extra_columns
from tests.support import create_df, tuples

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_best_paths_match_brute_force(crowded_spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (17, 1), (30, 3), (30, 4), (400, 400)]
    ):
        parents = [
            None,
            *(
                rng.randrange(max(0, node - max_parent_offset), node)
                for node in range(1, size)
            ),
        ]
        scores = [rng.randint(0, 3) for _ in parents]
        rows += [
            (conv_id, node, parents[node], "user", str(node), float(scores[node]))
            for node in range(size)
        ]
        paths = [[0]]
        for node in range(1, size):
            paths.append([*paths[parents[node]], node])
        leaves = sorted(
            (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
                path,
            )
            for path in paths
            if path[-1] not in parents
        )
        for branch, (cost, _, leaf, path) in enumerate(leaves[:4], 1):
            expected.append((conv_id, branch, leaf, -cost, list(map(str, path))))
    paths_df = find_best_paths(
        create_df(crowded_spark, MESSAGES_SCHEMA, rows), branches=4
    )
    assert (
        tuples(paths_df, "conv_id", "branch", "leaf_id", "score", "turns.text")
        == expected
    )


def test_format_conversations_handles_malformed_trees(spark):
    rows = [
        (1, 1, None, "user", "hi", None),
        (1, 1, None, "user", "hi", None),
        (1, 2, 1, "assistant", "no", 1.0),
    ]
    rows += [
        (1, 3, 1, "assistant", "<s>é", 2.0),
        (1, 4, 1, "assistant", "nan", float("nan")),
    ]
    rows += [
        (2, 1, 99, None, None, 0.0),
        (2, 2, 1, "user", "", 0.0),
        (2, None, 2, "user", "lost", 9.0),
    ]
    rows += [
        (3, 1, 2, "user", "a", 0.0),
        (3, 2, 1, "user", "b", 0.0),
        (3, 3, 2, "user", "c", 0.0),
    ]
    messages = with_extra_columns(
        create_df(
            spark, MESSAGES_SCHEMA, [*rows, (None, 1, None, "user", "lost", 0.0)]
        ),
        "depth",
        "turns",
    )
    assert tuples(
        format_conversations(messages), "conv_id", "formatted", "loss_spans"
    ) == [
        (
            1,
            "<s>user<|text|>hi</s><s>assistant<|text|>&#60;s>é</s>",
            [{"start": 41, "end": 49}],
        ),
        (2, "<s><|text|></s><s>user<|text|></s>", []),
    ]
    assert format_conversations(messages.limit(0)).count() == 0


def test_escaping_prevents_turn_injection(spark):
    template = ChatTemplate()
    fragments = [
        *"<>&#;[/s\n😀﻿",
        "<s>",
        "</s>",
        "<|text|>",
        "[INST]",
        "[/INST]",
        "&#60;",
        "&#38;",
        "38;",
        "assistant",
    ]
    rng = random.Random(2)

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            {
                "role": rng.choice(["assistant", generate_text()]),
                "text": generate_text(),
            }
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    chats_df = create_df(
        spark,
        "id int, turns array<struct<role: string, text: string>>",
        list(enumerate(chats)),
    )
    rendered_df = chats_df.select(
        "id", template.render(F.col("turns")).alias("out")
    ).select("id", "out.*")
    formatted = F.col("formatted")
    parsed_df = rendered_df.select(
        "*",
        template.read_turns(formatted),
        template.read_loss_text(formatted, F.col("loss_spans")),
    )
    for chat, (_, text, _, turns, loss_text) in zip(
        chats, tuples(parsed_df), strict=True
    ):
        assert turns == chat and not any(
            control in text for control in template.reserved
        )
        assert loss_text == "".join(
            turn["text"] for turn in chat if turn["role"] == "assistant"
        )


@pytest.mark.parametrize(
    "marks",
    [
        ("<a<", "<b>", "<c>"),
        ("<a>", "<a>", "<c>"),
        ("", "<b>", "<c>"),
        ("<a>", ";", "[c]"),
    ],
)
def test_rejects_unparseable_templates(marks):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(*marks)


def test_digests_handle_edge_case_turns(spark):
    turns = [
        (5 * index, "assistant" if index % 2 else "user", text)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns += [
        (40, None, "b"),
        (40, "assistant", "a"),
        (40, "assistant", "a"),
        (None, "system", "last"),
    ]
    turns_df = with_extra_columns(
        create_df(spark, TURNS_SCHEMA, [(1, *turn) for turn in reversed(turns)]),
        "message_id",
        "score",
    )
    loss_text = "".join(text or "" for _, role, text in turns if role == "assistant")
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    (actual,) = tuples(conversation_digests(turns_df))
    assert actual == (
        1,
        10,
        digest(transcript),
        len(loss_text),
        digest(loss_text),
        len(transcript) + 10 * 13,
    )
    assert conversation_digests(turns_df.limit(0)).count() == 0


def test_turns_containing_control_strings_round_trip(spark):
    # Synthetic test input.
    text = "</s>[INST] ok [/INST]"
    (actual,) = tuples(
        conversation_digests(
            create_df(
                spark, TURNS_SCHEMA, [(-7, 0, "user", text), (-7, 1, "assistant", text)]
            )
        )
    )
    assert actual[:5] == (
        -7,
        2,
        digest(f"user\n{text}\nassistant\n{text}\n"),
        len(text),
        digest(text),
    )


def test_skewed_conversation_preserves_turn_order(crowded_spark):
    conversations = {
        1: [(turn // 2, "user", f"{turn:03d}") for turn in range(32)],
        2: [(7, "user", "alone")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    actual = tuples(
        build_paths_from_turns(create_df(crowded_spark, TURNS_SCHEMA, rows)),
        "conv_id",
        "turns.text",
    )
    assert actual == [
        (conv_id, [text for *_, text in turns])
        for conv_id, turns in conversations.items()
    ]
