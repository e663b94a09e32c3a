"""Synthetic texts and pure-Python reference implementations shared by the corpus tests."""

import hashlib
import random

from tests.support import create_df

SYLLABLES = "ba be ko lu mi na or pe ri su ta un vo wé zi".split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "﻿Mixed 😀 é\x00  text\r\n", "x" * 50_000]


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed, count):
    words = generate_words(seed, count)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def numbered(spark, texts):
    return create_df(spark, "doc_id long, text string", list(enumerate(texts)))


def with_extra_columns(df, *names):
    """Add extra columns of map type, which Spark can neither hash nor sort."""
    return df.selectExpr("*", *(f"map('extra', 1) AS {name}" for name in names))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
