"""Brute-force reference implementations for periodic runs and spelling variants."""

import re
from collections import Counter, defaultdict
from itertools import groupby

from tests.llm.support import digest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs_in(words, min_words=6, min_repeats=4):
    """Return ``(start, length, period)`` for each periodic run, sorted by start and then period."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_repeat, group in groupby(map(str.__eq__, words, words[period:])):
            length = len(list(group)) + period
            if is_repeat and length >= max(min_words, min_repeats * period):
                run = words[start : start + length]
                if not any(
                    run[shorter_period:] == run[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, length, period))
            start += length - period
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def build_periodic_run_report(doc_id, words):
    runs = runs_in(words)
    start, length, period = min(
        runs, key=lambda run: (-run[1], run), default=[None] * 3
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    longest_run = (start, length, period, length and 1000 * length // period)
    return (
        doc_id,
        len(runs),
        *longest_run,
        digest(serialized_runs),
        digest(collapse_runs(words, runs)),
    )


def extract_letter_tokens(text):
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(one, other):
    shorter, longer = sorted((one, other), key=len)
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        one != other
        and longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(one) == len(other)) :]
    )


def build_variant_report(tokens, min_length=7, min_count=2, min_frequency_ratio=10):
    counts = {
        word: n
        for word, n in Counter(filter(None, tokens)).items()
        if len(word) >= min_length and n >= min_count
    }
    words_by_length = defaultdict(list)
    neighbors = defaultdict(list)
    canonical_forms = {}
    for word in sorted(counts, key=len):
        for candidate in words_by_length[len(word) - 1] + words_by_length[len(word)]:
            if is_one_edit_apart(word, candidate):
                neighbors[word].append(candidate)
                neighbors[candidate].append(word)
        words_by_length[len(word)].append(word)
    for word, candidates in neighbors.items():
        most_frequent = min(
            candidates, key=lambda candidate: (-counts[candidate], candidate)
        )
        if counts[most_frequent] >= min_frequency_ratio * counts[word]:
            canonical_forms[word] = most_frequent

    def find_root(word):
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return sorted(
        (
            word,
            canonical_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, n in counts.items()
    )
