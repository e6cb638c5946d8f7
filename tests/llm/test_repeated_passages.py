"""Removed passages against comparing every window of every document."""

import random
from collections import Counter

import pytest

from building_analytics.llm.repeated_passages import remove_repeats

from .rows import documents, odd_texts, prose


def slow(rows, window):
    first = {}
    words = [(t or "").encode().split() for _, t in rows]
    number = [float("inf") if i is None else i for i, _ in rows]
    for n, own in zip(number, words):
        for s in range(len(own) - window + 1):
            key = tuple(own[s : s + window])
            first[key] = min(first.get(key, n), n)
    out = Counter()
    for (i, _), n, own in zip(rows, number, words):
        gone = set()
        for s in range(len(own) - window + 1):
            if first[tuple(own[s : s + window])] < n:
                gone.update(range(s, s + window))
        out[i, b" ".join(w for j, w in enumerate(own) if j not in gone).decode(), len(own), len(gone)] += 1
    return out


def passages(seed):
    """Documents put together from a few shared passages of many lengths, with changes at their edges."""
    rng = random.Random(seed)
    shared = [prose(100 + i, rng.randint(5, 90)) for i in range(8)]
    for _ in range(60):
        yield " ".join(rng.choice(shared) if rng.random() < 0.6 else prose(rng.randrange(10**6), rng.randint(0, 30)) for _ in range(rng.randint(0, 9)))


@pytest.mark.parametrize("window", [6, 7, 50])
def test_matches_all_windows(spark, window):
    texts = [*odd_texts(), *passages(window)]
    rows = [*enumerate(texts), (3, texts[30]), (10, texts[10]), (None, texts[10]), (None, "word " * 70), (40, texts[45]), (40, texts[45])]
    random.Random(1).shuffle(rows)
    docs = documents(spark, [t for _, t in rows], [i for i, _ in rows], extra=("id", "key", "ranges"))
    assert Counter(map(tuple, remove_repeats(docs, window).collect())) == slow(rows, window)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
