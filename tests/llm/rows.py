"""Small document rows made up for the tests, odd ones included."""

import random

WORDS = "the of and river stone house green walks over quiet morning letter bridge seven lamp harbour window paper".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", ","]) for _ in range(words))


def odd_texts() -> list[str | None]:
    """NULL, empty, white space only, single characters, repeats, non-ASCII text, one very long text and near copies."""
    base = prose(1, 400)
    words = base.split()
    near = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (3, 90, 200, 399)]
    return [
        None, None, "", " \t\n", "x", "x ", " x", "Ünï cödé ß İ 東京 🚀 é", " a b", "a\x0bb\x0cc\x1cd",
        base, base, base.replace(" ", "\n"), base.upper(), *near, prose(2, 3), prose(2, 3), prose(3, 4), prose(4, 30_000),
        "0" * 5000, "word " * 3000, prose(5, 300), prose(6, 300),
    ]


def documents(spark, texts, ids=None, extra=()):
    """A ``documents`` table; ``extra`` names further text columns, filled with 'z'."""
    ids = ids or range(len(texts))
    rows = [(i, t, *["z"] * len(extra)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id bigint", "text string", *(f"{c} string" for c in extra)]))
