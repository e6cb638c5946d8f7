"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
from collections import Counter, defaultdict

from building_analytics.llm import exact_dedup

from .rows import documents, odd_texts


def normal(text):
    return (text or "").translate({c: None for c in b" \t\n\x0b\x0c\r"})


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[normal(t)].append((-len(t or ""), i is None, i, t))
    out = []
    for text, members in groups.items():
        members.sort(key=lambda m: m[:2] + ((m[2] or 0),))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(m[2], members[0][2], len(members), n == 0, digest) for n, m in enumerate(members)]
    return Counter(out)


def test_marks_match_brute_force(spark):
    texts = odd_texts()
    rows = [*enumerate(texts), (0, None), (10, texts[10]), (10, texts[10]), (None, "x"), (None, "only here"), (None, "only here")]
    docs = documents(spark, [t for _, t in rows], [i for i, _ in rows], extra=("digest", "_row", "bits"))
    assert Counter(map(tuple, exact_dedup.mark_duplicates(docs).collect())) == expected(rows)


def test_drop_keeps_the_marked_rows_with_all_columns(spark):
    docs = documents(spark, odd_texts(), extra=("digest", "row", "word"))
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    marked = {r["doc_id"] for r in exact_dedup.mark_duplicates(docs).collect() if r["kept"]}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(marked)


def test_empty_table(spark):
    docs = documents(spark, []).limit(0)
    assert exact_dedup.mark_duplicates(docs).count() == exact_dedup.drop_duplicates(docs).count() == 0


def test_rows_without_copies_pass_the_filter(spark):
    docs = documents(spark, [f"text {i}" for i in range(4000)] + ["text 7"] * 3)
    hashed = docs.select("doc_id", exact_dedup.text_digest(docs["text"]).alias("digest"))
    flagged = exact_dedup.with_repeat_flag(hashed, "digest", "maybe", hashed)
    maybe = {r["doc_id"] for r in flagged.filter("maybe").collect()}
    assert {7, 4000, 4001, 4002} <= maybe and len(maybe) < 400
