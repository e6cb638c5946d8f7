"""SimHash groups against all pairs, and the trie join against random fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from building_analytics.llm import simhash

from .rows import documents, odd_texts


def slow_fingerprint(text, size=4):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, bits):
    """Smallest index reachable from each index, over links of at most ``bits`` differing bits."""
    label = list(range(len(prints)))
    while True:
        new = [min(label[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= bits) for i in range(len(prints))]
        if new == label:
            return label
        label = new


def test_groups_match_all_pairs(spark):
    texts = odd_texts()
    got = simhash.near_duplicate_groups(documents(spark, texts, extra=("_print", "bits", "node"))).collect()
    prints = [slow_fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(groups(prints, 4)))


@pytest.mark.parametrize("bits", [0, 1, 3, 4])
def test_join_of_random_fingerprints(spark, monkeypatch, bits):
    monkeypatch.setattr(simhash, "CHUNK", 40)
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for value in list(prints)[:60]:
        for _ in range(4):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(value)
    prints = sorted(prints)
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "_print bigint")
    links = simhash.near_links(table, bits).collect()
    found = list(range(len(prints)))
    place = {int(np.uint64(p).view(np.int64)): i for i, p in enumerate(prints)}

    def root(i):
        while found[i] != i:
            i = found[i]
        return i

    for a, b in links:
        a, b = sorted((root(place[a]), root(place[b])))
        found[b] = a
    assert [root(i) for i in range(len(prints))] == groups(prints, bits)


def test_dense_groups_return_a_forest():
    values = np.arange(4096, dtype=np.uint64) << np.uint64(20)
    a, b = simhash.trie_links(values, None, 2, 4)
    assert len(a) == 4095 and set(b) == {0}


def test_one_document_of_each_group_stays(spark):
    texts = odd_texts()
    docs = documents(spark, [*texts, texts[10]], [*range(len(texts)), 10], extra=("row", "place"))
    marks = {r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(marks)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert simhash.near_duplicate_groups(docs).count() == simhash.drop_near_duplicates(docs).count() == 0
