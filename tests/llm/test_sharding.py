"""Shards of documents made up for the tests: even counts, gapless slots, groups of equal texts kept together."""

import zlib
from collections import Counter, defaultdict

import pytest

from building_analytics.llm import jobs, sharding

from .rows import documents, odd_texts


def check(rows, texts, shards):
    """Every promise but the grouping; returns the shards of each text."""
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts)
    assert max(sizes.values(), default=0) - min((sizes.get(s, 0) for s in range(shards)), default=0) <= 1
    for shard, n in sizes.items():
        assert 0 <= shard < shards
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    found = Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows)
    assert found == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    where = defaultdict(set)
    for r in rows:
        where[r["size"], r["text_crc32"]].add(r["shard"])
    return where


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_odd_documents(spark, shards):
    texts = [*enumerate(odd_texts()), (None, "x"), (None, None), (3, "twice"), (3, "twice")]
    docs = documents(spark, [t for _, t in texts], [i for i, _ in texts], extra=("row", "shard", "key"))
    check(sharding.shard_documents(docs, shards).collect(), texts, shards)


def test_groups_stay_together_beside_a_huge_one(spark):
    groups = [f"group {g}" for g in range(60) for _ in range(2 + g % 5)]
    texts = [*groups, *["everywhere"] * 400, *(f"single {i}" for i in range(500))]
    rows = sharding.shard_documents(documents(spark, texts), 8).collect()
    where = check(rows, list(enumerate(texts)), 8)
    split = {k: s for k, s in where.items() if len(s) > 1}
    huge = (len("everywhere") + 1, zlib.crc32(b"everywhere"))
    assert set(split) == {huge} and len(split[huge]) <= 5


def test_only_linked_documents(spark):
    texts = [f"group {g}" for g in range(40) for _ in range(10)]
    where = check(sharding.shard_documents(documents(spark, texts), 7).collect(), list(enumerate(texts)), 7)
    assert sum(len(s) > 1 for s in where.values()) <= 7


def test_empty_table(spark):
    assert sharding.shard_documents(documents(spark, []).limit(0)).count() == 0


def test_job_covers_the_whole_table(spark, sf001):
    got = jobs.document_shards(spark, sf001)
    assert got.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert dict(got.dtypes)["grown_shard"] == "int" and dict(got.dtypes)["shard"] == "int"
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    where = check(got.collect(), [tuple(d) for d in docs], 16)
    assert all(len(s) == 1 for s in where.values())
