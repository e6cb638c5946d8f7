"""Nearest vectors against brute force."""

import numpy as np
import pytest

from building_analytics.llm import vector_search

KIND = "vec_id bigint, embedding array<float>, vector string"


def table(spark, vectors, ids=None):
    return spark.createDataFrame([(i, v, "z") for i, v in zip(ids or range(len(vectors)), vectors)], KIND)


def brute(vectors, query, k):
    unit = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items()}
    unit = {i: v / np.sqrt((v * v).sum()) for i, v in unit.items()}
    scores = sorted(((-round(float((unit[query] * v).sum()), 12), i) for i, v in unit.items() if i != query))
    return [(i, -s) for s, i in scores[:k]]


def search(spark, frame, every, k=5):
    index = vector_search.build_index(frame)
    got = {}
    for r in vector_search.nearest(index, index.filter(f"id % {every} = 0"), k).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], round(r["score"], 12)))
    return got


@pytest.mark.parametrize("size", [3, 64])
def test_recall(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "ROW_BLOCK", 700)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((3000, size)) + 2 * rng.standard_normal((12, size))[rng.integers(0, 12, 3000)]).astype(np.float32)
    got = search(spark, table(spark, vectors.tolist()), 50)
    known = dict(enumerate(vectors))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in brute(known, q, 5)}) for q in range(0, 3000, 50))
    assert len(got) == 60 and hits >= 0.98 * 300


def test_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], [2.0, 4.0], None, [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0], [1e30, 1e-30], [1.0, 2.0], []]
    got = search(spark, table(spark, vectors), 1, k=3)
    assert set(got) == {0, 1, 8, 9}
    assert [i for i, _ in got[0]] == [1, 9, 8] and [i for i, _ in got[8]] == [0, 1, 9]
    assert search(spark, table(spark, [[1.0, 2.0]]), 1) == {} == search(spark, table(spark, [None, [0.0]]), 1)
    assert search(spark, table(spark, []), 1) == {}


def test_rows_without_an_id_take_no_part(spark):
    large = (1 << 53) + 1
    got = search(spark, table(spark, [[1.0, 2.0], [1.0, 2.1], [1.0, 2.0]], [4, large, None]), 4)
    assert [i for i, _ in got[4]] == [large] and set(got) == {4}
