"""Whitening against numpy's eigenvalues over vectors made up for the tests."""

import numpy as np
import pytest

from building_analytics.llm import jobs, whitening

SCHEMA = "vec_id bigint, embedding array<float>, component string, n string"


def table(spark, vectors, ids=None):
    ids = ids or range(len(vectors))
    return spark.createDataFrame([(i, v, "z", None) for i, v in zip(ids, vectors)], SCHEMA)


def spread(rows, dims, seed=0):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((rows, dims)) * np.linspace(2.0, 0.3, dims)).astype(np.float32)


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_eigenpairs_match_numpy(size):
    rng = np.random.default_rng(size)
    root = rng.standard_normal((size, size + 2))
    matrix = root @ root.T
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    for k, value in enumerate(expected):
        assert whitening.eigenvalues_above(matrix, value * (1 + 1e-9)) == k
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert np.allclose(values, expected[:4], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * expected[0])


def test_counts_need_no_positive_diagonal():
    assert whitening.eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert whitening.eigenvalues_above(np.zeros((3, 3)), 0.0) == 0


def test_equal_eigenvalues_get_orthogonal_vectors():
    values, vectors = whitening.leading_eigenpairs(np.diag([3.0, 3.0, 3.0, 1.0, 0.0]), 5)
    assert np.allclose(values, [3, 3, 3, 1])
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


def test_close_eigenvalues_are_told_apart():
    rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((12, 12)))[0]
    expected = np.array([5.0, 5.0 - 1e-9, 5.0 - 2e-9, 1.0, *[0.5] * 8])
    values, vectors = whitening.leading_eigenpairs(rotation @ np.diag(expected) @ rotation.T, 4)
    assert np.allclose(values, expected[:4], rtol=0, atol=1e-13 * 50)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-10)


def test_whitened_vectors_match_a_plain_calculation(spark):
    good = spread(300, 6)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    vectors = [*good.tolist(), *odd, *good[:40].tolist(), *[good[7].tolist()] * 200]
    ids = [*range(len(vectors) - 1), None]
    got = whitening.whiten(table(spark, vectors, ids)).toPandas()

    kept = [(i, v) for i, v in zip(ids, vectors) if v and len(v) == 6 and np.isfinite([np.nan if e is None else e for e in v]).all()]
    x = np.floor(256 * np.array([v for _, v in kept], np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(kept) and set(got["n"]) == {len(fit)}
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(1, 5):
        one = got[got["component"] == k]
        plain = (x - fit.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        sign = np.sign(plain[0]) * np.sign(one["whitened"].iloc[0])
        expected = sorted((-1 if i is None else i, d, round(sign * w, 8) + 0.0) for (i, _), d, w in zip(kept, deviation, plain))
        found = sorted((-1 if i != i else int(i), d, round(w, 8) + 0.0) for i, d, w in zip(one["vec_id"], one["deviation"], one["whitened"]))
        assert [e[:2] for e in expected] == [f[:2] for f in found]
        assert np.allclose([e[2] for e in expected], [f[2] for f in found], atol=1e-7)
        assert np.allclose(one["explained"], values[-k] / values.sum(), rtol=1e-9)
    assert got["identity_error"].max() < 1e-9


def test_few_dimensions_and_no_variance(spark):
    assert whitening.whiten(table(spark, [[1.0, 2.0], [3.0, 1.0], [0.0, 0.5]])).filter("component > 2").count() == 0
    assert whitening.whiten(table(spark, [[1.0, 2.0], [3.0, 6.0]])).count() == 2
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    empty = whitening.whiten(table(spark, [None, []]))
    assert empty.count() == 0 and empty.columns[0] == "vec_id"


def test_entries_of_any_size_stay_exact(spark):
    rows = whitening.whiten(table(spark, [[1e30, 0.0], [-1e30, 0.0], [0.0, 1.0]])).collect()
    assert {r["deviation"] for r in rows if r["vec_id"] == 2} == {4 * 256**2}
    assert {r["deviation"] for r in rows if r["vec_id"] == 0} == {None}


def test_job_covers_the_whole_table(spark, sf001):
    got = jobs.whitened_vectors(spark, sf001)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert got.count() == 4 * spark.read.parquet(f"{sf001}/embeddings.parquet").filter("embedding is not null").count()
    assert got.agg({"identity_error": "max"}).first()[0] < 1e-4
