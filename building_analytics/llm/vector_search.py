"""Nearest neighbours by cosine, with randomly rotated one-bit codes.

Every vector is scaled to length one, rotated by a fixed random rotation and
reduced to one bit per dimension, plus one number: how well the bits point in
the vector's direction. From the bits alone the inner product with a query can
be estimated without bias, and an error bound says how far off the estimate may
be. Only vectors whose bound still reaches the best ones found are compared
exactly, in double precision.

Rows and queries are cut into blocks of bounded size, and every pair of a row
block and a query block is one unit of work that returns its best k. So neither a
block nor the set of queries is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries of one unit of work.
ROW_BLOCK = 16384
QUERY_BLOCK = 4096
#: Width of the error bound in standard deviations; an estimate is outside it about once in twenty thousand cases.
SURENESS = 4.0
_SEED = 20240


def rotation(size: int) -> np.ndarray:
    """Random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(_SEED).standard_normal((size, size)))[0]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``vector`` (doubles), ``code`` (packed bits) and ``fit`` (its inner product with the vector) of all usable rows.

    The most frequent number of components is the one that counts; rows of another
    length, NULL, zero or non-finite vectors are left out, and so are rows without an id, which no result could name.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            turned = _unit(_matrix(batch.column("vector"), size)) @ turn
            codes = [c.tobytes() for c in np.packbits(turned > 0, axis=1)]
            fit = np.abs(turned).sum(axis=1) / np.sqrt(size)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(fit)], ["id", "vector", "code", "fit"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.filter(F.size("vector") == size).mapInArrow(encode, f"id {kind}, vector array<double>, code binary, fit double")


def _matrix(column, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safely for very large and very small components."""
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def best_in_block(ids, vectors, codes, fit, query_ids, queries, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, row number, score) of the ``k`` nearest rows of a block for each query."""
    size = vectors.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    signs /= np.sqrt(size) * fit[:, None]
    spread = SURENESS * np.sqrt(np.maximum(0, 1 / fit**2 - 1) / max(1, size - 1)) + 1e-5
    rows, wanted = _unit(vectors), _unit(queries)
    turned = (wanted @ rotation(size)).astype(np.float32)
    out = []
    for at in range(0, len(queries), 128):
        estimates = turned[at : at + 128] @ signs.T
        for i, estimate in enumerate(estimates, at):
            estimate[ids == query_ids[i]] = -np.inf
            # The exact scores of the best estimates set the mark that the others' bounds must reach.
            likely = np.argpartition(-estimate, min(k, len(estimate)) - 1)[:k]
            mark = (rows[likely] * wanted[i]).sum(axis=1).min() if np.isfinite(estimate[likely]).all() else -np.inf
            near = np.flatnonzero((estimate + spread >= mark) & np.isfinite(estimate))
            score = (rows[near] * wanted[i]).sum(axis=1)
            first = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(first), i), near[first], score[first]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``index`` nearest to each row of ``queries`` (also an index), by descending cosine.

    Columns ``query_id``, ``rank`` (from 1), ``id`` and ``score``. Rows with the query's own
    id do not count; ties go to the smaller id. A query id that occurs more than
    once is searched once, with its smallest vector.
    """
    single = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    row_blocks = ceil(max(1, index.count()) / ROW_BLOCK)
    query_blocks = ceil(max(1, single.count()) / QUERY_BLOCK)
    block = lambda n: F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = index.select("*", block(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    asked = single.select("*", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"), every(row_blocks).alias("row_block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return empty
        size = len(left.column("vector")[0])
        ids, query_ids = left.column("id").to_numpy(), right.column("id").to_numpy()
        codes = np.frombuffer(b"".join(left.column("code").to_pylist()), np.uint8).reshape(left.num_rows, -1)
        query, row, score = best_in_block(
            ids, _matrix(left.column("vector"), size), codes, left.column("fit").to_numpy(), query_ids, _matrix(right.column("vector"), size), k
        )
        return pa.table({"query_id": query_ids[query], "id": ids[row], "score": score})

    empty = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    keys = ("row_block", "query_block")
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
