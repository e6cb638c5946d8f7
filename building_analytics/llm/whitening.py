"""Whitening of embedding vectors, with principal components found by slicing the spectrum.

Entries are put on a grid of 1/256, so that sums over any number of vectors are exact
integers. Every distinct grid vector counts once: copies don't pull the components
towards themselves. Statistics are summed in the tasks; only the dimensions-by-dimensions
covariance reaches the Spark driver, whatever the number of vectors.

The leading eigenvalues of the covariance V are found one by one. The signs of the
pivots in an LDL' factorisation of ``V - s*I`` count the eigenvalues above ``s``, which
isolates each of them by bisection. Rayleigh quotient iteration then converges on it
cubically, and the counts on both sides confirm its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from building_analytics.sources.tables import shared_dir

#: Grid steps in a unit of the embedding's entries.
GRID = 256
#: Grid values beyond this are set to it, so that sums stay exact.
LARGEST = 1 << 40
_ROWS = 4096
_LONG_MAX = (1 << 63) - 1


class Whitening(NamedTuple):
    """A fitted transformation: whitened = (x - sums / n) @ components."""

    n: int
    sums: list[int]
    #: One column per component: unit eigenvector over the square root of its eigenvalue.
    components: np.ndarray
    explained: list[float]
    identity_error: float


# ---------------------------------------------------------------- spectrum


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDL' of the shifted matrix.

    Pivots are single entries or, where those are small, two-by-two blocks, which have one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diagonal(a))
        i = int(diagonal.argmax())
        r, s = divmod(int(np.abs(a).argmax()), len(a))
        if not a[r, s]:
            break
        single = diagonal[i] >= 0.64 * abs(a[r, s])
        pivot = [i] if single else [r, s]
        above += int(a[i, i] > 0) if single else 1
        rest = np.delete(np.arange(len(a)), pivot)
        columns = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - columns @ np.linalg.solve(a[np.ix_(pivot, pivot)], columns.T)
        a = (a + a.T) / 2
    return above


def _rayleigh(matrix: np.ndarray, shift: float, earlier: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Eigenpair near ``shift``, orthogonal to the ``earlier`` eigenvectors."""
    identity = np.eye(len(matrix))
    vector = np.random.default_rng(0).standard_normal(len(matrix))
    value, residual = shift, np.inf
    for step in range(60):
        vector -= earlier @ (earlier.T @ vector)
        vector /= np.linalg.norm(vector)
        if step > 3:  # the first steps keep the shift, so that the nearest eigenvalue wins
            value = float(vector @ matrix @ vector)
            before, residual = residual, float(np.linalg.norm(matrix @ vector - value * vector))
            if residual <= 1e-15 * scale or residual >= before and residual <= 1e-12 * scale:
                break
        try:
            vector = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * identity, vector)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero to double precision are left out. Equal ones
    get orthogonal vectors of their common space.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    smallest = scale * size * np.finfo(float).eps
    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(count, size) + 1):
        low, high = smallest, scale * (1 + 1e-12)
        if not scale or eigenvalues_above(matrix, low) < number:
            break
        above_low, above_high = size, 0
        while True:
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            low, high = (middle, high) if above >= number else (low, middle)
            above_low, above_high = (above, above_high) if above >= number else (above_low, above)
            narrow = high - low <= 1e-13 * scale
            if not narrow and (above_low != number or above_high != number - 1):
                continue
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, scale)
            if narrow or low <= value <= high:
                break
        margin = max(1e-12 * scale, high - low if narrow else 0.0)
        if not eigenvalues_above(matrix, value + margin) < number <= eigenvalues_above(matrix, value - margin):
            raise ArithmeticError(f"eigenvalue {number} could not be confirmed")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return values, vectors


# ---------------------------------------------------------------- vectors


def _known(vector: str):
    """Rows whose vector is present, not empty and has only finite entries."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad)


def _grid(entries: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(GRID * entries.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)


def _pack(row: np.ndarray) -> bytes:
    """A vector in the narrowest integers that hold it; equal vectors have equal bytes."""
    largest = int(np.abs(row).max())
    return row.astype("<i2" if largest < 1 << 15 else "<i4" if largest < 1 << 31 else "<i8").tobytes()


def _distinct_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Distinct grid vectors as ``dims`` and ``packed``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(0)
            dims = entries.value_lengths().to_numpy()
            flat = _grid(entries.flatten().to_numpy(zero_copy_only=False))
            packed = [_pack(row) for row in np.split(flat, np.cumsum(dims)[:-1])] if len(dims) else []
            yield pa.RecordBatch.from_arrays([pa.array(dims, pa.int32()), pa.array(packed, pa.binary())], ["dims", "packed"])

    return vectors.select(vector).mapInArrow(pack, "dims int, packed binary").distinct()


def _summed(distinct: DataFrame, dims: int, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of the matrix ``terms(x)`` over all distinct vectors, ``x`` being a block of them.

    Tasks add up their own blocks. Their sums are then added row by row of the matrix, so no task sees them all.
    """
    dtype = np.int64 if kind == "bigint" else np.float64

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            packed = batch.column(0).to_pylist()
            for start in range(0, len(packed), _ROWS):
                x = np.array([np.frombuffer(p, f"<i{len(p) // dims}").astype(np.int64) for p in packed[start : start + _ROWS]])
                total = terms(x) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "row": [r.tobytes() for r in total]})

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(*(c.to_pylist() for c in batch.columns)):
                rows[i] = rows.get(i, 0) + np.frombuffer(row, dtype)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(rows), pa.int32()), pa.array([r.tobytes() for r in rows.values()], pa.binary())], ["i", "row"]
        )

    sums = distinct.select("packed").mapInArrow(partial, "i int, row binary").repartition("i").mapInArrow(combined, "i int, row binary")
    return np.array([np.frombuffer(r["row"], dtype) for r in sorted(sums.collect(), key=lambda r: r["i"])])


def fit(vectors: DataFrame, components: int = 4, vector: str = "embedding") -> tuple[Whitening, int] | None:
    """Fit the whitening of the ``components`` leading directions; None if no vector is usable.

    Returns the transformation and the number of dimensions it takes.
    """
    shared_dir(vectors.sparkSession)
    distinct = _distinct_vectors(vectors.filter(_known(vector)), vector).checkpoint()
    lengths = distinct.groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return None
    dims, n = lengths
    distinct = distinct.filter(F.col("dims") == dims)
    # Two halves of each value, so that sums of 2^40 fit 64 bits for any number of rows.
    halves = _summed(distinct, dims, lambda x: np.array([(x >> 20).sum(axis=0), (x & 0xFFFFF).sum(axis=0)]), "bigint")
    sums = [(int(high) << 20) + int(low) for high, low in halves.T]
    mean = np.array([s / n for s in sums])
    covariance = _summed(distinct, dims, lambda x: (x - mean).T @ (x - mean), "double") / n
    values, found = leading_eigenpairs((covariance + covariance.T) / 2, components)
    scaled = found / np.sqrt(values)
    error = 0.0
    if values:
        measured = _summed(distinct, dims, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), "double") / n
        error = float(np.abs(measured - np.eye(len(values))).max())
    trace = float(np.trace(covariance))
    return Whitening(n, sums, scaled, [v / trace for v in values], error), dims


def _deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact squared distance of every ``n * x`` from the sums; None beyond 64 bits."""
    bound = len(model.sums) * (model.n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))) ** 2
    exact = np.int64 if bound <= _LONG_MAX else object
    difference = model.n * x.astype(exact) - np.array(model.sums, exact)
    return [int(d) if d <= _LONG_MAX else None for d in (difference * difference).sum(axis=1)]


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened coordinate, and figures on the fit.

    Columns: the id, ``component`` (from 1, by falling variance), ``n`` (distinct vectors in
    the fit), ``deviation`` (squared distance of n*x from the vectors' sums, NULL beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the whitened
    covariance, measured over the fit, is from the identity).

    Vectors that are NULL or empty, hold NULL, NaN or infinite entries, or have another number of
    dimensions than most distinct vectors, are left out. Repeated rows and NULL ids are
    kept. Directions without variance give no component, so equal vectors
    alone, like an empty table, give no rows. Other columns are not read.
    """
    schema = "id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    schema = schema.replace("id bigint", f"id {vectors.schema[id_col].dataType.simpleString()}", 1)
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("entries")).filter(_known("entries"))
    fitted = fit(usable, components, "entries")
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    model, dims = fitted
    mean = np.array([s / model.n for s in model.sums])
    count = model.components.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                x = _grid(part.column(1).flatten().to_numpy(zero_copy_only=False)).reshape(-1, dims)
                each = lambda values: np.tile(np.asarray(values), len(x))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.repeat(np.arange(len(x)), count))),
                        pa.array(each(np.arange(1, count + 1, dtype=np.int32)), pa.int32()),
                        pa.array(np.full(len(x) * count, model.n, np.int64)),
                        pa.array([d for d in _deviations(x, model) for _ in range(count)], pa.int64()),
                        pa.array(((x - mean) @ model.components).ravel(), pa.float64()),
                        pa.array(each(np.array(model.explained, np.float64)), pa.float64()),
                        pa.array(np.full(len(x) * count, model.identity_error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return usable.filter(F.size("entries") == dims).mapInArrow(project, schema).withColumnRenamed("id", id_col)
