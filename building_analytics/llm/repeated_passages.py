"""Removal of passages that repeat across documents, found by doubling the window length.

A window of ``2 * n`` words can only repeat if a window of ``n`` words in it does. So
the half windows are compared first, and only where one occurs in several
documents is it extended to the full window.

Of the half windows in a full window, only the one with the smallest hash is
compared. Equal windows choose equal halves, so nothing is lost, and
neighbouring windows mostly share their choice: a *run* of them is one row, which
also carries the hash of all words it covers. That settles most repeats: a run whose words
all occur in a smaller document goes as a whole. Only one document per different run,
where runs share a half window but not all words, is read again to compare
its single windows. A group of any number of copies therefore costs one
comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from building_analytics.llm.arrow_tasks import distinct_words, map_slices
from building_analytics.sources.tables import work_path

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Base of the second half of the 128 bits by which passages are compared.
_SECOND = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
#: Every word takes about a hundred bytes while its windows are hashed.
SLICE = {"rows": 2048, "size": 8 << 20}
#: Stands for a missing id; such documents yield to all others and are no reason to remove anything.
_LAST = (1 << 63) - 1


def word_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and both halves of a 128-bit hash of every word in order."""
    counts, codes, words = distinct_words(texts)
    digests = b"".join(xxhash.xxh3_128_digest(w) for w in words.cast(pa.binary()).to_pylist())
    first, second = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    return counts, first[codes], second[codes]


class Rolling:
    """Hashes of any range of a sequence of 64-bit values; another ``base`` gives independent ones."""

    def __init__(self, values: np.ndarray, base: np.uint64 = _BASE):
        size = len(values) + 1
        powers, back = np.full(size, base), np.full(size, pow(int(base), -1, 1 << 64), np.uint64)
        powers[0] = back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(powers)[:-1], dtype=np.uint64)])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.back[start]
        mixed = (mixed ^ (mixed >> np.uint64(33))) * _MIX
        return mixed ^ (mixed >> np.uint64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def runs(counts: np.ndarray, values: np.ndarray, others: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one chosen half window: text, start (in the text), windows, half's hash, both hashes of all words."""
    half = window // 2
    if len(values) < window:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.uint64))
    rolling = Rolling(values)
    places = np.arange(len(values) - half + 1)
    chosen = _sliding_min(rolling.ranges(places, places + half), window - half + 1)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(owner[: len(chosen)] == owner[window - 1 :])
    if not len(starts):
        return runs(counts[:0], values[:0], others[:0], window)
    changed = (chosen[starts[1:]] != chosen[starts[:-1]]) | (starts[1:] != starts[:-1] + 1)
    first = np.concatenate([[0], np.flatnonzero(changed) + 1])
    sizes = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    text = owner[begin]
    end = begin + sizes - 1 + window
    words = rolling.ranges(begin, end) + sizes.astype(np.uint64)
    return text, begin - (np.cumsum(counts) - counts)[text], sizes, chosen[begin], words, Rolling(others, _SECOND).ranges(begin, end)


def _source(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Comparable id, a key of the row's id and text, and the text."""
    number = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LAST))
    return docs.select(number.alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).cast("string").alias("text"))


def _find_runs(source: DataFrame, window: int) -> DataFrame:
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, start, size, *hashes = runs(*word_values(batch.column("text")), window)
        place = pa.array(text)
        columns = [batch.column("id").take(place), batch.column("key").take(place), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))]
        columns += [pa.array(x.view(np.int64)) for x in hashes]
        return pa.RecordBatch.from_arrays(columns, ["id", "key", "start", "count", "half", "words", "words2"])

    return map_slices(source, step, "id bigint, key bigint, start int, count int, half bigint, words bigint, words2 bigint", **SLICE)


def _single_windows(texts: DataFrame, window: int) -> DataFrame:
    """Hash and places of every window in the ``ranges`` of each text, and of its repeats in the same text."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, values, others = word_values(batch.column("text"))
        rolling, first = Rolling(values), np.cumsum(counts) - counts
        ranges = batch.column("ranges")
        text = np.repeat(np.arange(len(counts)), np.diff(ranges.offsets.to_numpy()))
        start, size = (ranges.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
        ends = np.cumsum(size)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)
        owner = np.repeat(text, size)
        # Rows of one id but different texts share their ranges; those beyond a text's end are not in it.
        inside = place + window <= counts[owner]
        at = first[owner[inside]] + place[inside]
        apart = np.arange(len(counts), dtype=np.uint64) * _BASE
        wanted = rolling.ranges(at, at + window) ^ apart[owner[inside]]
        owner = np.repeat(np.arange(len(counts)), counts)
        at = np.flatnonzero(owner[: max(0, len(owner) - window + 1)] == owner[window - 1 :])
        at = at[np.isin(rolling.ranges(at, at + window) ^ apart[owner[at]], wanted)]
        owner = owner[at]
        place = at - first[owner]
        hashes, taken = [r.ranges(at, at + window) for r in (rolling, Rolling(others, _SECOND))], pa.array(owner)
        columns = [batch.column("id").take(taken), batch.column("key").take(taken), pa.array(place.astype(np.int32))]
        columns += [pa.array(h.view(np.int64)) for h in hashes]
        return pa.RecordBatch.from_arrays(columns, ["id", "key", "start", "hash", "hash2"])

    return map_slices(texts, step, "id bigint, key bigint, start int, hash bigint, hash2 bigint", **SLICE)


def _seen_before(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows whose values in ``by`` also occur with a smaller id."""
    shared = rows.groupBy(by).agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most").select(*by, "least")
    return rows.join(shared, by).filter("id > least")


def repeated_windows(source: DataFrame, window: int) -> DataFrame:
    """``key``, ``start`` and ``count`` of all runs of windows that also start in a document with a smaller id."""
    spark = source.sparkSession
    folder = work_path(spark, "passages")
    _find_runs(source, window).write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")

    # One row per different run: the smallest id that has it, and where.
    place = F.struct("id", "start", "count")
    different = found.groupBy("half", "words", "words2").agg(F.min(place).alias("first"), F.max("id").alias("most"))
    different.write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")
    repeated = different.filter("first.id < most").select("half", "words", "words2", F.col("first.id").alias("least"))
    whole = found.join(repeated, ["half", "words", "words2"]).filter("id > least")

    # Half windows in several documents whose surroundings differ: extend them to single full windows.
    halves = different.groupBy("half").agg(F.count(F.lit(1)).alias("n"), F.min("first.id").alias("least"), F.max("first.id").alias("most"))
    mixed = different.join(halves.filter("n > 1 and least < most").select("half"), "half", "left_semi")
    ranges = mixed.groupBy("first.id").agg(F.collect_list(F.struct("first.start", "first.count")).alias("ranges"))
    single = _single_windows(source.join(ranges, "id"), window)
    single.write.parquet(f"{folder}/windows")
    part = _seen_before(spark.read.parquet(f"{folder}/windows"), ["hash", "hash2"])
    return whole.select("key", "start", "count").unionByName(part.select("key", "start", F.lit(1).alias("count")))


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``kept`` (the text without repeated passages), ``n_words`` and ``n_removed`` of every row of ``docs``.

    A word goes if it lies in a window of ``window`` consecutive words that also starts in
    a document with a smaller id. Words end at ASCII white space and are compared unchanged; the
    kept ones are joined by single spaces. NULL texts have no words. Documents without an
    id yield to all others. Repeated rows are returned as often as they occur;
    other columns are not read.
    """
    source = _source(docs, id_col, text_col)
    found = repeated_windows(source, window).distinct()
    ranges = found.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("ranges"))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, total, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("ranges")):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if spans.is_valid:
                start, count = (spans.values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                edge = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + count - 1 + window, minlength=len(words) + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        columns = [batch.column("id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["id", "kept", "n_words", "n_removed"])

    joined = source.join(ranges, "key", "left").select("id", "text", "ranges")
    cleaned = map_slices(joined, step, "id bigint, kept string, n_words bigint, n_removed bigint")
    return cleaned.select(F.nullif("id", F.lit(_LAST)).alias(id_col), "kept", "n_words", "n_removed")
