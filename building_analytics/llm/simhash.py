"""Near-duplicates by SimHash, joined with a distributed binary trie.

A document's 64-bit fingerprint is the majority vote over the hashes of its
word shingles. Fingerprints that differ in at most ``max_bits`` bits are
linked, and linked documents form groups.

The self-join walks a binary trie of the distinct fingerprints against itself:
pairs of nodes are followed together, their differing bits add up, and a pair
is dropped as soon as it exceeds its budget. The budget is spent early: of two
fingerprints within ``k`` bits, either the first halves differ in at most
``k // 2`` bits or the second halves in fewer than the rest, so two tries (one
with the halves swapped) are walked with these small budgets for their first 32
levels.

The top levels are walked by Spark: they turn each fingerprint into the node
pairs it takes part in. A node with many fingerprints is cut into chunks and
its chunk pairs go to different tasks. Each task returns a spanning forest of
the links it finds, never all pairs of a group.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from building_analytics.llm.arrow_tasks import map_slices
from building_analytics.operators.components import star_components
from building_analytics.sources.tables import shared_dir

SEED = 42
#: Fingerprints of one trie node, or chunk of a node, that a task takes at most on average.
CHUNK = 65536
#: Node pairs or leaf pairs that a task holds at once.
FRONTIER = 1 << 18
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_U1 = np.uint64(1)


def fingerprint(text: str | None, shingle_words: int, seed: int = SEED) -> int:
    """SimHash of one text: a bit is set if more than half of the shingle hashes have it.

    Only A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(len(words), shingle_words) - 1 :].tolist()
    ones, count, digest = np.zeros(64, np.int64), len(stops), xxhash.xxh64_intdigest
    for at in range(0, count, 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[part], stops[part])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, seed: int = SEED) -> DataFrame:
    """``_id``, ``_print`` (the fingerprint as a signed 64-bit number) and a 128-bit key of id and text, for every row."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t.as_py(), shingle_words, seed) for t in batch.column("text")], dtype=np.uint64)
        return batch.drop_columns(["text"]).append_column("_print", pa.array(prints.view(np.int64)))

    source = docs.select(F.col(id_col).alias("_id"), *_row_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["_id"].dataType.simpleString()
    return map_slices(source, step, f"_id {kind}, _key bigint, _key2 bigint, _print bigint")


def _row_key(id_col: str, text_col: str) -> list[Column]:
    return [F.xxhash64(id_col, text_col).alias("_key"), F.xxhash64(F.lit(1), id_col, text_col).alias("_key2")]


def _masks(depth: int, budget: int) -> list[int]:
    """All values of ``depth`` bits with at most ``budget`` bits set."""
    return [sum(1 << i for i in bits) for n in range(budget + 1) for bits in combinations(range(depth), n)]


class _Forest:
    """Smallest linked member of each fingerprint within one task."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self._steps()

    def _steps(self) -> None:
        self.steps = np.concatenate([[0], np.cumsum(self.label[1:] != self.label[:-1])])

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            la, lb = self.label[a], self.label[b]
            apart = la != lb
            if not apart.any():
                break
            a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
            np.minimum.at(self.label, np.maximum(la, lb), np.minimum(la, lb))
            while (nearer := self.label[self.label] != self.label).any():
                self.label[nearer] = self.label[self.label[nearer]]
        self._steps()

    def joined(self, lo_a, hi_a, lo_b, hi_b) -> np.ndarray:
        """Whether all members of both index ranges are linked already."""
        whole = (self.steps[hi_a - 1] == self.steps[lo_a]) & (self.steps[hi_b - 1] == self.steps[lo_b])
        return whole & (self.label[lo_a] == self.label[lo_b])


def trie_links(left: np.ndarray, right: np.ndarray | None, half_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted distinct fingerprints, as a spanning forest of (member, smallest member).

    Pairs are taken between ``left`` and ``right``, or within ``left`` if ``right``
    is None. The first 32 bits may differ in ``half_bits`` bits, all 64 in
    ``max_bits``.
    """
    values = left if right is None else np.concatenate([left, right])
    forest, n = _Forest(len(values)), len(left)
    bounds = (0, n, 0, n) if right is None else (0, n, n, len(values))
    stack = [(0, *(np.array([x]) for x in bounds), np.array([0]))] if len(left) and len(values) > n - (right is None) else []
    while stack:
        depth, lo_a, hi_a, lo_b, hi_b, apart = stack.pop()
        open_ = ~forest.joined(lo_a, hi_a, lo_b, hi_b)
        lo_a, hi_a, lo_b, hi_b, apart = (x[open_] for x in (lo_a, hi_a, lo_b, hi_b, apart))
        small = ((hi_a - lo_a) * (hi_b - lo_b) <= 32) | (depth == 64)
        _compare(values, forest, *(x[small] for x in (lo_a, hi_a, lo_b, hi_b)), half_bits, max_bits)
        lo_a, hi_a, lo_b, hi_b, apart = (x[~small] for x in (lo_a, hi_a, lo_b, hi_b, apart))
        if not len(lo_a):
            continue
        split_a, split_b = (_split(values, lo, hi, depth, n) for lo, hi in ((lo_a, hi_a), (lo_b, hi_b)))
        same = (lo_a == lo_b) & (hi_a == hi_b)
        budget = half_bits if depth < 32 else max_bits
        crossed = apart + 1 <= budget
        parts = [
            (lo_a, split_a, lo_b, split_b, apart, np.ones_like(same)),
            (split_a, hi_a, split_b, hi_b, apart, np.ones_like(same)),
            (lo_a, split_a, split_b, hi_b, apart + 1, crossed),
            (split_a, hi_a, lo_b, split_b, apart + 1, crossed & ~same),
        ]
        columns = []
        for a, b, c, d, e, keep in parts:
            keep = keep & (a < b) & (c < d)
            columns.append([x[keep] for x in (a, b, c, d, e)])
        merged = [np.concatenate(x) for x in zip(*columns)]
        for at in reversed(range(0, len(merged[0]), FRONTIER)):
            stack.append((depth + 1, *(x[at : at + FRONTIER] for x in merged)))
    linked = np.flatnonzero(forest.label != np.arange(len(values)))
    return values[linked], values[forest.label[linked]]


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int, n: int) -> np.ndarray:
    """Index in each range of fingerprints at which bit ``depth`` turns from 0 to 1."""
    shift = np.uint64(63 - depth)
    pivot = ((values[lo] >> shift) | _U1) << shift
    second = lo >= n
    found = np.where(second, n + np.searchsorted(values[n:], pivot), np.searchsorted(values[:n], pivot))
    return np.clip(found, lo, hi)


def _compare(values, forest, lo_a, hi_a, lo_b, hi_b, half_bits, max_bits) -> None:
    """Link the fingerprints of small node pairs that are near enough."""
    wide = hi_b - lo_b
    sizes = (hi_a - lo_a) * wide
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 8 * FRONTIER, side="right")))
        part = slice(start, stop)
        pair = np.repeat(np.arange(start, stop), sizes[part])
        place = np.arange(len(pair)) - np.repeat(ends[part] - sizes[part] - (ends[start] - sizes[start]), sizes[part])
        a, b = lo_a[pair] + place // wide[pair], lo_b[pair] + place % wide[pair]
        unlike = values[a] ^ values[b]
        near = np.bitwise_count(unlike) <= max_bits
        near &= np.bitwise_count(unlike >> np.uint64(32)) <= half_bits
        if near.any():
            forest.link(a[near], b[near])
        start = stop


def _links(groups: DataFrame, half_bits: int, max_bits: int) -> DataFrame:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["bits"].to_numpy().view(np.uint64)
        first = rows["first"].to_numpy()
        left, right = np.sort(prints[first]), np.sort(prints[~first])
        within = bool(rows["within"].iloc[0])
        a, b = trie_links(left, None if within else right, half_bits, max_bits)
        return pd.DataFrame({"src": a.view(np.int64), "dst": b.view(np.int64)})

    return groups.groupBy("node", "chunk", "other", "other_chunk").applyInPandas(run, "src bigint, dst bigint")


def _walk(prints: DataFrame, rows: int, half_bits: int, max_bits: int) -> DataFrame:
    """Links found in one trie whose first 32 levels may differ in ``half_bits`` bits."""
    depth = min(32, max(1, ceil(log2(max(2, rows / CHUNK)))))
    node = F.shiftrightunsigned("bits", 64 - depth)
    sizes = prints.groupBy(node.alias("node")).agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    own = prints.withColumn("node", node).join(sizes, "node")
    chunk = F.pmod(F.xxhash64("bits"), F.col("chunks"))
    paired = own.select(
        "bits",
        F.col("node").alias("mine"),
        chunk.alias("my_chunk"),
        F.explode(F.array(*[F.col("node").bitwiseXOR(F.lit(m).cast("bigint")) for m in _masks(depth, half_bits)])).alias("yours"),
    ).join(sizes.toDF("yours", "chunks"), "yours")
    spread = paired.withColumn("your_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
    mine, yours = F.struct(F.col("mine").alias("n"), F.col("my_chunk").alias("c")), F.struct(F.col("yours").alias("n"), F.col("your_chunk").alias("c"))
    ends = spread.select("bits", F.least(mine, yours).alias("a"), F.greatest(mine, yours).alias("b"), (mine <= yours).alias("first"))
    groups = ends.select(
        "bits",
        "first",
        (F.col("a") == F.col("b")).alias("within"),
        F.col("a.n").alias("node"),
        F.col("a.c").alias("chunk"),
        F.col("b.n").alias("other"),
        F.col("b.c").alias("other_chunk"),
    )
    return _links(groups, half_bits, max_bits)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints within ``max_bits`` bits; ``prints`` has distinct ``_print``."""
    rows = prints.count()
    plain = prints.select(F.col("_print").alias("bits"))
    swap = lambda c: F.shiftleft(c, 32).bitwiseOR(F.shiftrightunsigned(c, 32))
    first = _walk(plain, rows, max_bits // 2, max_bits)
    rest = max_bits - max_bits // 2 - 1
    if rest < 0:
        return first
    second = _walk(plain.select(swap("bits").alias("bits")), rows, rest, max_bits)
    return first.unionByName(second.select(swap("src").alias("src"), swap("dst").alias("dst")))


def _groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """``_print``, its ``component`` and the ``first`` row of the component, for every distinct fingerprint."""
    first = F.struct(F.col("_id").isNull(), "_id", "_key", "_key2")
    prints = marked.groupBy("_print").agg(F.min(first).alias("first")).checkpoint()
    linked = star_components(near_links(prints, max_bits)).withColumnRenamed("id", "_print")
    grouped = prints.join(linked, "_print", "left").withColumn("component", F.coalesce("component", "_print"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("first"))
    return grouped.drop("first").join(smallest, "component")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over links
    of at most ``max_bits`` differing bits. NULL and empty texts have fingerprint
    zero and link like any other; NULL ids never name a group that has another
    id. Repeated rows are returned as often as they occur; other columns are
    not read.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    # Checkpointed, both sides of the join are plain shuffles, of which adaptive execution splits a hot fingerprint.
    named = _groups(marked, max_bits).select("_print", F.col("first._id").alias("component_id")).checkpoint()
    return marked.join(named, "_print").select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("_print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the smallest id.

    Groups without any id, and repeated rows of one id and text, are also reduced to one row.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    kept = _groups(marked, max_bits).select("first._key", "first._key2").distinct()
    keyed = docs.select(F.struct("*").alias("row"), *_row_key(id_col, text_col))
    single = keyed.withColumn("place", F.row_number().over(Window.partitionBy("_key", "_key2").orderBy("_key")))
    return single.filter("place = 1").join(kept, ["_key", "_key2"], "left_semi").select("row.*")
