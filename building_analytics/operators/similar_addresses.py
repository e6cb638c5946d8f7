"""Pairs of addresses that differ only by typing errors.

Comparing all addresses with each other isn't possible, so each is cut into a few parts of equal
length. So many characters as may differ can touch only so many parts, and the others appear in the
misspelt address too, at most shifted by the characters that were added or left out before them. For every choice
of parts that may be damaged, the remaining ones make a fingerprint, and only addresses that have the same house
numbers and share a fingerprint are compared. Their edit distance then decides.

Addresses with the same house numbers are brought together once. Their fingerprints, dozens for each address, are made
and looked up there, so they are never sent or stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from building_analytics.functions.text import address_key

#: A run of digits, with the letter right after it unless a word starts there: 12а, but not 12к of "12корпус".
NUMBER_PATTERN = r"[0-9]+(?:\p{L}(?!\p{L}))?"

#: Addresses that are looked up together, and those whose fingerprints are made at once.
BLOCK_ROWS = 20_000
SLICE_ROWS = 4_096

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _damages(max_edits: int, parts: int) -> list[tuple[int, int, tuple]]:
    """Every way in which up to ``max_edits`` changes can lengthen an address by 0 or more characters.

    Each is the number of a choice of damaged parts, the growth in length, and the intact stretches between them as
    (first part, part after the last, shift).
    """
    found = set()
    for number, damaged in enumerate(combinations(range(parts), max_edits)):
        stretches = [(a + 1, b) for a, b in pairwise([-1, *damaged, parts])]
        for later in product(range(-max_edits, max_edits + 1), repeat=max_edits):
            shifts = (0, *later)
            if shifts[-1] >= 0 and sum(abs(a - b) for a, b in pairwise(shifts)) <= max_edits:
                intact = tuple((a, b, shift) for (a, b), shift in zip(stretches, shifts) if a < b)
                found.add((number, shifts[-1], intact))
    return sorted(found)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values, equal for equal ones."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class _Slice:
    """Some addresses with sums over their characters, from which the hash of any stretch follows at once."""

    def __init__(self, keys: pa.Array, groups: np.ndarray):
        codes = np.frombuffer("".join(keys.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.groups = groups.view(np.uint64)
        self.lengths = pc.utf8_length(keys).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        powers = lambda base: np.multiply.accumulate(np.full(len(codes) + 1, base, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(codes + np.uint64(1)) * powers(_BASE)[:-1])])
        self.undo = powers(pow(_BASE, -1, 1 << 64))
        #: How often each address has the characters of 32 classes; one change alters two of the counts by one at most.
        owner = np.repeat(np.arange(len(keys)) * 32, self.lengths)
        self.letters = np.bincount(owner + (codes % np.uint64(32)).astype(np.int64), minlength=len(keys) * 32).reshape(-1, 32).astype(np.int8)

    def prints(self, damage: tuple[int, int, tuple], parts: int) -> np.ndarray:
        """The fingerprint of every address; equal ones mean that it could come from another that is ``growth`` characters shorter."""
        number, growth, intact = damage
        size = self.lengths - growth
        found = _mixed(self.groups + _mixed((size * 1024 + number).astype(np.uint64)))
        for a, b, shift in intact:
            first, end = (np.clip(part * size // parts + shift, 0, self.lengths) + self.starts for part in (a, b))
            found = _mixed(found + (self.sums[end] - self.sums[first]) * self.undo[first])
        return found


def _alike(block: pa.Table, max_edits: int) -> Iterator[pa.RecordBatch]:
    """Pairs of addresses in ``block`` that share a fingerprint, each pair once."""
    parts = max_edits + 3
    damages = _damages(max_edits, parts)
    unchanged = [d for d in damages if not d[1] and all(shift == 0 for *_, shift in d[2])]
    keys, rows = (block.column(c).combine_chunks() for c in ("key", "rows"))
    groups = block.column("group").to_numpy()
    slices = lambda: ((i, _Slice(keys[i : i + SLICE_ROWS], groups[i : i + SLICE_ROWS])) for i in range(0, len(keys), SLICE_ROWS))

    made = [(s.letters, [s.prints(d, parts) for d in unchanged]) for _, s in slices()]
    letters = np.concatenate([m[0] for m in made])
    index = {}
    for i, (number, *_) in enumerate(unchanged):
        prints = np.concatenate([m[1][i] for m in made])
        order = np.argsort(prints)
        index[number] = prints[order], order
    for begin, part in slices():
        pairs = [np.zeros(0, np.int64)]
        for damage in damages:
            prints, order = index[damage[0]]
            wanted = part.prints(damage, parts)
            low = np.searchsorted(prints, wanted)
            hits = np.searchsorted(prints, wanted, "right") - low
            other = np.repeat(np.arange(begin, begin + len(hits)), hits)
            one = order[np.arange(len(other)) + np.repeat(low - np.cumsum(hits) + hits, hits)]
            kept = np.abs(letters[one] - letters[other]).sum(axis=1, dtype=np.int64) <= 2 * max_edits
            if not damage[1]:
                kept &= one < other
            pairs.append(one[kept] * len(keys) + other[kept])
        pairs = np.unique(np.concatenate(pairs))
        for i in range(0, len(pairs), BLOCK_ROWS):
            one, other = (pa.array(x) for x in np.divmod(pairs[i : i + BLOCK_ROWS], len(keys)))
            yield pa.RecordBatch.from_arrays([keys.take(one), keys.take(other), rows.take(one), rows.take(other)], ["key_1", "key_2", "rows_1", "rows_2"])


def _candidates(batches: Iterator[pa.RecordBatch], max_edits: int) -> Iterator[pa.RecordBatch]:
    """``_alike`` pairs of a partition sorted by ``group``, taken in blocks that hold whole groups."""
    held, size, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column("group").to_numpy()
        cut = int(np.searchsorted(groups, groups[-1]))
        if (cut or groups[0] != last) and size + cut >= BLOCK_ROWS:
            yield from _alike(pa.Table.from_batches([*held, batch.slice(0, cut)]), max_edits)
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size, last = size + batch.num_rows, groups[-1]
    if held:
        yield from _alike(pa.Table.from_batches(held), max_edits)


def similar_addresses(registry: DataFrame, max_edits: int = 2) -> DataFrame:
    """All pairs of different address keys with the same house numbers and an edit distance of at most ``max_edits``.

    The first key of a pair is the smaller one. ``rows_1`` and ``rows_2`` count the registry's rows with each key. Rows
    without an address, or with one that has no digits, take no part.
    """
    counted = registry.select(address_key("full_address").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    numbers = F.concat_ws(" ", F.regexp_extract_all("key", F.lit(NUMBER_PATTERN), F.lit(0)))
    keys = counted.withColumn("numbers", numbers).filter("numbers != ''").select("key", "rows", F.xxhash64("numbers").alias("group"))
    together = keys.repartition("group").sortWithinPartitions("group")
    pairs = together.mapInArrow(lambda batches: _candidates(batches, max_edits), "key_1 string, key_2 string, rows_1 bigint, rows_2 bigint")
    # Different numbers can share a group's hash.
    listed = lambda c: F.regexp_extract_all(c, F.lit(NUMBER_PATTERN), F.lit(0))
    pairs = pairs.withColumn("edits", F.levenshtein("key_1", "key_2", max_edits)).filter("edits >= 0").filter(listed("key_1") == listed("key_2"))
    ordered = F.col("key_1") < F.col("key_2")
    pick = lambda a, b: F.when(ordered, F.col(a)).otherwise(F.col(b))
    return pairs.select(
        pick("key_1", "key_2").alias("address_key_1"),
        pick("key_2", "key_1").alias("address_key_2"),
        "edits",
        pick("rows_1", "rows_2").alias("rows_1"),
        pick("rows_2", "rows_1").alias("rows_2"),
    )
