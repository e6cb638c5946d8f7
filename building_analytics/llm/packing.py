"""Packing of tokenised documents into training sequences, by multiway number differencing.

Documents are tokenised and cut: every full ``capacity`` of tokens is a sequence
of its own, and the remainders are packed together. The Karmarkar-Karp method
splits a group of remainders over a number of windows: it starts with one
partial partition per remainder and keeps merging the two with the largest
imbalance, the fullest windows of one onto the emptiest of the other, until one
near-equal partition is left. The number of windows is the least that keeps the
total within capacity; a window that comes out above it passes the surplus on.

Groups are formed within a task from the rows it reads, so packing needs no
shuffle, and a document of any length or any number of copies is never gathered
with more than a bounded group.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from building_analytics.llm.arrow_tasks import distinct_words, slices

#: Id that ends every document.
END = 1
#: Documents packed together.
GROUP_ROWS = 1024
#: Distinct words encoded in one call.
WORDS_AT_ONCE = 16_384
#: ASCII punctuation that never belongs to a word; an apostrophe may (``don't``).
PUNCTUATION = punctuation.replace("'", "")
#: Control character put between words that are encoded together.
SEPARATOR = "\x01"
PIECES = "doc_id {id}, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def _encode_words(words: list[str], tokenizer: Tokenizer) -> list[list[int]]:
    """Ids of each word. Many words are encoded as one text, between separators that are told apart by their id."""
    mark = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
    out = []
    for at in range(0, len(words), WORDS_AT_ONCE):
        group = words[at : at + WORDS_AT_ONCE]
        lines = [f" {SEPARATOR} ".join([*group[i : i + 64], ""]) for i in range(0, len(group), 64)]
        ids = np.array([x for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False) for x in e.ids])
        ends = np.flatnonzero(ids == mark[0]).tolist() if len(mark) == 1 else []
        if len(ends) == len(group):
            ids = ids.tolist()
            out += [ids[a + 1 : b] for a, b in zip([-1, *ends], ends)]
        else:  # a word holds the separator, or the tokenizer has no id for it
            out += [e.ids for e in tokenizer.encode_batch_fast(group, add_special_tokens=False)]
    return out


def _letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Latin letters with what the tokenizer's model gets for them; empty if words don't reach the model letter by letter."""
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return {}
    seen = lambda text: [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]
    parts = {c: seen(chr(c)) for c in range(0x250) if chr(c).isalpha()}
    letters = {c: part[0] for c, part in parts.items() if len(part) == 1}
    word = "".join(map(chr, letters))
    return letters if seen(word) == [word.translate(letters)] else {}


def _joined(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``flat`` (of the given sizes) that ``codes`` names, one after another, and their sizes."""
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    shift = (np.cumsum(sizes) - sizes)[codes] - (ends - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(ends[-1] if len(ends) else 0)], lengths


def token_ids(texts: pa.Array, tokenizer: Tokenizer, tails: str = "") -> list[np.ndarray]:
    """Ids of every text (NULL: none), without special tokens.

    For tokenizers that never join characters across white space: distinct words
    are encoded once and their ids put together. ``tails`` names characters that the
    tokenizer always cuts, as one run, from the letters before them; words that end
    in such a run share the ids of the word without it.
    """
    letters = _letters(tokenizer)
    if letters and all(letters.get(ord(c)) == letters.get(ord(c.lower())) for c in ascii_uppercase):
        texts = pc.ascii_lower(texts)
    counts, codes, words = distinct_words(texts)
    end = f"[{re.escape(tails)}]*" if tails else ""
    # Any letters but one: in lower case, İ ends in a mark that joins the run after it.
    cut = pc.extract_regex(words, rf"^(?P<stem>[^\P{{L}}İ]+)(?P<tail>{end})$")
    stems = pc.if_else(cut.is_valid(), pc.struct_field(cut, "stem"), words).dictionary_encode()
    ends = pc.if_else(cut.is_valid(), pc.struct_field(cut, "tail"), "").dictionary_encode()

    known, tokenize = set(map(chr, letters)), tokenizer.model.tokenize
    ids = [[t.id for t in tokenize(w.translate(letters))] if w and known.issuperset(w) else None for w in stems.dictionary.to_pylist()]
    rest = [i for i, found in enumerate(ids) if found is None]
    for i, found in zip(rest, _encode_words(stems.dictionary.take(pa.array(rest, pa.int64())).to_pylist(), tokenizer)):
        ids[i] = found
    ids += _encode_words(ends.dictionary.to_pylist(), tokenizer)

    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), "<u4", int(sizes.sum()))
    parts = np.stack([stems.indices.to_numpy(), ends.indices.to_numpy() + len(stems.dictionary)], axis=1)
    flat, sizes = _joined(flat, sizes, parts.ravel())
    stream, lengths = _joined(flat, sizes.reshape(-1, 2).sum(axis=1), codes)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return np.split(stream, starts[np.cumsum(counts)[:-1]]) if len(counts) else []


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items over ``windows`` by Karmarkar-Karp differencing; returns the items of each window.

    A partial partition is kept as the loads of its fullest windows above its
    emptiest one; windows at that base level are not listed until they hold
    items, so a merge costs only the windows in use.
    """
    tie = 0
    heap = []
    for item, size in enumerate(sizes):
        heap.append((-size, tie := tie + 1, [(size, [item])]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # ``a`` and ``b`` list loads from fullest to emptiest, without empty windows at the end.
        free = windows - len(a)
        merged = list(a) + list(b[:free]) if free >= len(b) else None
        if merged is None:
            padded = [*a, *[(0, [])] * free]
            other = [*[(0, [])] * (windows - len(b)), *reversed(b)]
            merged = [(x + y, i + j) for (x, i), (y, j) in zip(padded, other)]
        merged.sort(key=itemgetter(0), reverse=True)
        base = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (base - merged[0][0], tie := tie + 1, merged))
    return [items for _, items in heap[0][2]] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) that hold all items and no more than ``capacity`` each.

    As many windows are used as the total needs. Differencing makes them near equal; what
    still stands above the capacity of a window is cut off and moved to one with room.
    """
    windows, spare = [], []
    for items in difference(sizes, max(1, -(-sum(sizes) // capacity))):
        window, room = [], capacity
        for item in items:
            taken = min(room, sizes[item])
            if taken:
                window.append((item, 0, taken))
                room -= taken
            if taken < sizes[item]:
                spare.append([item, taken, sizes[item] - taken])
        windows.append((window, room))
    for window, room in windows:
        while room and spare:
            item, start, length = spare[-1]
            taken = min(room, length)
            window.append((item, start, taken))
            room -= taken
            spare[-1] = [item, start + taken, length - taken]
            if taken == length:
                spare.pop()
    return [window for window, _ in windows]


def pack(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, tails: str = "", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut and pack all documents; one row per piece.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps). A NULL or
    empty text is one piece with the end token alone. Repeated rows are packed as
    often as they occur. Other columns are not read. ``tails``: see ``token_ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_tokenizer_text(tokenizer_file))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = PIECES.format(id=source.schema["id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.value)
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text"):
                ids = token_ids(part.column("text"), tokenizer, tails)
                for at in range(0, len(ids), GROUP_ROWS):
                    group = [np.append(x, np.uint32(END)) for x in ids[at : at + GROUP_ROWS]]
                    rows, used = _packed(group, capacity, sequence)
                    sequence += used
                    doc, *columns = rows
                    names = part.column("id").slice(at, len(group)).take(pa.array(doc, pa.int64()))
                    yield pa.RecordBatch.from_arrays([names, *columns], [f.split()[0] for f in schema.split(", ")])

    return source.mapInArrow(run, schema)


def _tokenizer_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _packed(group: list[np.ndarray], capacity: int, sequence: int) -> tuple[list, int]:
    """Piece columns of one group of documents, and the number of sequences used."""
    pieces = []
    for doc, ids in enumerate(group):
        for start in range(0, len(ids) - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
    full = len(pieces)
    rests = [(doc, len(ids) - len(ids) % capacity, len(ids) % capacity) for doc, ids in enumerate(group) if len(ids) % capacity]
    windows = fill_windows([length for _, _, length in rests], capacity) if rests else []
    for window in windows:
        offset = 0
        for item, start, length in window:
            pieces.append((rests[item][0], rests[item][1] + start, length, sequence, offset))
            offset += length
        sequence += 1
    doc, start, length, place, offset = map(list, zip(*pieces))
    number = lambda values: pa.array(values, pa.int64())
    ids = pa.array([group[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary())
    return [doc, number(start), number(length), ids, number([len(group[d]) for d in doc]), number(place), number(offset)], full + len(windows)
