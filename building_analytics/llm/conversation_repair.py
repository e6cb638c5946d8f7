"""Repair of chat conversations whose turns are missing, repeated, cut off or under a wrong role.

A sound conversation may open with a system turn and then alternates between user and assistant,
ending with the assistant. Turns can be kept, given another role, deleted or inserted, each at
a price. The cheapest repair is a shortest path in a lattice: a node says how many turns are dealt
with and whose turn is next. Dijkstra's algorithm runs from both ends at once. When the two
searches have met, they go on until no crossing of the same cost is left, and among all cheapest
paths the one whose edits come first in the alphabet is taken.

A conversation's turns arrive at a task twice, in one sorted stream: first as a letter and a digest
each, which is all the search needs, then in full, to be edited one by one. So no
task holds the texts of a conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Prices of the edits; a cut-off turn that stays costs one more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1

_SPACE = " \t\n\x0b\x0c\r"
_NAMES = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
# What came last: nothing, a system, a user or an assistant turn. _SPEAKER is who must follow, _THEN where that leads.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_SPEAKER = ["user", "user", "assistant", "user"]
_THEN = [_USER, _USER, _ASSISTANT, _USER]
_ROWS, _CHARS = 8192, 16 << 20


class Turn(NamedTuple):
    """One edit and the turn it concerns."""

    conv_id: object
    edit: str
    fault: str | None
    misplaced: bool
    turn: int | None
    role: str | None
    text: str | None


# ---------------------------------------------------------------- search


@lru_cache(None)
def _steps(kind: str) -> list[tuple[str, int, int, int]]:
    """Edits of a turn of this kind as (letter, cost, state before, state after).

    The kind is the role's initial (``o`` for others), a capital if the turn is cut off, or ``x`` if it has to go.
    """
    steps = [("D", DELETE, s, s) for s in range(4)]
    if kind == "x":
        return steps
    extra = CUT_OFF if kind.isupper() else 0
    steps += [("R", REROLE + extra, s, _THEN[s]) for s in range(4)]
    steps += [("K", KEEP + extra, s, _THEN[s]) for s in range(4) if _SPEAKER[s][0] == kind.lower()]
    return steps + [("K", KEEP + extra, _NOTHING, _SYSTEM)] * (kind.lower() == "s")


_INSERTS = [("I", INSERT, s, _THEN[s]) for s in range(4)]


def _edges(kinds: str, node: tuple[int, int], back: bool) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Edits that leave ``node`` (or arrive there, for ``back``), with their cost and the node at the other end."""
    done, state = node
    if not back:
        yield from ((e, c, (done, after)) for e, c, before, after in _INSERTS if before == state)
        if done < len(kinds):
            yield from ((e, c, (done + 1, after)) for e, c, before, after in _steps(kinds[done]) if before == state)
    else:
        yield from ((e, c, (done, before)) for e, c, before, after in _INSERTS if after == state)
        if done:
            yield from ((e, c, (done - 1, before)) for e, c, before, after in _steps(kinds[done - 1]) if after == state)


def cheapest_edits(kinds: str) -> str:
    """The cheapest edits that make a sound conversation (or none) of turns of these kinds, the alphabetically first ones.

    ``K`` keeps a turn, ``R`` gives it the role that is due, ``D`` deletes it and ``I`` inserts one.
    """
    ends = [(len(kinds), _NOTHING), (len(kinds), _ASSISTANT)]
    heaps = [[(0, (0, _NOTHING))], [(0, end) for end in ends]]
    costs: list[dict[tuple[int, int], int]] = [{}, {}]
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in costs[side]:
            continue
        costs[side][node] = cost
        best = min(best, cost + costs[1 - side].get(node, best))
        for _, price, other in _edges(kinds, node, back=bool(side)):
            best = min(best, cost + price + costs[1 - side].get(other, best))
            if other not in costs[side]:
                heappush(heaps[side], (cost + price, other))

    # Every node of a cheapest path was reached from one end at least. Mark those reached from the start.
    start, end = costs
    on_path: set[tuple[int, int]] = set()
    leads_on = lambda cost, node: node in on_path and start[node] == cost or cost + end.get(node, best + 1) == best
    for node in sorted(start, key=lambda n: (start[n], n[0]), reverse=True):
        if leads_on(start[node], node) or any(leads_on(start[node] + price, other) for _, price, other in _edges(kinds, node, back=False)):
            on_path.add(node)
    node, cost, edits = (0, _NOTHING), 0, []
    while node not in ends or cost < best:
        edit, price, node = min(e for e in _edges(kinds, node, back=False) if leads_on(cost + e[1], e[2]))
        edits.append(edit)
        cost += price
    return "".join(edits)


_cached_edits = lru_cache(1 << 14)(cheapest_edits)


# ---------------------------------------------------------------- stream


def _stream(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every turn twice, sorted so that a conversation's outlines precede its texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ending = F.rtrim(text, F.lit(_SPACE))
    known = turns.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        "role",
        "text",
        F.substring(text, 1, 32).alias("opening"),
        F.unhex(F.md5(F.concat_ws("\0", role, text))).alias("digest"),
        F.when(ending == "", "blank").when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
    )
    twice = known.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("copy")).withColumn("text", F.when(F.col("copy") == 1, F.col("text")))
    if conversations is not None:
        twice = twice.unionByName(conversations.select("conv_id", F.lit(2).alias("copy")), allowMissingColumns=True)
    order = ["conv_id", "copy", "turn", "role", "opening", "digest"]
    return twice.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "copy", "turn", "role", "text", "digest", "fault")


def _outline(rows: Iterator[tuple]) -> tuple[str, list[str | None], bytearray]:
    """Kinds and faults of a conversation's turns, and which of them can't follow the turn before."""
    kinds, faults, misplaced = [], [], bytearray()
    seen, before = set(), None
    for _, _, _, role, _, digest, fault in rows:
        initial = (role or "")[:1]
        if fault != "blank" and digest in seen:
            fault = "duplicate"
        seen.add(digest)
        kind = initial if initial in ("s", "u", "a") else "o"
        kinds.append("x" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
        faults.append(fault)
        misplaced.append(before is not None and before + initial not in ("su", "ua", "au"))
        before = initial
    return "".join(kinds), faults, misplaced


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Every conversation's id with its edited turns, in order."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, copies in groupby(rows, itemgetter(0)):
        yield conv_id, _edited_turns(conv_id, copies)


def _edited_turns(conv_id: object, rows: Iterator[tuple]) -> Iterator[Turn]:
    kinds, faults, misplaced, edits = "", [], bytearray(), ""
    for copy, part in groupby(rows, itemgetter(1)):
        if copy == 0:
            kinds, faults, misplaced = _outline(part)
            edits = _cached_edits(kinds) if len(kinds) <= 64 else cheapest_edits(kinds)
        elif copy == 1:
            state, done = _NOTHING, 0
            for edit in edits:
                if edit == "I":
                    yield Turn(conv_id, "I", None, False, None, _SPEAKER[state], "")
                    state = _THEN[state]
                    continue
                _, _, turn, role, text, _, _ = next(part)
                yield Turn(conv_id, edit, faults[done], bool(misplaced[done]), turn, _SPEAKER[state] if edit == "R" else role, text)
                if edit != "D":
                    state = _SYSTEM if edit == "K" and kinds[done] in "sS" else _THEN[state]
                done += 1


def _type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def repair(turns: DataFrame) -> DataFrame:
    """All turns of every conversation with the edits that repair it.

    Columns: ``conv_id``, ``step`` (place among the conversation's edits, from 0), ``edit`` (keep, rerole, delete or insert),
    ``fault`` (blank, duplicate, truncated or NULL), ``misplaced`` (its role can't follow that of the turn before it),
    ``turn``, ``role`` (the new one) and ``text``. Without the deleted rows this is the repaired conversation.

    Turns are ordered by ``turn``, NULL first, and where they share it by role and text. A turn is
    a duplicate if an earlier one has its role and text, so of repeated rows one stays. NULL and
    empty texts are blank; a NULL role fits nowhere. Turns without a conv_id form one
    conversation. An empty table gives no rows. Other columns are not read.
    """

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for _, edits in _edited(batches):
            for step, e in enumerate(edits):
                rows.append((e.conv_id, step, _NAMES[e.edit], *e[2:]))
                chars += len(e.text or "")
                if len(rows) == _ROWS or chars > _CHARS:
                    yield _batch(rows, schema)
                    rows, chars = [], 0
        yield _batch(rows, schema)

    text = pa.string()
    fields = [("step", pa.int64()), ("edit", text), ("fault", text), ("misplaced", pa.bool_()), ("turn", pa.int64()), ("role", text), ("text", text)]
    schema = _schema(turns, fields)
    columns = "step bigint, edit string, fault string, misplaced boolean, turn bigint, role string, text string"
    return _stream(turns, None).mapInArrow(edit, f"conv_id {_type(turns)}, {columns}")


def _schema(turns: DataFrame, fields: list[tuple[str, pa.DataType]]) -> pa.Schema:
    return pa.schema([("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)), *fields])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _summary(conv_id: object, edits: Iterator[Turn]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    first = last = None
    distinct = misplaced = cost = 0
    audit, digest, between = [], hashlib.sha256(), b""
    for e in edits:
        audit.append(e.edit)
        cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[e.edit] + (CUT_OFF if e.fault == "truncated" and e.edit != "D" else 0)
        faults[e.fault] += 1
        misplaced += e.misplaced
        if e.turn is not None and e.turn != last:
            first, last, distinct = e.turn if first is None else first, e.turn, distinct + 1
        if e.edit != "D":
            digest.update(between + f"{e.role}:{e.text}".encode())
            between = b"\n"
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], misplaced, cost, "".join(audit), digest.hexdigest()


def report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what is wrong with it, and what its repair costs and does.

    Columns: ``conv_id``; ``gaps`` (turn numbers missing between the smallest and the largest); how many turns are ``blank``,
    ``duplicate`` or ``truncated``, by their first fault, and ``illegal`` (can't follow the turn before); ``cost``;
    ``audit`` (the initials of the edits, in order) and ``repaired_sha256`` of the repaired ``role:text`` lines.

    Rules for odd rows are those of ``repair``. The conv_ids of ``conversations`` are reported even if they have no
    turns: with zeros, an empty audit and the digest of nothing.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv_id, edits in _edited(batches):
            rows.append(_summary(conv_id, edits))
            if len(rows) == _ROWS:
                yield _batch(rows, schema)
                rows = []
        yield _batch(rows, schema)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = _schema(turns, [*((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    columns = f"conv_id {_type(turns)}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string"
    return _stream(turns, conversations).mapInArrow(summarise, columns)
