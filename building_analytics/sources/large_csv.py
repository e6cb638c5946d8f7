"""One huge UTF-16 CSV file, read by many tasks.

Spark cuts a text file into blocks of whole lines, but a quoted field may hold line breaks, so a block can
begin in the middle of a record. Whether it does depends on all quotes before it. So the file is
read in two steps:

1. Every block says how it would end if it began outside a quoted field, and how if it began inside one.
   That is a handful of numbers per block; chained from the first block on, they give the true start of each.
2. Every block parses the records that lie wholly in it. The few records that cross a border are put together
   from the blocks' first and last lines.

The result is that of one parser reading the file from start to end, wherever the blocks begin.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from building_analytics.sources.tables import open_file, shared_dir

# A line that ends inside a quoted field: complete fields, then an opening quote without its end.
_ENDS_OPEN = re.compile(r'(?:"(?:[^"]++|"")*+"[^,\r]*+|[^,"\r][^,\r]*+|[,\r])*+"(?:[^"]++|"")*+\Z')
_SEGMENT = re.compile(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+")
_MARK = "\ufeff"
_ROWS = 4096
_ENDS = "block bigint, odd boolean, lines bigint, head_lines bigint, open_0 boolean, open_1 boolean, tail_0 bigint, tail_1 bigint"


def _lines(rows: Iterator[tuple[int, bytes]], charset: str, odd: list[int] | None) -> Iterator[str]:
    """A block's lines as text. Bytes that only look like a line break, being halves of two characters, are put back.

    ``odd`` gets an entry for each piece that ends within a character.
    """
    separator, held = "\n".encode(charset), None
    for _, piece in rows:
        if odd is not None and len(piece) % 2:
            odd.append(1)
        piece = piece if held is None else held + separator + piece
        held = piece if len(piece) % 2 else None
        if held is None:
            yield piece.decode(charset, errors="replace")
    if held is not None:  # the file ends within a character
        yield held[:-1].decode(charset, errors="replace")


def _blocks(batches: Iterator[pa.RecordBatch], charset: str, odd: list[int] | None = None) -> Iterator[tuple[int, Iterator[str]]]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for block, part in groupby(rows, itemgetter(0)):
        lines = _lines(part, charset, odd)
        yield block, lines if block else chain([next(lines).removeprefix(_MARK)], lines)


def records(lines: Iterator[str]) -> Iterator[list[str]]:
    """Fields of every record; blank lines give none. A quote opens a field only at its start."""
    csv.field_size_limit(sys.maxsize)
    segments = (s for line in lines for s in (_SEGMENT.findall(line) if "\r" in line or "\n" in line[:-1] else [line]))
    return filter(None, csv.reader(segments))


def _block_ends(lines: Iterator[str]) -> dict:
    """How a block ends if it begins outside (0) or inside (1) a quoted field, with the text of its cut records."""
    inside, cut, start, head, count = [False, True], [[], []], [0, 0], None, 0
    for count, line in enumerate(lines, 1):
        for i in (0, 1):
            before = inside[i]
            if '"' in line:
                inside[i] = bool(_ENDS_OPEN.match('"' + line if before else line))
            if not before:
                cut[i], start[i] = [], count - 1
            if before or inside[i]:
                cut[i].append(line)
            if i and head is None and not inside[1]:
                head, head_lines = "\n".join(cut[1]), count
    if head is None:
        head, head_lines = "\n".join(cut[1]), count
        inside[1], start[1], cut[1] = True, count, []
    ends = {f"open_{i}": inside[i] for i in (0, 1)} | {f"tail_{i}": start[i] if inside[i] else count for i in (0, 1)}
    texts = {f"text_{i}": "\n".join(cut[i]) if inside[i] else "" for i in (0, 1)}
    return {"lines": count, "head_lines": head_lines, **ends, "head": head, **texts}


def _true_starts(ends: list) -> tuple[dict[int, tuple[int, int]], list[tuple[int, str, int]]]:
    """Chain the blocks: the lines of each that hold whole records, and the pieces of the cut ones as (block, text, record)."""
    whole, pieces, inside, record = {}, [], False, 0
    for e in sorted(ends, key=itemgetter("block")):
        i = int(inside)
        whole[e["block"]] = (e["head_lines"] if inside else 0, e[f"tail_{i}"])
        if inside:
            pieces.append((e["block"], "head", record))
        if e[f"open_{i}"] and not (inside and e["head_lines"] == e["lines"] == e["tail_1"]):
            record = e["block"]
            pieces.append((e["block"], f"text_{i}", record))
        inside = e[f"open_{i}"]
    return whole, pieces


def _joined_blocks(ends: list) -> dict[int, int]:
    """Blocks that begin within a character, as happens where two halves look like a line break, with the block that they continue."""
    joined, owner, within = {}, None, False
    for e in sorted(ends, key=itemgetter("block")):
        if within:
            joined[e["block"]] = owner
        else:
            owner = e["block"]
        within ^= e["odd"]
    return joined


def _header(spark: SparkSession, path: str, encoding: str) -> tuple[list[str], str]:
    """Names in the file's first record, and its charset."""
    size = 1 << 16
    while True:
        with open_file(spark, path) as stream:
            start = bytes(stream.readNBytes(size))
        mark = {b"\xff\xfe": "UTF-16LE", b"\xfe\xff": "UTF-16BE"}.get(start[:2])
        charset = mark or ("UTF-16BE" if encoding.upper() == "UTF-16BE" else "UTF-16LE")
        text = start.decode(charset, errors="ignore").removeprefix(_MARK)
        found = list(islice(records(iter(_SEGMENT.findall(text))), 2))
        if len(found) == 2 or len(start) < size:
            return (found or [[]])[0], charset
        size *= 8


def read_large_csv(spark: SparkSession, path: str, columns: list[str], encoding: str = "UTF-16") -> DataFrame:
    """``columns`` of one CSV file of any size as text, bound by the names in its header.

    A byte-order mark sets the byte order, else ``encoding``. Empty fields, quoted or not, and
    those that a record or the header lacks are NULL; extra fields are ignored. Damaged characters become
    replacement characters. A line break right before the end of the file is not part of a field.
    """
    shared_dir(spark)
    names, charset = _header(spark, path, encoding)
    place = [names.index(c) if c in names else sys.maxsize for c in columns]
    text = spark.read.options(encoding=charset, lineSep="\n").text(path)
    # Stored once: another scan could cut the file elsewhere.
    block, line = F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line")
    lines = text.select(block, line, F.monotonically_increasing_id().alias("at")).checkpoint()

    texts = ["head", "text_0", "text_1"]
    fields = ", ".join([_ENDS, *(f"{t} string" for t in texts)])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd: list[int] = []
        for block, part in _blocks(batches, charset, odd):
            row = {"block": block, **_block_ends(part), "odd": len(odd) % 2 == 1}
            odd.clear()
            yield pa.RecordBatch.from_pylist([{name.split()[0]: row[name.split()[0]] for name in fields.split(", ")}])

    ends = lines.select("block", "line").mapInArrow(summarise, fields).checkpoint()
    found = ends.drop(*texts).collect()
    if joined := _joined_blocks(found):
        owners = spark.createDataFrame(list(joined.items()), "block bigint, owner bigint")
        moved = lines.join(owners, "block", "left").withColumn("block", F.coalesce("owner", "block"))
        lines = moved.repartition("block").sortWithinPartitions("block", "at").checkpoint()
        ends = lines.select("block", "line").mapInArrow(summarise, fields).checkpoint()
        found = ends.drop(*texts).collect()
    whole, pieces = _true_starts(found)

    def rows(found: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
        while part := list(islice(found, _ROWS)):
            values = [[r[i] or None if i < len(r) else None for r in part] for i in place]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.string()) for v in values], columns)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in _blocks(batches, charset):
            found = records(line + "\n" for line in islice(part, *whole[block]))
            yield from rows(islice(found, int(block == 0 and whole[block][1] > 0), None))

    def parse_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_first, record in zip(*(c.to_pylist() for c in batch.columns)):
                yield from rows(islice(records(iter([record])), int(is_first), None))

    schema = ", ".join(f"`{c}` string" for c in columns)
    parsed = lines.select("block", "line").mapInArrow(parse, schema)
    if not pieces:
        return parsed
    header_cut = 0 in whole and whole[0][1] == 0
    listed = spark.createDataFrame(pieces, "block bigint, part string, record bigint").join(ends, "block")
    piece = F.struct("block", F.when(F.col("part") == "head", F.col("head")).when(F.col("part") == "text_0", F.col("text_0")).otherwise(F.col("text_1")).alias("text"))
    cut = listed.groupBy("record").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    joined = cut.select((F.lit(header_cut) & (F.col("record") == 0)).alias("is_first"), F.array_join("pieces.text", "\n").alias("text"))
    return parsed.unionByName(joined.mapInArrow(parse_cut, schema))
