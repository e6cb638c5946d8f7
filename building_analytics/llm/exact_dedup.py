"""Exact duplicates of whole texts, found with two passes over a Bloom filter.

The first pass hashes every text and counts the filter cells it touches; the
cells touched by two or more rows form the filter. The second pass looks every
row up: a row whose cells are not all in the filter has no copy anywhere and
passes straight through. Only the possibly repeated rows are shuffled and
compared by their full SHA-256. A false positive costs a shuffled row, never a
wrong result.

The filter is a table of 64-bit words (word number, bits), so its size has a
bound: ``MAX_WORDS`` entries. Above about ``MAX_WORDS * ROWS_PER_WORD`` rows it
stays that size and lets more rows through to the exact comparison.

Everything is built-in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from building_analytics.sources.tables import shared_dir

#: Characters without weight when texts are compared: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Rows that share one 64-bit word of the filter on average, each with two bits.
ROWS_PER_WORD = 4
#: Most words in the filter; it is sent to every executor (about 250 MB at most).
MAX_WORDS = 1 << 23


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text without white space; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _cells(digest: Column, words: int) -> tuple[Column, Column, Column]:
    """The filter word of a digest and its two bit positions."""
    h = F.xxhash64(digest)
    bit = lambda shift: F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(63)).cast("int")
    return F.pmod(F.xxhash64(digest, F.lit(1)), F.lit(words)), bit(0), bit(6)


def _mask(*bits: Column) -> Column:
    masks = [F.call_function("shiftleft", F.lit(1).cast("bigint"), b) for b in bits]
    return masks[0].bitwiseOR(masks[1]) if len(masks) > 1 else masks[0]


def repeat_filter(digests: DataFrame, words: int) -> DataFrame:
    """First pass: filter cells touched by two or more rows of ``digests`` (column ``digest``), packed by word."""
    word, one, two = _cells(F.col("digest"), words)
    touched = digests.select(word.alias("word"), F.explode(F.array_distinct(F.array(one, two))).alias("bit"))
    shared = touched.groupBy("word", "bit").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    return shared.groupBy("word").agg(F.bit_or(_mask(F.col("bit"))).alias("bits"))


def with_repeat_flag(rows: DataFrame, digest: str, flag: str, hashed: DataFrame) -> DataFrame:
    """Second pass: ``rows`` with ``flag`` true where another row of ``hashed`` may share the digest."""
    words = max(1, min(MAX_WORDS, hashed.count() // ROWS_PER_WORD))
    cells = repeat_filter(hashed, words)
    word, one, two = _cells(F.col(digest), words)
    needed = _mask(one, two)
    joined = rows.withColumn("_word", word).join(F.broadcast(cells.toDF("_word", "_bits")), "_word", "left")
    hit = F.coalesce(F.col("_bits").bitwiseAND(needed) == needed, F.lit(False))
    return joined.select(*[rows[c] for c in rows.columns], hit.alias(flag))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Columns: the id, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``. Texts are equal when they are the same after
    removing white space. The row with the most characters stays, then the one
    with the smallest id; of fully repeated rows exactly one is kept. NULL
    texts count as empty, NULL ids come last. Other columns are not read.

    The hashes (not the texts) are checkpointed, so texts are read once.
    """
    shared_dir(docs.sparkSession)
    text = F.col(text_col)
    hashed = docs.select(
        F.col(id_col).alias("_id"),
        F.monotonically_increasing_id().alias("_row"),
        F.length(F.coalesce(text, F.lit(""))).alias("_length"),
        text_digest(text).alias("digest"),
    ).checkpoint()
    flagged = with_repeat_flag(hashed, "digest", "_maybe", hashed.select("digest"))
    single = flagged.filter("not _maybe").select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    maybe = flagged.filter("_maybe")
    best = F.struct("_length", F.col("_id").isNotNull(), F.bitwise_not("_id"), F.bitwise_not("_row").alias("row"), "_id")
    groups = maybe.groupBy("digest").agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("group_size"))
    # Checkpointed, both sides of the join are plain shuffles, of which adaptive execution splits a hot text.
    groups = groups.checkpoint()
    compared = maybe.join(groups, "digest").select(
        "_id",
        F.col("best._id").alias("keep_id"),
        "group_size",
        (F.bitwise_not("_row") == F.col("best.row")).alias("kept"),
        "digest",
    )
    return single.unionByName(compared).withColumnsRenamed({"_id": id_col, "digest": "text_sha256"})


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, the one that ``mark_duplicates`` keeps.

    Rows without a possible copy do not move. The others are ranked inside
    their tasks first, so a text with any number of copies sends one row per
    task.
    """
    packed = docs.select(
        F.struct("*").alias("row"),
        text_digest(F.col(text_col)).alias("digest"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("length"),
        F.col(id_col).alias("id"),
    )
    flagged = with_repeat_flag(packed, "digest", "maybe", packed.select("digest"))
    order = Window.partitionBy("digest").orderBy(F.col("length").desc(), F.col("id").asc_nulls_last())
    best = flagged.filter("maybe").withColumn("place", F.row_number().over(order)).filter("place = 1")
    return flagged.filter("not maybe").select("row.*").unionByName(best.select("row.*"))
