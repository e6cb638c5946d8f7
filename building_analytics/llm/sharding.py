"""Even shards of a corpus that keep linked documents together, by balanced label propagation.

Documents with the same text are linked. Every document starts with a label of its own,
one of the shards. In each round the groups that are still apart ask for the shard that
most of their members carry, and next time for the one after it. A shard takes
groups, large ones first, up to a quota: its even share of the rows. A round is a few
Spark joins and aggregations over groups, in which a group is one row however many
documents it has.

Documents without a link, and groups that are larger than a shard or found no room, are
then poured into the free places in the order of their texts. So row counts differ by at
most one, and each of the few boundaries between shards cuts one group at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from building_analytics.operators.ordered import count_before_in_group
from building_analytics.sources.tables import shared_dir

#: A group with more than 1/4096 of all rows is joined by broadcast. There can be no more than 4096 of them.
_HEAVY = 4096


def _text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _gather(groups: DataFrame, places: list[int]) -> DataFrame:
    """Label propagation: ``key``, ``rows`` and the common ``shard`` of every group that found one.

    ``groups`` has ``key``, ``rows`` and ``wishes``, all shards by how many members carry them.
    """
    spark = groups.sparkSession
    free = list(places)
    settled = None
    waiting = groups
    for turn in range(len(places)):
        room = F.element_at(F.array(*map(F.lit, free)), F.col("shard") + 1)
        asking = waiting.withColumn("shard", F.get("wishes", F.lit(turn))).filter(F.col("rows") <= room)
        order = F.struct((-F.col("rows")).alias("size"), "key")
        queued = count_before_in_group(asking.select("key", "rows", "shard", order.alias("order")), "shard", "order", "rows")
        taken = queued.filter(F.col("weight_before") + F.col("rows") <= room).select("key", "rows", "shard").checkpoint()
        filled = taken.groupBy("shard").agg(F.sum("rows")).collect()
        for shard, rows in filled:
            free[shard] -= rows
        settled = taken if settled is None else settled.unionByName(taken)
        waiting = waiting.join(taken.select("key"), "key", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    return settled if settled is not None else spark.createDataFrame([], "key binary, rows bigint, shard int")


def shard_documents(documents: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus one. Shards are numbered from 0, and slots from 0 within a shard,
    without gaps. Row counts of shards differ by at most one. A NULL text counts
    as empty. Repeated rows and NULL ids are kept, each with a slot of its own. With fewer rows than
    shards the last shards stay empty; an empty table gives no rows. Other columns are not read.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    text = F.coalesce(text_col, F.lit(""))
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        _text_key(text).alias("key"),
    ).checkpoint()
    total = rows.count()
    places = [total // shards + (s < total % shards) for s in range(shards)]

    # Labels and votes. Only groups that fit a shard take part.
    label = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    votes = rows.groupBy("key", label.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    ranked = F.transform(F.sort_array(F.collect_list(F.struct(-F.col("n"), "label"))), lambda v: v["label"])
    others = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: ((s + F.get(ranked, F.lit(0))) % shards).cast("int"))
    groups = votes.groupBy("key").agg(F.sum("n").alias("rows"), F.array_union(ranked, others).alias("wishes"))
    groups = groups.filter("rows > 1").checkpoint()
    settled = _gather(groups.filter(F.col("rows") <= max(places)), places).checkpoint()

    # Every row learns its group's shard. Heavy groups, settled or not, are few and never meet in a shuffle.
    heavy = groups.filter(F.col("rows") * _HEAVY > total).select("key").join(settled, "key", "left")
    heavy = F.broadcast(heavy.select("key", "shard", F.lit(True).alias("heavy")))
    marked = rows.join(heavy, "key", "left")
    rest = marked.filter("heavy is null").drop("shard", "heavy").join(settled.select("key", "shard"), "key", "left")
    placed = marked.filter("heavy").drop("heavy").unionByName(rest)

    # One order of all rows: settled ones by shard, then the others, linked ones first and each group in one stretch.
    linked = placed.join(F.broadcast(groups.filter(F.col("rows") > max(places)).select("key", F.lit(0).alias("single"))), "key", "left")
    order = [F.coalesce("shard", F.lit(shards)), F.coalesce("single", F.lit(1)), F.col("key"), F.col("row")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = linked.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()  # the partition's number above 33 bits of place in it
    numbered = spread.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    indexed = numbered.join(F.broadcast(offsets), "part").withColumn("index", F.col("before") + F.col("place"))

    fixed = {s: n for s, n in settled.groupBy("shard").agg(F.sum("rows")).collect()}
    taken = [fixed.get(s, 0) for s in range(shards)]
    starts = [sum(taken[:s]) for s in range(shards)]
    poured = [sum(taken) + sum(places[:s]) - sum(taken[:s]) for s in range(shards)]
    at = lambda values, s: F.element_at(F.array(*map(F.lit, values)), s + 1)
    free = F.size(F.filter(F.array(*map(F.lit, poured)), lambda p: p <= F.col("index"))) - 1
    shard = F.coalesce("shard", free)
    slot = F.when(F.col("shard").isNotNull(), F.col("index") - at(starts, shard)).otherwise(F.col("index") - at(poured, shard) + at(taken, shard))
    return indexed.select(F.col("id").alias(id_col), "size", "text_crc32", shard.alias("shard"), slot.cast("bigint").alias("slot"))
