"""Matching of delivered records with the registry by address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from building_analytics.functions.parsing import read_house_id
from building_analytics.functions.text import address_key
from building_analytics.sources.tables import shared_dir

#: A key with more than this share of the rows is looked up by broadcast. No more than its inverse can exist.
HOT_SHARE = 1 / 4096


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per ``key``; NULL where there is none.

    Works like a left join, but a key that many rows share, such as a placeholder, doesn't send them all to one task:
    its row of ``table`` is broadcast, and the rows stay where they are. ``rows`` is read three times.
    """
    least = F.lit(rows.count() * HOT_SHARE)
    hot = rows.groupBy(key).count().filter(F.col(key).isNotNull() & (F.col("count") > least)).select(key)
    added = [c for c in table.columns if c != key]
    hot_rows = hot.join(table, key, "left").withColumn("_hot", F.lit(True))
    marked = rows.join(F.broadcast(hot_rows), key, "left")
    answered = marked.filter(F.col("_hot") | F.col(key).isNull()).drop("_hot")
    others = marked.filter(F.col("_hot").isNull() & F.col(key).isNotNull()).drop("_hot", *added).join(table, key, "left")
    return answered.unionByName(others)


def match_addresses(records: DataFrame, registry: DataFrame) -> DataFrame:
    """For every delivered record, how many registry rows have its address, and the smallest id among them.

    ``records`` has file_id, record_number, house_id and full_address as text, ``registry`` the last two. Addresses are compared by
    ``address_key``; missing ones match nothing. Ids are read as cleaning reads them.
    """
    shared_dir(records.sparkSession)
    keyed = lambda df, *keep: df.select(*keep, read_house_id("house_id").alias("house_id"), address_key("full_address").alias("key"))
    known = keyed(registry).filter("key is not null").groupBy("key")
    known = known.agg(F.count(F.lit(1)).alias("registry_rows"), F.min("house_id").alias("registry_house_id")).checkpoint()
    found = look_up(keyed(records, "file_id", "record_number").checkpoint(), known, "key")
    return found.select("file_id", "record_number", "house_id", F.coalesce("registry_rows", F.lit(0)).alias("registry_rows"), "registry_house_id")
