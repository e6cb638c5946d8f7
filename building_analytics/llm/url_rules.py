"""Allow and block rules for urls, applied as a sort-merge range join.

A rule names a host and the start of a path and holds for the host's
subdomains too. Written with its labels reversed (``org.example#/es/``), a rule is
a prefix, and the keys that start with it form one interval of the sorted keys.
Each url has one key for its host and one for every parent host.

Rules and url keys are sorted together over range partitions. In this order the
intervals are nested, so a sweep only has to carry the stack of rules that were
open at the last rule it passed; each key takes the deepest of them that it
starts with. The stack at the end of each partition is handed to the next ones
in a table with one row per partition.

Everything is built-in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from building_analytics.sources.tables import shared_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands between host and path in a key; neither can hold it.
_BORDER = "#"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for NULL and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each distinct rule as ``key``, with the stack of rules it lies in, itself last."""
    host = F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER)
    path = F.coalesce("path", F.lit(""))
    key = F.concat(F.array_join(_labels(host), "."), F.lit(_BORDER), path)
    known = rules.filter("verdict is not null").select(key.alias("key"), F.concat(host, path).alias("rule"), "verdict")
    known = known.groupBy("key", "rule").agg(F.max("verdict").alias("verdict"))
    starts = F.transform(F.sequence(F.instr("key", _BORDER), F.length("key")), lambda n: F.substr("key", F.lit(1), n))
    inside = known.select(F.col("key").alias("inner"), F.explode(starts).alias("key")).join(known, "key")
    opened = F.struct(F.length("key").alias("depth"), "key", "rule", "verdict")
    return inside.groupBy("inner").agg(F.sort_array(F.collect_list(opened)).alias("stack")).withColumnRenamed("inner", "key")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Id, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. The longest rule that fits
    wins, on equal length the one for the longer host. Where the same rule has
    two verdicts the alphabetically last one (``block`` before ``allow``) holds. Without a fitting
    rule, ``rule`` is NULL and the verdict is ``default``. Repeated rows are kept;
    other columns are not read.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    stacks = _rule_stacks(rules).checkpoint()
    deepest = stacks.agg(F.max(F.size(F.split("key", r"\.|#.*")))).first()[0] or 1
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(_labels(F.col("host"))), F.lit(deepest))),
        lambda n: F.concat(F.array_join(F.slice(_labels(F.col("host")), 1, n), "."), F.lit(_BORDER), F.col("path")),
    )
    events = urls.withColumn("key", F.explode(hosts)).unionByName(stacks, allowMissingColumns=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = events.repartitionByRange(parts, "key", "row").withColumn("part", F.spark_partition_id()).checkpoint()

    # NULL rows (the rules) sort before the urls of the same key.
    passed = Window.partitionBy("part").orderBy("key", F.col("row").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = spread.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("stack"))
    carried = last.select("part", F.last("stack", ignorenulls=True).over(earlier).alias("carried"))
    swept = spread.withColumn("open", F.last("stack", ignorenulls=True).over(passed)).filter("row is not null")
    fitting = F.filter(F.coalesce("open", "carried"), lambda s: F.startswith(F.col("key"), s["key"]))
    found = swept.join(F.broadcast(carried), "part").withColumn("found", F.try_element_at(fitting, F.lit(-1)))
    length, host_length = F.length("found.rule"), F.length(F.substring_index("found.key", _BORDER, 1))
    best = F.max(F.when(F.col("found").isNotNull(), F.struct(length, host_length, "found.rule", "found.verdict")))
    judged = found.groupBy("row").agg(*[F.first(c).alias(c) for c in ("id", "host", "path")], best.alias("best"))
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
