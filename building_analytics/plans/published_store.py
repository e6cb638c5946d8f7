"""The published table, kept up to date from the change feed without reloading the registry.

The table is stored in parts, each a range of house ids in a folder of its own. An update looks up
which houses have news, rewrites the parts that hold them and leaves the files of all other parts
as they are. A version of the table is a list that says for every part which load wrote it, so
readers see an update as a whole or not at all, and an update that stops midway leaves the last version in use.

Next to the published columns, a stored row carries the house it belongs to and the change
that it shows. A house whose latest change removed it from the table leaves a row without data. An older
message that arrives later is compared with that and changes nothing. So the table doesn't depend
on the order, the grouping or the repetition of the messages. Rows whose id couldn't be read belong to no house
and stay in a part that no update touches.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from building_analytics.functions.parsing import read_house_id
from building_analytics.operators import changes, cleaning
from building_analytics.plans.full_refresh import LoadMismatch
from building_analytics.schema import DELIVERY_SCHEMA, PUBLISHED_COLUMNS
from building_analytics.sources import tables

log = logging.getLogger(__name__)

#: The part of rows that belong to no house.
_NO_HOUSE = -1
_STATE = ["house", "changed_at", "delivery_id", "present"]


class PublishedStore:
    """Published table at ``root`` that accepts updates."""

    def __init__(self, spark: SparkSession, root: str, registry: DataFrame | None = None, parts: int = 64):
        """Open the table, or publish ``registry`` (raw rows) as its first version in about ``parts`` parts."""
        self.spark = spark
        self.root = root
        if tables.current_version(spark, root) is None:
            if registry is None:
                raise ValueError(f"no published table at {root}; pass the registry rows")
            self._load(registry, parts)

    # ------------------------------------------------------------ reading

    def _current(self) -> dict:
        return tables.version_details(self.spark, self.root, tables.current_version(self.spark, self.root))

    def part_files(self) -> dict[int, str]:
        """Folder of every part in the current version."""
        return {int(p): f"{self.root}/versions/{v}/part={p}" for p, v in self._current()["parts"].items()}

    def _stored(self, parts: list[int] | None = None) -> DataFrame:
        """Rows of the given parts (default: all) with their state."""
        folders = [folder for p, folder in self.part_files().items() if parts is None or p in parts]
        if folders:
            return self.spark.read.schema(self._schema()).parquet(*folders)
        return self.spark.createDataFrame([], self._schema())

    def _schema(self):
        empty = self.spark.createDataFrame([], DELIVERY_SCHEMA)
        return self._rows(changes.winners(changes.applicable(empty))).schema

    def read(self) -> DataFrame:
        """The published table now."""
        return self._stored().filter("present").select(*PUBLISHED_COLUMNS)

    # ------------------------------------------------------------ writing

    def _load(self, registry: DataFrame, parts: int) -> None:
        raw = registry.withColumn("house", read_house_id("house_id"))
        rows = cleaning.publish(cleaning.clean(raw, keep=["house"]), keep=["house"])
        shares = [i / parts for i in range(1, parts)]
        cuts = (rows.agg(F.percentile_approx("house", shares)).first()[0] if shares else None) or []
        state = self._schema()
        filled = {"present": F.lit(True)} | {c: F.lit(None).cast(state[c].dataType) for c in ("changed_at", "delivery_id")}
        self._write(rows.withColumns(filled), sorted(set(cuts)), {})

    @staticmethod
    def _rows(winners: DataFrame) -> DataFrame:
        """Each house's latest change as a stored row: published, or without data if it can't be."""
        raw = winners.withColumn("house_id", F.col("house").cast("string"))
        keep = ["house", "changed_at", "delivery_id"]
        shown = cleaning.publish(cleaning.clean(raw.filter("op_kind = 'upsert'"), keep=keep), keep=keep).withColumn("present", F.lit(True))
        year = cleaning.valid_year("maintenance_year").between(cleaning.PUBLISH_YEAR_MIN, cleaning.PUBLISH_YEAR_MAX)
        hidden = raw.filter(~F.coalesce((F.col("op_kind") == "upsert") & cleaning.has_keys() & year, F.lit(False)))
        hidden = hidden.select(*keep, F.lit(False).alias("present"))
        return shown.unionByName(hidden, allowMissingColumns=True).select(*_STATE, *PUBLISHED_COLUMNS)

    @staticmethod
    def _part(cuts: list[int]) -> Column:
        passed = reduce(lambda n, cut: n + (F.col("house") > cut).cast("int"), cuts, F.lit(0))
        return F.when(F.col("house").isNull(), _NO_HOUSE).otherwise(passed)

    def _write(self, rows: DataFrame, cuts: list[int], parts: dict[str, str]) -> int:
        """Write ``rows`` as the new content of the parts they fall in; ``parts`` says which load wrote the others."""
        version, path = tables.start_version(self.spark, self.root)
        # Ranges keep a part in few files. The hash splits a house, or the rows without one, over several tasks.
        spread = rows.withColumn("part", self._part(cuts)).withColumn("_hash", F.xxhash64(*PUBLISHED_COLUMNS))
        spread = spread.repartitionByRange("part", "house", "_hash").sortWithinPartitions("part", "house").drop("_hash")
        seen = Observation(f"update_{uuid.uuid4().hex[:8]}")
        counted = spread.observe(seen, F.count_if("present").alias("rows"), F.collect_set("part").alias("parts"))
        counted.write.partitionBy("part").parquet(path)
        written = {str(p): version for p in seen.get["parts"]}
        stored = 0
        if written:
            stored = self.spark.read.schema(self._schema()).parquet(*[f"{path}/part={p}" for p in written]).filter("present").count()
        if stored != seen.get["rows"]:
            raise LoadMismatch(f"stored {stored} rows but published {seen.get['rows']}")
        tables.commit_version(self.spark, self.root, version, stored, cuts=cuts, parts=parts | written)
        log.info("published table %s: wrote %d of %d parts", self.root, len(written), len(parts | written))
        return len(written)

    def update(self, deliveries: DataFrame) -> int:
        """Apply change messages (raw feed rows); returns how many parts were rewritten.

        Messages that the table already shows, or that are older than what it shows, rewrite nothing.
        """
        current = self._current()
        cuts = current["cuts"]
        latest = changes.winners(changes.applicable(deliveries)).withColumn("_part", self._part(cuts)).checkpoint()
        asked = [r["_part"] for r in latest.select("_part").distinct().collect()]
        known = self._stored(asked).filter("changed_at is not null").select("house", F.struct("changed_at", "delivery_id").alias("_known"))
        newer = F.col("_known").isNull() | (F.struct("changed_at", "delivery_id") > F.col("_known"))
        news = latest.join(known, "house", "left").filter(newer).drop("_known").checkpoint()
        touched = [r["_part"] for r in news.select("_part").distinct().collect()]
        if not touched:
            return 0
        kept = self._stored(touched).join(news.select("house"), "house", "left_anti")
        return self._write(kept.unionByName(self._rows(news)), cuts, current["parts"])
