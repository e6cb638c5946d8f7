"""A stored registry that change messages are merged into, batch after batch.

The store keeps two stored tables (see ``sources.tables``):

* ``base``: the registry rows as first loaded or as last compacted;
* ``winners``: the winning message per house among all messages merged so
  far, deletes included, so a late message older than a house's current
  winner can never overwrite it.

A merge commits only the winners among the new messages, as a delta
version of the winners table; the current winners are the per-house maximum
over the latest full version and the deltas after it. A merge therefore
costs in proportion to its batch, not to the registry, and every
``compact_every`` deltas the layers are folded into a new full version. The
ids of the applied messages are appended once to an ``applied`` log for audit.
Because the per-house maximum is commutative and idempotent, re-merging
messages after a stop, in any order or batching, leaves the same registry,
and a delta committed twice changes nothing. Reading the registry applies
the winners to the base rows (merge on read), so a merge never rewrites the
registry itself. ``compact_base`` does rewrite it, on a schedule: the merged
registry becomes the new base, and reads apply only what was merged since. The
winners stay, deletes included, since later merges are compared with them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from building_analytics.operators import changes
from building_analytics.schema import DELIVERY_SCHEMA, RAW_SCHEMA
from building_analytics.sources import tables

log = logging.getLogger(__name__)


class RegistryStore:
    """Registry table at ``root`` that accepts merges of change messages."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None, compact_every: int = 16):
        self.spark = spark
        self.root = root
        self.compact_every = compact_every
        #: Base versions that this object wrote and has not removed.
        self._written: set[str] = set()
        if tables.current_version(spark, self.base_path) is None:
            if base is None:
                raise ValueError(f"no registry stored at {root}; pass the base registry rows")
            self._written = {self._write_base(base.select(*RAW_SCHEMA.fieldNames()), [])["version"]}

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    @property
    def winners_path(self) -> str:
        return f"{self.root}/winners"

    @property
    def applied_path(self) -> str:
        return f"{self.root}/applied"

    def winners(self) -> DataFrame:
        """Current winning message per house (none before the first merge)."""
        layered = tables.read_layers(self.spark, self.winners_path)
        if layered is None:
            return changes.winners(changes.applicable(self.spark.createDataFrame([], DELIVERY_SCHEMA)))
        return changes.winners(layered)

    def merge(self, deliveries: DataFrame, batch_id: int | None = None) -> dict:
        """Merge change messages (raw feed rows) into the registry and commit them as a delta."""
        load = tables.replace_table(changes.winners(changes.applicable(deliveries)), self.winners_path, order_by=None, kind="delta")
        self._log_applied(deliveries, load["version"], batch_id)
        log.info("registry %s: merged batch %s, %d houses changed", self.root, batch_id, load["rows"])
        if len(tables.layers(self.spark, self.winners_path)) > self.compact_every:
            self.compact()
        return load

    def _log_applied(self, deliveries: DataFrame, version: str, batch_id: int | None) -> None:
        """Log the messages that are not in the log yet; copies share their delivery day, so only the batch's days are read."""
        day = F.coalesce(F.to_date("delivered_at"), F.lit("1970-01-01").cast("date")).alias("delivered_on")
        fresh = changes.messages(deliveries.select("delivery_id", "house_id", "op", "delivered_at")).select("delivery_id", day)
        if tables.path_exists(self.spark, self.applied_path):
            days = [r["delivered_on"] for r in fresh.select("delivered_on").distinct().collect()]
            logged = self.spark.read.schema("delivery_id bigint, delivered_on date").parquet(self.applied_path)
            fresh = fresh.join(logged.filter(F.col("delivered_on").isin(days)).select("delivery_id"), "delivery_id", "left_anti")
        columns = [F.lit(version).alias("version"), F.lit(batch_id).cast("bigint").alias("batch_id")]
        # Sorted by day, so that a later merge skips the row groups of other days.
        fresh.select("*", *columns).sortWithinPartitions("delivered_on").write.mode("append").parquet(self.applied_path)

    def compact(self) -> dict:
        """Fold the full version and its deltas into one new full version of the winners.

        A delta that another writer commits meanwhile is not covered by the new version and stays in use.
        """
        covered = tables.committed_versions(self.spark, self.winners_path)
        return tables.replace_table(self.winners(), self.winners_path, order_by=None, kind="full", covers=covered)

    def read(self) -> DataFrame:
        """The registry now: base rows with every house's winner applied."""
        base, pending = self._state()
        return base if pending is None else changes.apply_winners(base, pending)

    def _state(self) -> tuple[DataFrame, DataFrame | None]:
        """The base rows, and the winners of houses with messages merged since; None if a compacted base is up to date."""
        version = tables.current_version(self.spark, self.base_path)
        base = tables.read_table(self.spark, self.base_path, version)
        if "last_changed_at" not in base.columns:
            return base, self.winners()
        folded = tables.covered_versions(self.spark, self.base_path, version)
        recent = [v for v in tables.layers(self.spark, self.winners_path) if not self._within(v, folded)]
        if not recent:
            return base, None
        houses = self.spark.read.parquet(*[f"{self.winners_path}/versions/{v}" for v in recent]).select("house").distinct()
        return base, self.winners().join(houses, "house", "left_semi")

    def _within(self, version: str, folded: set[str]) -> bool:
        """Whether a version of the winners is in ``folded`` or was itself made only of versions that are."""
        if version in folded or tables.version_kind(version) != "full":
            return version in folded
        return tables.covered_versions(self.spark, self.winners_path, version) <= folded

    def _write_base(self, rows: DataFrame, folded: list[str]) -> dict:
        return tables.replace_table(rows, self.base_path, order_by=None, covers=folded)

    def compact_base(self) -> dict | None:
        """Write the merged registry as the new base table; None if nothing was merged since the last time.

        Readers move to the new base as a whole, when it is committed; a run that stops
        before leaves the old one in use. A merge committed meanwhile is not recorded in the
        new base and is still applied by reads. Of the older bases that this object
        wrote, the one just replaced stays for readers that have opened it.
        """
        folded = tables.committed_versions(self.spark, self.winners_path)
        base, pending = self._state()
        if pending is None:
            return None
        replaced = tables.current_version(self.spark, self.base_path)
        load = self._write_base(changes.apply_winners(base, pending), folded)
        for version in self._written - {replaced}:
            tables.remove_version(self.spark, self.base_path, version)
        self._written = self._written & {replaced} | {load["version"]}
        log.info("registry %s: new base of %d rows", self.root, load["rows"])
        return load
