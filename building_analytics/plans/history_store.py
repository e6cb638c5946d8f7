"""The history of every house, kept current while changes arrive.

A version of a house is valid from its change to the house's next change. When more changes arrive, a version's
end can only move to an earlier time: a late change that falls into its interval ends it sooner. So each merge
adds, as a delta of the stored table, the new versions and those that end sooner because of them, and a reader takes
the earliest end of every version. This gives the same history for any order, grouping and repetition of
the messages, also when a merge is repeated after a stop.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from building_analytics.operators import changes
from building_analytics.operators.ordered import lead_in_group
from building_analytics.schema import DELIVERY_SCHEMA
from building_analytics.sources import tables

log = logging.getLogger(__name__)

_VERSION = ["house", "delivery_id", "op_kind", "changed_at"]


class HistoryStore:
    """History table at ``root`` that change messages are merged into."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 16):
        self.spark = spark
        self.root = root
        self.compact_every = compact_every

    def _versions(self) -> DataFrame:
        """Every stored version with its ``next`` change: time and delivery id, NULL for a house's last version."""
        layered = tables.read_layers(self.spark, self.root)
        if layered is None:
            empty = changes.applicable(self.spark.createDataFrame([], DELIVERY_SCHEMA)).select(*_VERSION)
            return empty.withColumn("next", F.when(F.lit(False), F.struct("changed_at", "delivery_id")))
        return layered.groupBy(*_VERSION).agg(F.min("next").alias("next"))

    def merge(self, deliveries: DataFrame, batch_id: int | None = None) -> int:
        """Merge change messages (raw feed rows); returns how many versions are new or end sooner.

        Only the histories of houses with messages in the batch are put in order again. A house with very many
        versions is split over several tasks.
        """
        tables.shared_dir(self.spark)
        new = changes.messages(deliveries.select("delivery_id", "house_id", "op", "changed_at")).select(*_VERSION).checkpoint()
        known = self._versions().join(new.select("house").distinct(), "house", "left_semi").withColumn("known", F.lit(True)).checkpoint()
        unseen = new.join(known.select("delivery_id"), "delivery_id", "left_anti")
        both = known.unionByName(unseen, allowMissingColumns=True)
        ordered = lead_in_group(both, "house", ["changed_at", "delivery_id"], ["changed_at", "delivery_id"])
        following = F.when(F.col("next_delivery_id").isNotNull(), F.struct(F.col("next_changed_at").alias("changed_at"), F.col("next_delivery_id").alias("delivery_id")))
        changed = ordered.withColumn("following", following).filter(F.col("known").isNull() | ~F.col("following").eqNullSafe(F.col("next")))
        load = tables.replace_table(changed.select(*_VERSION, F.col("following").alias("next")), self.root, order_by="house", kind="delta")
        log.info("history %s: batch %s changed %d versions", self.root, batch_id, load["rows"])
        if len(tables.layers(self.spark, self.root)) > self.compact_every:
            self.compact()
        return load["rows"]

    def compact(self) -> None:
        """Fold all deltas into one full version of the table."""
        covered = tables.committed_versions(self.spark, self.root)
        tables.replace_table(self._versions(), self.root, order_by="house", covers=covered)

    def read(self) -> DataFrame:
        """The history now, with the columns of ``changes.house_history``."""
        return self._versions().select(
            F.col("house").alias("house_id"),
            "delivery_id",
            F.col("op_kind").alias("op"),
            F.col("changed_at").alias("valid_from"),
            F.col("next.changed_at").alias("valid_to"),
            F.col("next").isNull().alias("is_current"),
        )
