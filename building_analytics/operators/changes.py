"""The registry change feed: de-duplication, merges, point-in-time views and audits.

A change message carries a house id, an operation (``upsert`` or ``delete``),
the time of the change and the eleven registry fields. Messages may be
delivered twice and arrive late, so every merge here is defined by the
*winning* message per house: the latest ``changed_at``, ties going to the
larger ``delivery_id``. The winner is a ``max`` over a struct, which Spark
computes with partial aggregation (a house that changes very often is reduced
inside each task before the shuffle), and which is commutative and
idempotent: merging the same messages again, in any order or batching, gives
the same registry.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from building_analytics.functions.parsing import read_house_id, valid_year
from building_analytics.operators.cleaning import clean, has_keys, publish
from building_analytics.operators.ordered import lead_in_group
from building_analytics.schema import (
    FIELD_COLUMNS,
    KEY_COLUMNS,
    PUBLISH_YEAR_MAX,
    PUBLISH_YEAR_MIN,
    REGISTRY_COLUMNS,
)

OPS = ("upsert", "delete")


def dedup_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per distinct ``delivery_id``; redelivered copies are identical, so any copy is kept."""
    return deliveries.dropDuplicates(["delivery_id"])


def applicable(deliveries: DataFrame) -> DataFrame:
    """Messages with a readable house id and a known operation, redelivered copies included.

    Adds ``house`` (the integer reading of ``house_id``) and ``op_kind`` (the
    lower-cased operation).
    """
    read = deliveries.withColumn("house", read_house_id("house_id")).withColumn("op_kind", F.lower("op"))
    return read.filter(F.col("house").isNotNull() & F.col("op_kind").isin(*OPS))


def messages(deliveries: DataFrame) -> DataFrame:
    """``applicable`` messages, each once."""
    return applicable(dedup_deliveries(deliveries))


def _winner_struct() -> Column:
    return F.struct(
        F.col("changed_at"),
        F.col("delivery_id"),
        F.col("op_kind"),
        *[F.col(c) for c in FIELD_COLUMNS],
    )


def winners(msgs: DataFrame) -> DataFrame:
    """The winning message per house: latest ``changed_at``, then largest ``delivery_id``.

    Output columns: ``house``, ``changed_at``, ``delivery_id``, ``op_kind`` and
    the eleven fields. Copies of a message do not change the result, so they need
    not be removed first. Accepts the output of ``applicable`` or earlier
    ``winners`` results (or a union of them), so winners can be merged
    incrementally.
    """
    best = msgs.groupBy("house").agg(F.max(_winner_struct()).alias("w"))
    return best.select("house", "w.*")


def apply_winners(registry: DataFrame, win: DataFrame) -> DataFrame:
    """The registry after its houses' winning messages are applied.

    Every raw row whose id reads as a house with a winner is replaced by one
    row with the winner's fields, or removed when the winner is a delete.
    Other rows, including rows whose id reads NULL, stay as they are, repeats
    included. The untouched rows come from a left anti join on the house id
    (adaptive execution splits a skewed id); rows whose id reads NULL bypass
    the join, so however many there are they never meet in one partition.
    The replaced rows come from the winners themselves. ``last_changed_at`` of untouched
    rows is kept where the registry has it, else NULL.
    """
    stamp = F.col("last_changed_at") if "last_changed_at" in registry.columns else F.lit(None).cast(win.schema["changed_at"].dataType)
    house = read_house_id(F.col("house_id").cast("string"))
    keyed = registry.select(house.alias("house"), *FIELD_COLUMNS, stamp.alias("last_changed_at"))
    touched = win.select("house")
    kept = keyed.filter(F.col("house").isNotNull()).join(touched, "house", "left_anti")
    unreadable = keyed.filter(F.col("house").isNull())
    untouched = kept.unionByName(unreadable).select(
        F.col("house").alias("house_id"), *FIELD_COLUMNS, "last_changed_at"
    )
    replaced = win.filter(F.col("op_kind") == "upsert").select(
        F.col("house").alias("house_id"), *FIELD_COLUMNS, F.col("changed_at").alias("last_changed_at")
    )
    return untouched.unionByName(replaced)


def upsert_registry(registry: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge the whole change feed into the registry (latest change per house wins)."""
    return apply_winners(registry, winners(applicable(deliveries)))


def registry_as_of(registry: DataFrame, deliveries: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """The registry as known at ``as_of``: only messages delivered by then are applied."""
    limit = F.lit(as_of).cast(deliveries.schema["delivered_at"].dataType)
    known = deliveries.filter(F.col("delivered_at") <= limit)
    return upsert_registry(registry, known)


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Houses added, removed or changed between two registry snapshots.

    Rows of both snapshots are counted together per distinct (house, fields), so a
    house's rows are compared as multisets without ever gathering one house's
    rows in one place.
    """
    keys = ["house_id", *FIELD_COLUMNS]
    sides = [df.select(*keys, F.lit(n1).alias("n1"), F.lit(1 - n1).alias("n2")) for df, n1 in ((before, 1), (after, 0))]
    rows = sides[0].unionByName(sides[1]).filter(F.col("house_id").isNotNull())
    counted = rows.groupBy(*keys).agg(F.sum("n1").alias("n1"), F.sum("n2").alias("n2"))
    per_house = counted.groupBy("house_id").agg(
        F.sum("n1").alias("rows1"),
        F.sum("n2").alias("rows2"),
        F.count_if(F.col("n1") != F.col("n2")).alias("differing"),
    )
    change = (
        F.when(F.col("rows1") == 0, F.lit("added"))
        .when(F.col("rows2") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return per_house.filter(F.col("differing") > 0).select("house_id", change.alias("change"))


def diff_between(
    registry: DataFrame,
    deliveries: DataFrame,
    t1: _dt.datetime | str,
    t2: _dt.datetime | str,
) -> DataFrame:
    """Houses added, removed or changed between the registry as known at ``t1`` and at a later ``t2``.

    A house can only differ if a message for it was delivered in (t1, t2];
    both snapshots are first narrowed to those houses with semi joins, so the
    comparison covers the houses that changed, not the whole registry.
    """
    stamp = deliveries.schema["delivered_at"].dataType
    window = (F.col("delivered_at") > F.lit(t1).cast(stamp)) & (F.col("delivered_at") <= F.lit(t2).cast(stamp))
    candidates = applicable(deliveries.filter(window).select("delivery_id", "house_id", "op")).select("house").distinct()
    reg = registry.withColumn("house", read_house_id("house_id")).join(candidates, "house", "left_semi").drop("house")
    feed = deliveries.withColumn("house", read_house_id("house_id")).join(candidates, "house", "left_semi").drop("house")
    return snapshot_diff(registry_as_of(reg, feed, t1), registry_as_of(reg, feed, t2))


def house_history(deliveries: DataFrame) -> DataFrame:
    """Validity interval of every house version: from its change to the house's next change.

    Messages of a house are ordered by ``changed_at`` then ``delivery_id``;
    ``valid_to`` is the next message's ``changed_at`` (NULL for the last, which
    is the current version). The next message is found with
    ``ordered.lead_in_group``, which splits a house with very many messages
    over several tasks instead of sorting it in one.
    """
    narrow = deliveries.select("delivery_id", "house_id", "op", "changed_at")
    msgs = messages(narrow).select("house", "delivery_id", "op_kind", "changed_at")
    nxt = lead_in_group(msgs, "house", ["changed_at", "delivery_id"], ["changed_at", "delivery_id"])
    return nxt.select(
        F.col("house").alias("house_id"),
        "delivery_id",
        F.col("op_kind").alias("op"),
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("next_delivery_id").isNull().alias("is_current"),
    )


def field_changes(registry: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every field that an upsert altered, with its old and new text.

    An upsert is compared with the house's message before it (by ``changed_at``, then
    ``delivery_id``), and the first one with the house's registry rows; where those
    differ in a field, its smallest text counts. Upserts that add a house, and
    deletes, give no rows.

    The registry's state stands in front of a house's messages as one more
    message without a time, so one pass over (house, time) finds all pairs.
    """
    changed_houses = applicable(deliveries.select("house_id", "op")).select("house").distinct()
    known = registry.select(read_house_id("house_id").alias("house"), *FIELD_COLUMNS).filter("house IS NOT NULL")
    known = known.groupBy("house").agg(*[F.min(c).alias(c) for c in FIELD_COLUMNS]).join(changed_houses, "house", "left_semi")
    later = messages(deliveries).select("house", "changed_at", "delivery_id", "op_kind", *FIELD_COLUMNS)
    states = later.unionByName(known.withColumn("op_kind", F.lit("upsert")), allowMissingColumns=True)

    order = ["changed_at", "delivery_id"]
    paired = lead_in_group(states, "house", order, [*order, "op_kind", *FIELD_COLUMNS])
    fields = [F.struct(F.lit(c).alias("field"), F.col(c).alias("old_value"), F.col(f"next_{c}").alias("new_value")) for c in FIELD_COLUMNS]
    altered = F.filter(F.array(*fields), lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    rows = paired.filter("op_kind = 'upsert' AND next_op_kind = 'upsert'").select(
        F.col("next_delivery_id").alias("delivery_id"), F.col("house").alias("house_id"), F.col("next_changed_at").alias("changed_at"), F.inline(altered)
    )
    return rows.select("delivery_id", "field", "house_id", "changed_at", "old_value", "new_value")


def region_size_by_month(registry: DataFrame, deliveries: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Buildings with all key fields per region at the end of every month from ``first`` to ``last``.

    A month's end sees all changes made before the next month, whenever they were
    delivered. Every house is reduced to its last message of each month, which counts
    until the month of its next one; registry rows count until their house's first
    message. Rows with the same region and span are counted before the spans are
    laid out over the months.
    """
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    start, end = (d.year * 12 + d.month - 1 for d in (first, last))
    narrow = applicable(deliveries.select("delivery_id", "house_id", "op", "changed_at", *KEY_COLUMNS))
    timed = narrow.filter("changed_at IS NOT NULL").withColumn("since", F.greatest(number("changed_at"), F.lit(start)))
    state = F.struct("changed_at", "delivery_id", ((F.col("op_kind") == "upsert") & has_keys()).alias("counts"), "region")
    monthly = timed.filter(F.col("since") <= end).groupBy("house", "since").agg(F.max(state).alias("state"))
    following = F.lead("since").over(Window.partitionBy("house").orderBy("since"))
    changed = monthly.select("state.counts", "state.region", "since", F.coalesce(following, F.lit(end + 1)).alias("until"))
    changed = changed.filter("counts").groupBy("region", "since", "until").agg(F.count(F.lit(1)).alias("n"))

    first_change = monthly.groupBy("house").agg(F.min("since").alias("until"))
    known = registry.filter(has_keys()).select(read_house_id("house_id").alias("house"), "region")
    known = known.groupBy("house", "region").agg(F.count(F.lit(1)).alias("n")).join(first_change, "house", "left")
    known = known.select("region", F.lit(start).alias("since"), F.coalesce("until", F.lit(end + 1)).alias("until"), "n")
    spans = known.unionByName(changed).filter("since < until").groupBy("region", "since", "until").agg(F.sum("n").alias("n"))
    months = spans.select("region", "n", F.explode(F.sequence("since", F.col("until") - 1)).alias("month"))
    return months.groupBy("month", "region").agg(F.sum("n").alias("building_count")).select(
        F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"), "region", "building_count"
    )


def delay_hours() -> Column:
    """Hours between the change and its delivery, fractional."""
    return _delay_micros() / F.lit(3_600_000_000.0)


def _delay_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("delivered_at"))


def late_deliveries(deliveries: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Messages delivered more than ``threshold_hours`` after their change."""
    d = dedup_deliveries(deliveries)
    return d.filter(_delay_micros() > F.lit(int(threshold_hours * 3_600_000_000))).select(
        "delivery_id", "house_id", "op", "changed_at", "delivered_at", delay_hours().alias("delay_hours")
    )


def delivery_lag_by_region(deliveries: DataFrame, late_hours: float = 24.0, accuracy: int = 1000) -> DataFrame:
    """Delivery delay per region of the changed house, for monitoring the feed.

    One row per region text of the distinct messages (deletes, which carry no
    fields, form the NULL region): messages, those later than ``late_hours``,
    the mean delay and approximate median and 90th-percentile delays in hours.
    Every statistic is a partial aggregation, so a region with most of the
    feed is reduced inside each task first.
    """
    d = dedup_deliveries(deliveries).select("region", delay_hours().alias("_delay"))
    q = F.percentile_approx("_delay", [0.5, 0.9], accuracy)
    agg = d.groupBy("region").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_delay") > late_hours).alias("late_messages"),
        F.avg("_delay").alias("avg_delay_hours"),
        q.alias("_q"),
    )
    return agg.select(
        "region",
        "messages",
        "late_messages",
        "avg_delay_hours",
        F.col("_q")[0].alias("p50_delay_hours"),
        F.col("_q")[1].alias("p90_delay_hours"),
    )


def daily_change_counts(deliveries: DataFrame) -> DataFrame:
    """Messages and distinct changed houses per calendar day of change and operation."""
    d = dedup_deliveries(deliveries).select(
        F.to_date(F.col("changed_at").cast("timestamp_ntz")).alias("change_date"),
        F.lower("op").alias("op"),
        read_house_id("house_id").alias("house"),
    )
    per_house = d.groupBy("change_date", "op", "house").agg(F.count(F.lit(1)).alias("_n"))
    return per_house.groupBy("change_date", "op").agg(
        F.sum("_n").cast("bigint").alias("messages"),
        F.count("house").alias("houses"),
    )


def as_registry_rows(msgs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """A message's house id and eleven fields taken as a raw registry row (plus ``keep``)."""
    keep = keep or []
    return msgs.select(*keep, *REGISTRY_COLUMNS)


def rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Messages that cannot be applied or published, with the first reason that applies.

    ``house_id``: the id is unreadable; ``missing``: an upsert lacks a key
    field; ``year``: an upsert's validated year is outside 1970..2025.
    """
    d = dedup_deliveries(deliveries)
    upsert = F.lower("op") == "upsert"
    year = valid_year("maintenance_year")
    reason = (
        F.when(read_house_id("house_id").isNull(), F.lit("house_id"))
        .when(upsert & ~has_keys(KEY_COLUMNS), F.lit("missing"))
        .when(upsert & ~year.between(PUBLISH_YEAR_MIN, PUBLISH_YEAR_MAX), F.lit("year"))
    )
    return d.select("delivery_id", "house_id", "op", "changed_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def published_changes(msgs: DataFrame) -> DataFrame:
    """Upsert messages cleaned and published like registry rows, one row per kept message.

    Narrow operations only, so it serves both batch and streaming input.
    Output: ``delivery_id``, ``changed_at`` and the twelve published columns.
    """
    keep = ["delivery_id", "changed_at"]
    ups = msgs.filter(F.lower("op") == "upsert")
    return publish(clean(as_registry_rows(ups, keep=keep), keep=keep), keep=keep)
