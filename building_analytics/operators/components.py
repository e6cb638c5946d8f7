"""Connected components of large undirected graphs, by alternating star steps.

Each large-star step links the larger neighbours of a vertex to the smallest
vertex it sees, each small-star step does the same for its smaller
neighbours. Both are one grouped minimum and one join over the edge list.
Alternating them turns every component into a star around its smallest vertex
in a number of rounds that grows with the logarithm of the component's size,
also for long chains. Edges are never multiplied: a step keeps or shrinks
their number.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from building_analytics.sources.tables import shared_dir

log = logging.getLogger(__name__)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than ``u`` to the smallest vertex among ``u`` and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("root"))
    return (
        both.filter(F.col("dst") > F.col("src"))
        .join(smallest, "src")
        .select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of ``u``, and ``u`` itself, to the smallest of them."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("root"))
    moved = edges.join(smallest, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return moved.unionByName(smallest.select("src", F.col("root").alias("dst"))).filter(F.col("src") != F.col("dst"))


def star_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest vertex reachable) of every vertex that has an edge.

    ``edges`` has columns ``src`` and ``dst`` of one comparable type; loops,
    repeats and NULL ends are ignored. Rounds end when the edge list no longer
    changes, which is recognised by its count and an order-free checksum. The
    edges of each round are checkpointed to the shared folder, so a lost
    executor costs the current round only.
    """
    shared_dir(edges.sparkSession)
    ends = [F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")]
    known = F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    current = edges.select("src", "dst").filter(known).select(*ends).distinct().checkpoint()
    seen = None
    for round_no in range(1, 1 << 30):
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        log.info("connected components: round %d starts with %d edges", round_no, state[0])
        if state == seen or not state[0]:
            break
        seen = state
        current = _small_star(_large_star(current).distinct()).distinct().checkpoint()
    roots = current.select(F.col("dst").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return current.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(roots)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id`` and ``label`` (the smallest vertex reachable) of every row of ``vertices``, lone ones included."""
    linked = star_components(edges)
    return (
        vertices.select("id").distinct().join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("label"))
    )
