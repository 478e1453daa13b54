"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.shared import keep


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours onto the smallest node around each node.

    With ``larger_only`` every node moves its larger neighbours, otherwise itself and its smaller
    ones. Minima are aggregated before the join, so a node with very many neighbours is no hot spot.
    """
    sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = sides.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a, b`` integers, any direction).

    Returns ``id, component_id`` for every node with an edge to another one; loops and repeated
    edges change nothing. Alternates two kinds of star steps until the edges stay the same, which
    takes a number of steps that is logarithmic in the graph's size.
    """
    current = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    moving = True
    while moving:
        stepped = keep(_stars(_stars(current, True), False), "components")
        moving = not stepped.join(current, ["a", "b"], "left_anti").isEmpty()
        current = stepped
    return current.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(current.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
