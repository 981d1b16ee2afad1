"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfeat.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every node of
    ``edges`` (a, b).

    Alternating star contraction: every node links its larger neighbours to the smallest
    one, then itself and its smaller neighbours, until nothing changes.  The rounds grow with
    the logarithm of the longest path, and a node with very many neighbours is handled by
    partial minima and a join.
    """
    current = saved(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = _state(current)
    while seen[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked(both, F.col("b") > F.col("a"))
        current = saved(_linked(large, F.lit(True), own=True), "edges")
        before, seen = seen, _state(current)
        if before == seen:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root"))
    ).distinct()


def _linked(edges: DataFrame, chosen, own: bool = False) -> DataFrame:
    """Links the chosen neighbours b of every a to the smallest node around a."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    links = edges.filter(chosen).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if own:
        links = links.unionByName(smallest.select("a", F.col("m").alias("b")))
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple[int, int]:
    return tuple(edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first())
