"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import stored


#: tasks that share the edges of one node, however many it has
SHARES = 16


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Each node's neighbours linked to the least of them and itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    dealt = edges.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)).cast("int"))
    joined = dealt.join(least.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))), ["a", "share"]).drop("share")
    moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger_only else joined.select(
        F.col("b").alias("a"), F.col("least").alias("b")
    ).union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); the component is its least node.

    Two steps alternate until nothing moves: larger neighbours, then smaller
    ones, are linked to the least node in reach.  The number of rounds grows
    with the logarithm of the longest path, and edges never grow in number.
    """
    current, before = stored(edges.filter("a <> b").distinct(), "edges"), None
    if current.isEmpty():
        return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while True:
        both = current.union(current.select("b", "a"))
        larger = _linked_to_least(both, larger_only=True)
        downward = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        current = stored(_linked_to_least(downward, larger_only=False), "edges")
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        before = state
