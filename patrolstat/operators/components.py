"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.sources.workspace import ensure_checkpoint_dir


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node with the smallest of them and the node itself.

    With ``larger`` this moves the neighbours above the node, else the node and those below it.
    """
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    moved = both.where("b > a") if larger else both
    found = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        found = found.unionByName(least.select("a", F.col("least").alias("b")))
    return found.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that links lead to, for every node of ``links`` (a, b).

    Nodes may be of any type with an order. A node linked only with itself or with null is left out.

    Each pass links neighbours with the smallest one nearby, in two steps (above a node, then below it), until
    every node of a group is linked with the smallest alone. The number of passes grows with the logarithm
    of the longest path. Smallest neighbours are partial aggregates, so a node with very many links costs a row
    per task; adaptive execution splits its links in the joins. Links are checkpointed after every pass.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        after = _toward_smallest(_toward_smallest(now, larger=True), larger=False).checkpoint()
        if now.count() == after.count() and after.join(now, ["a", "b"], "left_anti").isEmpty():
            break
        now = after
    members = after.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return members.unionByName(members.select(F.col("group").alias("node"), "group").distinct())
