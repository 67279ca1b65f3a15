"""Connected components of a link table, by alternating star joins.

Each round links every node's larger neighbours to the smallest node it knows,
then every node to the smallest below it. The links shrink to one star per
component in a number of rounds that grows with the logarithm of its size, and
no step gathers a component in one task. All joins are merge joins: links of
repeated ids take little room in a file, so Spark would broadcast very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import Workspace


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from a larger to a smaller node."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least.hint("merge"), "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """The smallest node reachable from every linked node: columns ``node`` and ``component``.

    ``links`` has two columns of 64-bit ids; null ends and self-links are
    ignored, direction and repeats do not matter. Nodes without a link have no row.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("ok")).filter("ok").drop("ok").distinct()
    links = work.save(links, "links")
    state = _state(links)
    while state[0]:
        links = work.save(_small_star(_large_star(links)).distinct(), "links")
        last, state = state, _state(links)
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
