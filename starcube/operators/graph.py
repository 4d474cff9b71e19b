"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate: in the first, every node links its
larger neighbours to its smallest one; in the second, its smaller neighbours.
Each keeps the components and pulls every node closer to the smallest of its
component, so the number of rounds grows with the logarithm of the longest
chain.  The loop ends when the links no longer change.  Links are written to
the shared folder each round, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over ``links`` (node > root in every row)."""
    if large:
        links = links.unionByName(links.select(F.col("node").alias("root"), F.col("root").alias("node")))
    least = links.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("least", "node"))
    moved = links.join(least, "node")
    if large:
        moved = moved.filter(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = moved.select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select("node", F.col("least").alias("root")))
    return moved.filter(F.col("node") > F.col("root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any number of steps.

    ``links`` has two columns of one type, in either order of size.  Nodes that
    are linked with no other node, and null ones, are left out.
    """
    a, b = links.columns
    links = materialize(links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                        .distinct(), "links")

    def state(table: DataFrame) -> tuple:
        row = table.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        return tuple(row)

    before, now = None, state(links)
    while now != before:
        links = materialize(_star(_star(links, large=True), large=False), "links")
        before, now = now, state(links)
    return links.select("node", F.col("root").alias("component")).unionByName(
        links.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())
