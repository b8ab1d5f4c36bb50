"""Connected components of an undirected graph, by hooking and pointer jumping.

Every node points to a smaller one of its component.  A round offers each node,
and the node that it points to, the smallest target of its neighbours' targets,
until nothing changes: a few rounds even for long chains, each one job.  Offers are
grouped minima of single numbers, so a node with very many neighbours is never
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for all nodes of ``links`` (``a``, ``b``).

    Null ends, repeated links and links of a node to itself are ignored.
    """
    once = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(once, "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = materialize(
        both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("target")), "targets"
    )
    moved = True
    while moved:
        further = nodes.join(nodes.select(F.col("node").alias("target"), F.col("target").alias("next")), "target")
        offers = both.join(further.select(F.col("node").alias("b"), "next"), "b").groupBy("a").agg(F.min("next").alias("offer"))
        best = F.least("offer", "next").alias("best")
        offered = further.join(offers.withColumnRenamed("a", "node"), "node").select(
            F.explode(F.array(F.struct("node", best, F.col("target").alias("before")), F.struct(
                F.col("target").alias("node"), best, F.lit(None).cast("long").alias("before")
            ))).alias("offer")
        ).select("offer.*")
        nodes = materialize(
            offered.groupBy("node").agg(F.min("best").alias("target"), F.max("before").alias("before")), "targets"
        )
        moved = nodes.agg(F.bool_or(F.col("target") != F.col("before"))).first()[0]
        nodes = nodes.drop("before")
    return nodes.select("node", F.col("target").alias("component"))
