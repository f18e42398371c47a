"""Connected components of a graph that is too large for one machine.

Large-star and small-star rounds point every node at ever smaller neighbours
until each component is a star around its smallest node.  A round is two
aggregations and two joins on the edge list, which never grows; each round
starts from files that the last one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm.corpus import written


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Connect each node's neighbours (the smaller or the larger ones) to its least neighbour."""
    both = edges if small else edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = both.join(least, "u")
    if small:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u <> v").distinct()


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """``node`` and the least node of its component, for nodes ``u`` and ``v`` of all edges.

    Edges with a null end and edges from a node to itself join nothing.  The
    least node of a component has no row of its own.
    """
    edges = written(edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), label)
    state = None
    while True:
        edges = written(_star(_star(edges, small=False), small=True), label)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.toDF("node", "component")
        state = now
