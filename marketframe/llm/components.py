"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.steps import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each node ``u`` with the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")).select(
        F.col("u").alias("node"), "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root for every node of ``edges`` (columns u and v).

    The root is the smallest node of the component.  Two steps alternate until
    nothing changes: every node hands its larger neighbours to its smallest one,
    then every node hands its smaller neighbours to their smallest.  The number
    of rounds grows with the logarithm of the graph, and no step gathers a
    component in one place.
    """
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_smallest_neighbour(both), F.col("u") == F.col("node"))
                 .where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = _smallest_neighbour(large)
        small = (large.join(least, F.col("u") == F.col("node")).where("v != least")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")))
        edges = stored(small.union(least.select(F.col("node").alias("u"), F.col("least").alias("v")))
                       .distinct())
        # an order-independent digest of the edges tells whether anything changed
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
