"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkwise.llm.storage import BROADCAST_ROWS, saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: columns node, component (its smallest id).

    ``edges`` has two id columns; loops and repeats do no harm, null ids are
    dropped. Alternates the large-star and small-star steps, which hang each
    node's neighbours below the smallest of them, until nothing moves. The
    number of edges never grows and no node's neighbours are gathered in a row.
    """
    a, b = edges.columns
    edges = saved(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")), "edges"
    )
    few = edges.count() <= BROADCAST_ROWS

    def hook(pairs: DataFrame) -> DataFrame:
        """The pairs with the smallest id among each node and its others."""
        least = pairs.groupBy("node").agg(F.min("other").alias("least"))
        return pairs.join(F.broadcast(least) if few else least, "node").withColumn("least", F.least("node", "least"))

    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.union(edges.select("other", "other")).groupBy("node").agg(F.min("other").alias("component"))
        before = state
        large = hook(edges.union(edges.select("other", "node"))).where("other > node")
        large = large.select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = hook(large)
        hung = small.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = saved(hung.union(small.select("node", "least")).distinct(), "edges")
