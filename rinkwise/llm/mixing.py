"""Mixing sources to target weights through a tree of budgets.

A token budget flows from the root through the levels, for example domain,
language and source. Siblings share their parent's budget by weight. What a node
can't fill goes to its siblings first; only what all of them can't fill goes to
the parent's siblings. A leaf reads its documents in seeded random order, epoch
after epoch, up to its budget. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkwise.llm.ordering import PIECE_BITS, piece, seeded_rank
from rinkwise.llm.storage import saved, small_side


def leaf_budgets(leaves: DataFrame, weights: dict[tuple[str, ...], float], budget: int | Column) -> DataFrame:
    """Token budget of every leaf: columns path, tokens, room and budget.

    ``leaves`` has path (array of names from the top), tokens (held) and room
    (tokens it can give). ``weights`` maps a path or its beginning to the node's
    weight among its siblings; others weigh 1. Nodes of weight 0 get nothing.
    """
    depth = len(leaves.select("path").first()[0]) if not leaves.isEmpty() else 0
    for level in range(1, depth + 1):
        own = F.create_map(*[F.lit(x) for path, w in weights.items() if len(path) == level for x in ("\t".join(path), float(w))])
        name = F.array_join(F.slice("path", 1, level), "\t")
        weight = F.coalesce(own[name], F.lit(1.0)) if any(len(path) == level for path in weights) else F.lit(1.0)
        leaves = leaves.withColumn(f"weight{level}", weight).where(F.col(f"weight{level}") > 0)
    total = leaves.agg(F.sum("tokens").alias("tokens"), F.sum("room").alias("room"))
    given = total.select(F.array().cast("array<string>").alias("parent"), F.least(F.lit(budget), "room").alias("given"))
    for level in range(1, depth + 1):
        node, parent = F.slice("path", 1, level), F.slice("path", 1, level - 1)
        nodes = leaves.groupBy(node.alias("node"), parent.alias("parent")).agg(
            F.sum("room").cast("double").alias("room"), F.first(f"weight{level}").alias("weight")
        )
        siblings = Window.partitionBy("parent")
        rising = siblings.orderBy(F.col("room") / F.col("weight"), "node")
        fuller = F.sum("room").over(rising.rowsBetween(Window.unboundedPreceding, -1))
        rest = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        # If all nodes before this one are full, the others share what is left; the largest such share holds.
        share = (F.col("given") - F.coalesce(fuller, F.lit(0.0))) / rest
        given = (
            nodes.join(given, "parent")
            .withColumn("share", share)
            .withColumn("share", F.max("share").over(siblings))
            .select(F.col("node").alias("parent"), F.least("room", F.col("weight") * F.col("share")).alias("given"))
        )
    return leaves.join(given.withColumnRenamed("parent", "path"), "path").select(
        "path", "tokens", "room", F.floor(F.col("given") + 1e-6).cast("long").alias("budget")
    )


def mix_documents(
    docs: DataFrame,
    levels: list[Column],
    tokens: Column,
    weights: dict[tuple[str, ...], float],
    share: float = 1.0,
    epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Draw documents so that the token shares of the tree's nodes follow their weights.

    ``docs`` has doc_id; ``levels`` name each document's node at every level
    (null counts as ''), ``tokens`` counts its tokens. The total budget is
    ``share`` of all tokens, and a leaf may be read up to ``epochs`` times.
    Returns the drawn rows with all their columns and ``epoch`` (from 0, replacing
    a column of that name): a document appears once for each epoch that reaches
    it. Rows with equal doc_id in a leaf are drawn together. A leaf gives the
    longest beginning of its order that fits its budget, so it falls short by
    less than one document. Leaves without tokens give nothing.
    """
    path = F.array(*[F.coalesce(level.cast("string"), F.lit("")) for level in levels])
    sized = saved(docs.select("doc_id", path.alias("path"), F.coalesce(tokens, F.lit(0)).alias("tokens")), "sized")
    leaves = sized.groupBy("path").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    leaves = saved(leaves.withColumn("room", F.col("tokens") * epochs), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, weights, int(total * share)).select(
        "path",
        F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("rest"),
    )
    budgets = saved(budgets, "budgets")

    rank = seeded_rank("doc_id", "whole", seed)
    ranked = sized.join(small_side(budgets), "path").select("path", "rest", "tokens", rank.alias("rank"))
    rising = Window.partitionBy("path").orderBy("piece")
    crossing = (
        ranked.groupBy("path", "rest", piece(F.col("rank")).alias("piece"))
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("upto", F.sum("tokens").over(rising))
        .where("upto > rest")
        .groupBy("path")
        .agg(F.min(F.struct("piece", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"))).alias("at"))
        .select("path", "at.piece", "at.left")
    )
    crossing = saved(crossing, "crossing")
    inside = Window.partitionBy("path").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        ranked.withColumn("piece", piece(F.col("rank")))
        .join(small_side(crossing), ["path", "piece"])
        .withColumn("upto", F.sum("tokens").over(inside))
        .groupBy("path")
        .agg(F.max(F.when(F.col("upto") <= F.col("left"), F.col("rank"))).alias("last"))
    )
    before = F.shiftleft(F.col("piece").cast("long"), 63 - PIECE_BITS) - 1
    drawn = saved(
        budgets.join(crossing.join(last, "path", "left"), "path").select(
            "path", "whole", F.coalesce("last", before).alias("last")
        ),
        "drawn",
    )
    kept = [c for c in docs.columns if c.lower() != "epoch"]
    copies = F.col("drawn.whole") + (seeded_rank("row.doc_id", "drawn.whole", seed) <= F.col("drawn.last")).cast("int")
    return (
        docs.select(F.struct("*").alias("row"), path.alias("path"))
        .join(small_side(drawn.select("path", F.struct("whole", "last").alias("drawn"))), "path")
        .where(copies > 0)
        .select("row", F.explode(F.sequence(F.lit(0), copies - 1)).alias("epoch"))
        .select(*[F.col("row")[c].alias(c) for c in kept], "epoch")
    )
