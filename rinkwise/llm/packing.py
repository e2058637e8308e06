"""Batches of documents of similar length, with the least padding.

Dynamic programming over the histogram of all lengths chooses the bucket
boundaries. Inside a bucket, documents fill batches of a fixed token budget in a
seeded random order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkwise.llm.ordering import piece, seeded_rank
from rinkwise.llm.storage import saved


def best_bounds(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise the total padded length.

    ``lengths`` ascend. With the documents up to length j in k buckets, the last
    bucket starting after length i costs ``cost[i] + length_j * (n_j - n_i)``: a
    line in ``length_j`` for every i. Slopes fall and ``length_j`` rises, so each
    line is added and dropped once.
    """
    below = [0]
    for count in counts:
        below.append(below[-1] + count)
    cost = [0] + [length * n for length, n in zip(lengths, below[1:])]
    starts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        lines: deque[int] = deque()
        chosen, new = [0], [0]
        for j, length in enumerate(lengths, 1):
            i = j - 1
            while len(lines) > 1:
                a, b = lines[-2], lines[-1]
                if (cost[b] - cost[a]) * (below[i] - below[b]) < (cost[i] - cost[b]) * (below[b] - below[a]):
                    break
                lines.pop()
            lines.append(i)
            while len(lines) > 1 and cost[lines[1]] - cost[lines[0]] <= length * (below[lines[1]] - below[lines[0]]):
                lines.popleft()
            chosen.append(lines[0])
            new.append(cost[lines[0]] + length * (below[j] - below[lines[0]]))
        cost = new
        starts.append(chosen)
    end, bounds = len(lengths), []
    for chosen in reversed(starts):
        if end:
            bounds.append(lengths[end - 1])
            end = chosen[end]
    if end:
        bounds.append(lengths[end - 1])
    return bounds[::-1]


def padded_length(tokens: Column, multiple: int) -> Column:
    """Length rounded up to the hardware's multiple, and to about 0.1 % where it is long.

    The histogram therefore has at most about 1,000 lengths for each doubling.
    """
    least = F.greatest(tokens, F.lit(1))
    unit = F.greatest(F.lit(multiple), F.pow(F.lit(2), F.floor(F.log2(least)) - 10)).cast("long")
    return (F.ceil(least / unit) * unit).cast("long")


def pack_documents(
    docs: DataFrame, tokens: Column, buckets: int = 16, budget: int = 65_536, multiple: int = 8, seed: int = 0
) -> DataFrame:
    """Give every document a bucket, a batch and a slot in it.

    ``docs`` has doc_id; ``tokens`` counts a document's tokens. Returns one row
    per input row: doc_id, n_tokens, padded_tokens (the bucket's length), batch
    (numbered from 0 in each bucket) and slot (from 0). A batch's padded tokens
    stay within ``budget``, unless one document alone is longer: it then has a
    batch to itself. Null and empty texts take a slot of the shortest bucket;
    repeated rows take one each.
    """
    sized = saved(docs.select("doc_id", F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens")), "lengths")
    own = padded_length(F.col("n_tokens"), multiple)
    histogram = sized.groupBy(own.alias("length")).count().orderBy("length").collect()
    bounds = best_bounds([row["length"] for row in histogram], [row["count"] for row in histogram], buckets)
    bucket = F.coalesce(F.lit(None).cast("long"), *[F.when(own <= bound, F.lit(bound)) for bound in bounds])

    placed = sized.withColumns({"padded_tokens": bucket.cast("long"), "rank": seeded_rank("doc_id", seed)})
    placed = placed.withColumn("piece", piece(F.col("rank")))
    before = Window.partitionBy("padded_tokens").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each bucket and piece of the order, whatever the number of documents.
    earlier = (
        placed.groupBy("padded_tokens", "piece")
        .agg(F.count("*").alias("n"))
        .select("padded_tokens", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    inside = Window.partitionBy("padded_tokens", "piece").orderBy("rank", "doc_id")
    size = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_tokens")))
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(earlier), ["padded_tokens", "piece"])
        .withColumn("place", F.col("place") + F.col("earlier"))
        .select(
            "doc_id",
            "n_tokens",
            "padded_tokens",
            F.floor(F.col("place") / size).alias("batch"),
            (F.col("place") % size).cast("int").alias("slot"),
        )
    )
