"""Nearest neighbours by inner product: NN-descent and greedy graph search.

A neighbour graph starts from random cells of similar vectors. In each round of
NN-descent every vector introduces its neighbours, on both ends of its edges, to
each other. Queries then walk the graph, always from the nearest vectors found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkwise.llm.storage import saved

DEGREE = 32
CELL = 4_096
SLAB = 16_384
FORESTS = 10
_GRAPH = "vec_id long, near array<long>, scores array<float>"


def _vectors(column: pa.Array, kind: type) -> np.ndarray:
    """A binary column of equally long vectors as a matrix of 32-bit floats."""
    raw = b"".join(column.to_pylist())
    return np.frombuffer(raw, kind).reshape(len(column), -1).astype(np.float32)


def _rows(ids: np.ndarray, near: list[np.ndarray], scores: list[np.ndarray]) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in near])]).astype(np.int32)
    lists = [
        pa.ListArray.from_arrays(offsets, np.concatenate([*values, np.zeros(0, kind)]).astype(kind))
        for values, kind in ((near, np.int64), (scores, np.float32))
    ]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *lists], ["vec_id", "near", "scores"])


def _nearest(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` nearest others of every vector among these few."""
    most = min(most, len(ids) - 1)
    near, scores = np.zeros((len(ids), most), np.int64), np.zeros((len(ids), most), np.float32)
    for a in range(0, len(ids) if most else 0, 512):
        score = vectors[a : a + 512] @ vectors.T
        score[np.arange(len(score)), np.arange(len(score)) + a] = -np.inf
        best = np.argpartition(-score, most - 1, axis=1)[:, :most]
        near[a : a + 512], scores[a : a + 512] = ids[best], np.take_along_axis(score, best, axis=1)
    return near, scores


def _cells(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Halve a slab by random directions down to small cells and link each vector within its cell."""
    parts = [(batch.column(0).to_numpy(), _vectors(batch.column(1), np.float32)) for batch in batches if len(batch)]
    if not parts:
        return
    ids, vectors = (np.concatenate(x) for x in zip(*parts))
    random, todo = np.random.default_rng(seed), [np.arange(len(ids))]
    while todo:
        cell = todo.pop()
        if len(cell) > CELL:
            # The difference of two members points along the spread that the cell still has.
            a, b = random.choice(cell, 2, replace=False)
            order = cell[np.argsort(vectors[cell] @ (vectors[a] - vectors[b]), kind="stable")]
            todo += [order[: len(order) // 2], order[len(order) // 2 :]]
        else:
            near, scores = _nearest(ids[cell], vectors[cell], DEGREE)
            yield _rows(ids[cell], list(near), list(scores))


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nearest others for every vector among those that share a neighbour; rows come sorted by that neighbour."""
    for batch in batches:
        if not len(batch):
            continue
        via, ids, least = (batch.column(k).to_numpy() for k in (0, 1, 2))
        vectors = _vectors(batch.column(3), np.float32)
        cuts = np.flatnonzero(np.diff(via, prepend=via[0] - 1)).tolist() + [len(via)]
        found: tuple[list, list, list] = ([], [], [])
        for a, b in zip(cuts, cuts[1:]):
            near, scores = _nearest(ids[a:b], vectors[a:b], 12)
            new = scores > least[a:b, None]
            for i in np.flatnonzero(new.any(axis=1)).tolist():
                for to, value in zip(found, (ids[a + i], near[i][new[i]], scores[i][new[i]])):
                    to.append(value)
        yield _rows(np.array(found[0], np.int64), found[1], found[2])


def _keep_best(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, near, scores = batch.column(0).to_numpy(), [], []
        at = batch.column(1).offsets.to_numpy()
        every, value = batch.column(1).values.to_numpy(), batch.column(2).values.to_numpy()
        for own, a, b in zip(ids, at, at[1:]):
            one, first = np.unique(every[a:b], return_index=True)
            first = first[one != own]
            best = first[np.lexsort((every[a:b][first], -value[a:b][first]))[:most]]
            near.append(every[a:b][best])
            scores.append(value[a:b][best])
        yield _rows(ids, near, scores)


def _merged(lists: DataFrame, most: int = DEGREE) -> DataFrame:
    """One row for each vector with the best of its lists; there are a bounded number of these."""
    both = lists.groupBy("vec_id").agg(
        F.flatten(F.collect_list("near")).alias("near"), F.flatten(F.collect_list("scores")).alias("scores")
    )
    return saved(both.mapInArrow(lambda batches: _keep_best(batches, most), _GRAPH), "graph")


def usable_vectors(table: DataFrame) -> DataFrame:
    """Vectors without null or non-finite components that are not zero: vec_id, vector (64-bit), scaled
    (32-bit) and sides (its products with a few random directions).

    Where lengths differ, only vectors of the most common length are usable. Of
    rows with equal vec_id one is kept.
    """
    fine = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    common = fine.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            # Scaled by a power of two, components of any size fit 32 bits; a common scale keeps the order.
            copies = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (matrix, (matrix / scale).astype(np.float32))]
            sides = np.random.default_rng(0).normal(size=(matrix.shape[1] if len(batch) else 0, FORESTS))
            sides = pa.array((matrix @ sides).tolist() if len(batch) else [], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *copies, sides], ["vec_id", "vector", "scaled", "sides"])

    fine = fine.where(F.size("vector") == (common["n"] if common else 0)).dropDuplicates(["vec_id"])
    largest = fine.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 1.0
    scale = 2.0 ** np.ceil(np.log2(largest))
    return saved(fine.mapInArrow(pack, "vec_id long, vector binary, scaled binary, sides array<double>"), "vectors")


def neighbour_graph(vectors: DataFrame, rounds: int = 3) -> DataFrame:
    """Approximate nearest neighbours of all ``usable_vectors``: vec_id, near, scores (best first)."""
    n = vectors.count()
    slabs = -(-n // SLAB)
    starts = None
    for seed in range(FORESTS):
        # Range partitions are even, and the hash parts equal vectors.
        dealt = vectors.repartitionByRange(slabs, F.col("sides")[seed], F.xxhash64("vec_id")) if slabs > 1 else vectors.coalesce(1)
        lists = dealt.select("vec_id", "scaled").mapInArrow(lambda batches, seed=seed: _cells(batches, seed), _GRAPH)
        starts = lists if starts is None else starts.union(lists)
    graph = _merged(starts)
    for turn in range(rounds):
        edges = graph.select("vec_id", F.explode(F.slice("near", 1, DEGREE // 2)).alias("other"))
        place = F.row_number().over(Window.partitionBy("other").orderBy(F.xxhash64("vec_id", F.lit(turn))))
        edges = edges.withColumn("place", place).where(F.col("place") <= DEGREE // 2)
        # Each vector goes to the vectors at both ends of its edges, so every meeting is small.
        meetings = edges.select(F.col("vec_id").alias("via"), F.col("other").alias("vec_id")).union(
            edges.select(F.col("other").alias("via"), "vec_id")
        )
        known = graph.select("vec_id", F.element_at("scores", -1).alias("least")).join(vectors, "vec_id")
        found = (
            meetings.join(known, "vec_id")
            .select("via", "vec_id", "least", "scaled")
            .repartition("via")
            .sortWithinPartitions("via")
            .mapInArrow(_introduce, _GRAPH)
        )
        graph = _merged(graph.union(found))
    return graph


def _products(kind: type, out: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), kind).astype(out) for k in (2, 3))
            sums = (one * other).reshape(len(batch), -1).sum(axis=1) if len(batch) else np.zeros(0, out)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sums)], ["query_id", "vec_id", "score"])

    return score


def nearest_vectors(table: DataFrame, queries: DataFrame, most: int = 20, hops: int = 4, width: int = 32) -> DataFrame:
    """The ``most`` vectors with the largest inner product for every query among the table's own rows.

    ``table`` has vec_id and embedding, ``queries`` the query_id of rows in it. Each
    hop opens the ``width`` nearest vectors that a query has not opened yet. Returns
    query_id, rank (from 1), vec_id and score, exact in double precision; ties go
    to the smaller vec_id. A query is not its own neighbour. Unusable vectors take
    no part, see ``usable_vectors``; the search is approximate.
    """
    vectors = usable_vectors(table)
    graph = neighbour_graph(vectors)
    asked = saved(
        vectors.join(queries.select(F.col("query_id").alias("vec_id")).distinct(), "vec_id", "left_semi"), "queries"
    )
    beam = graph.join(asked.select("vec_id"), "vec_id", "left_semi")
    opened = asked.select(F.col("vec_id").alias("query_id"), F.col("vec_id"))
    for _ in range(hops):
        reached = beam.select(F.col("vec_id").alias("query_id"), F.posexplode("near").alias("place", "vec_id"))
        fresh = reached.join(opened, ["query_id", "vec_id"], "left_anti")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
        fresh = saved(fresh.withColumn("turn", place).where(F.col("turn") <= width).select("query_id", "vec_id"), "opened")
        opened = opened.union(fresh)
        steps = (
            fresh.join(graph, "vec_id")
            .select("query_id", F.explode("near").alias("vec_id"))
            .distinct()
            .join(reached.select("query_id", "vec_id"), ["query_id", "vec_id"], "left_anti")
            .join(vectors.select("vec_id", "scaled"), "vec_id")
            .join(asked.select(F.col("vec_id").alias("query_id"), F.col("scaled").alias("query")), "query_id")
            .select("query_id", "vec_id", "scaled", "query")
            .mapInArrow(_products(np.float32, np.float32), "query_id long, vec_id long, score float")
            .groupBy(F.col("query_id").alias("vec_id"))
            .agg(F.collect_list(F.struct("vec_id", "score")).alias("found"))
            .select("vec_id", F.col("found.vec_id").alias("near"), F.col("found.score").alias("scores"))
        )
        beam = _merged(beam.union(steps), 4 * most)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        beam.select(F.col("vec_id").alias("query_id"), F.explode("near").alias("vec_id"))
        .join(vectors.select("vec_id", "vector"), "vec_id")
        .join(asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
        .select("query_id", "vec_id", "vector", "query")
        .mapInArrow(_products(np.float64, np.float64), "query_id long, vec_id long, score double")
        .withColumn("rank", place)
        .where(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", "score")
    )
