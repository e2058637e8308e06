"""Near-duplicate documents by one-permutation MinHash.

Every text's set of word shingles is hashed once. The range of the hash is cut
into bins, a bin keeps its smallest hash, and empty bins borrow from others
(optimal densification). Bands of bins are bucket keys. A bucket links its
members to one hub, so it gives as many candidates as it has members and never
all pairs. Candidates count only if the full sets are similar enough. Buckets that
still hold several groups after that are finished by an exact join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkwise.llm.components import connected_components
from rinkwise.llm.storage import binary_column, saved, small_side
from rinkwise.llm.words import blocks, mix, shingles, words

BINS = 128
BAND = 4
COUNTER_BITS = 20
STRETCH = 4096


def densify(bins: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each row's empty bins from bins of the same row that a fixed hash picks.

    Every empty bin tries its own sequence of others until it meets one that was
    filled at first, so equal sets borrow alike. Rows without any filled bin
    stay as they are.
    """
    out = bins.copy()
    row, at = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        other = (mix((at * 65_537 + attempt).astype(np.uint64)) % np.uint64(bins.shape[1])).astype(np.int64)
        found = filled[row, other]
        out[row[found], at[found]] = bins[row[found], other[found]]
        row, at = row[~found], at[~found]
    return out


def _sets(texts: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of every text, a block at a time."""
    for block in blocks(texts):
        found, at = shingles(words(block), width)
        yield [np.unique(found[a:b]) for a, b in zip(at, at[1:])]


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for sets in _sets(batch.column(1), width):
            bins = np.zeros((len(sets), BINS), np.uint64)
            filled = np.zeros((len(sets), BINS), bool)
            for i, one in enumerate(sets):
                place = (one >> np.uint64(64 - 7)).astype(np.int64)
                first = np.flatnonzero(np.diff(place, prepend=-1))
                bins[i, place[first]] = one[first]
                filled[i, place[first]] = True
            bins = mix(densify(bins, filled))
            bands = np.zeros((len(sets), BINS // BAND), np.uint64)
            for k in range(BAND):
                bands = mix(bands + bins[:, k::BAND] + np.arange(BINS // BAND, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(sets)),
                    pa.array([len(one) for one in sets], pa.int64()),
                    pa.array([hashlib.blake2b(one.tobytes(), digest_size=16).digest() for one in sets], pa.binary()),
                    pa.ListArray.from_arrays(
                        np.arange(len(sets) + 1, dtype=np.int32) * (BINS // BAND), bands.view(np.int64).ravel()
                    ),
                ],
                ["doc_id", "n_shingles", "digest", "bands"],
            )
            row += len(sets)


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for sets in _sets(batch.column(1), width):
            at = np.concatenate([[0], np.cumsum([len(one) for one in sets])])
            packed = binary_column(np.concatenate(sets), at)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), packed], ["doc_id", "shingles"])
            row += len(sets)


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full sets share at least ``percent`` percent of their union."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                keep.append(False)
                continue
            shared = np.sort(np.concatenate([a, b]))
            common = int(np.count_nonzero(shared[1:] == shared[:-1]))
            keep.append(100 * common >= percent * (len(a) + len(b) - common))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["hub", "doc_id"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` percent alike.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles (size of its set), component_id (smallest
    doc_id that links lead to) and kept (it is that document). A text that is
    null, empty or blank has no shingles and is linked with nothing; a text of
    fewer words is one shingle. Repeated rows come back repeated.

    Equal sets are merged first. A bucket's first hub is the member that shares
    the most buckets with others, usually the original of a group of edited
    copies. Buckets that then still hold several groups are finished by an exact join
    of their documents, so no link within a bucket depends on the choice of hubs.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = saved(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _sign(batches, width),
            f"doc_id {kind}, n_shingles long, digest binary, bands array<long>",
        ),
        "signatures",
    )
    classes = saved(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
        .select("digest", "first.*"),
        "classes",
    )
    bands = classes.select("doc_id", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(
        bands.join(sizes, "band").withColumn("weight", F.sum("members").over(Window.partitionBy("doc_id"))), "buckets"
    )
    hubs = shared.groupBy("band").agg(F.max(F.struct("weight", "doc_id")).alias("hub"))
    stars = shared.join(hubs, "band").select(F.col("hub.doc_id").alias("hub"), "doc_id")
    grouped = saved(connected_components(_confirmed(docs, stars, width, percent)), "groups")
    members = shared.join(small_side(grouped), shared.doc_id == grouped.node, "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("group")
    )
    mixed = members.groupBy("band").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b")
    unsettled = saved(members.join(mixed, "band", "left_semi").select("doc_id", "group").distinct(), "unsettled")
    found = _confirmed(docs, _close_pairs(docs, unsettled, width, percent), width, percent)
    if not found.isEmpty():
        one, other = unsettled.toDF("hub", "one"), unsettled.toDF("doc_id", "other")
        joined = connected_components(found.join(one, "hub").join(other, "doc_id").select("one", "other"))
        joined = joined.toDF("component", "first")
        alone = joined.join(grouped, "component", "left_anti").select(F.col("component").alias("node"), "first")
        grouped = grouped.join(joined, "component", "left").select("node", F.coalesce("first", "component"))
        grouped = saved(grouped.union(alone).toDF("node", "component"), "joined-groups")
    groups = classes.join(small_side(grouped), classes.doc_id == grouped.node, "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _count_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        for sets in _sets(batch.column(1), width):
            counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(counts))
    there = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], ["counter", "n"])


def _levels(table: pa.Table) -> pa.Table:
    """One stretch of counters as a byte each: eight times the logarithm of its count."""
    levels = np.zeros(STRETCH, np.uint8)
    levels[table["counter"].to_numpy() % STRETCH] = np.minimum(8 * np.log2(table["n"].to_numpy() + 1), 255)
    return pa.table([table["counter"].slice(0, 1), pa.array([levels.tobytes()])], ["counter", "levels"])


def _rarest(batches: Iterator[pa.RecordBatch], width: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shingles of which two similar sets share at least one, with each one's place from the rarest on."""
    for batch in batches:
        row = 0
        for sets in _sets(batch.column(1), width):
            rows, shingle, place, size, short = [], [], [], [], []
            for i, one in enumerate(sets):
                n = len(one)
                # Similar sets share percent % of the longer one, and 2 percent / (100 + percent) of the shorter one.
                first, fewer = n - -(-percent * n // 100) + 1, n - -(-2 * percent * n // (100 + percent)) + 1
                order = np.lexsort((one, counts[(one >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))[:first]
                rows.append(np.full(len(order), row + i))
                shingle.append(one[order].view(np.int64))
                place.append(np.arange(len(order)))
                size.append(np.full(len(order), n))
                short.append(np.arange(len(order)) < fewer)
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(2).take(at), *(pa.array(np.concatenate(x)) for x in (shingle, place, size, short))],
                ["doc_id", "group", "shingle", "place", "size", "short"],
            )
            row += len(sets)


def _close_pairs(docs: DataFrame, grouped: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (hub, doc_id) of different groups, among them all that are similar enough.

    ``grouped`` has doc_id and group. Shingles are put in order from the rarest on;
    similar sets must share one of their first, and enough can follow it on both sides.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(small_side(grouped), "doc_id").select("doc_id", "text", "group")
    # Any common order gives all pairs, so rounded counters that several shingles share do no harm.
    counted = texts.mapInArrow(lambda batches: _count_shingles(batches, width), "counter long, n long")
    table = (
        counted.groupBy("counter")
        .agg(F.sum("n").alias("n"))
        .groupBy(F.floor(F.col("counter") / STRETCH))
        .applyInArrow(_levels, "counter long, levels binary")
        .collect()
    )
    counts = np.zeros(1 << COUNTER_BITS, np.uint8)
    for first, levels in table:
        counts[first // STRETCH * STRETCH :][:STRETCH] = np.frombuffer(levels, np.uint8)
    rare = saved(
        texts.mapInArrow(
            lambda batches: _rarest(batches, width, percent, counts),
            f"doc_id {kind}, group {kind}, shingle long, place long, size long, short boolean",
        ).distinct(),
        "rare-shingles",
    )
    # A large group can hold a shingle that few others have; its members are not compared with each other.
    spread = (
        rare.groupBy("shingle")
        .agg(F.min("group").alias("a"), F.max("group").alias("b"), F.mode("group").alias("main"), F.bool_or("short").alias("any"))
        .where("a != b AND any")
        .select("shingle", "main")
    )
    rare = saved(rare.join(spread, "shingle").withColumn("outside", F.col("group") != F.col("main")).drop("main"), "shared-shingles")
    close = F.expr(
        "a.group != b.group AND (a.size < b.size OR a.size = b.size AND a.doc_id < b.doc_id)"
        f" AND 100 * a.size >= {percent} * b.size"
        f" AND {100 + percent} * least(a.size - a.place, b.size - b.place) >= {percent} * (a.size + b.size)"
    )
    sides = [("short AND outside", "true"), ("short AND NOT outside", "outside")]
    one, other = (
        rare.where(a).alias("a").join(rare.where(b).alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & close)
        .select(F.col("a.doc_id").alias("hub"), F.col("b.doc_id").alias("doc_id"))
        for a, b in sides
    )
    return one.union(other)


def _confirmed(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (hub, doc_id) whose full sets of shingles are similar enough."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    pairs = saved(pairs.where("hub != doc_id").distinct(), "candidates")
    named = pairs.select("doc_id").union(pairs.select("hub"))
    sets = (
        docs.select("doc_id", "text")
        .join(small_side(named), "doc_id", "left_semi")
        .mapInArrow(lambda batches: _shingle_sets(batches, width), f"doc_id {kind}, shingles binary")
    )
    return saved(
        pairs.join(sets, "doc_id")
        .join(sets.toDF("hub", "hub_shingles"), "hub")
        .select("hub", "doc_id", "shingles", "hub_shingles")
        .mapInArrow(lambda batches: _similar(batches, percent), f"hub {kind}, doc_id {kind}"),
        "links",
    )
