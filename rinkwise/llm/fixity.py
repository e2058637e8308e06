"""Fixity audit of web archives with Merkle trees.

Pages become WARC records at byte offsets of archive files. Each file has a tree
over ordered offset ranges: a leaf digests the records that begin in its range,
a node digests its children. Two replicas are compared from the roots down, and
only ranges that differ are opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkwise.llm.storage import saved, small_side

SPAN = 1 << 16
FANOUT = 16


def warc_records(pages: DataFrame, pages_per_file: int = 4_096) -> DataFrame:
    """Lay pages out as WARC resource records: file, offset, page_id, record.

    ``pages`` has page_id, url and html; null texts count as empty, rows without
    page_id go to file null. Pages follow each other by page_id, so files hold at
    most ``pages_per_file`` different ids.
    """
    body = F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
    )
    record = F.concat(head, F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    before = Window.partitionBy("file").orderBy("page_id", "check").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pages.select(F.floor(F.col("page_id") / pages_per_file).alias("file"), "page_id", record.alias("record"))
        .withColumns({"check": F.xxhash64("record"), "size": F.octet_length("record").cast("long")})
        .select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"), "page_id", "record")
    )


def record_digests(records: DataFrame) -> DataFrame:
    """SHA-256 of every record: file, offset, page_id, digest. File null becomes -1."""
    digests = records.select(
        F.coalesce("file", F.lit(-1)).cast("long").alias("file"), "offset", "page_id", F.sha2("record", 256).alias("digest")
    )
    return saved(digests, "record-digests")


def _node(order: str) -> Column:
    """Digest of a range's entries in order; a range holds a bounded number of them."""
    entries = F.array_sort(F.collect_list(F.struct(order, "digest")))
    return F.sha2(F.array_join(F.transform(entries, lambda e: F.concat_ws(":", e[order], e["digest"])), "\n"), 256)


def merkle_levels(digests: DataFrame, height: int) -> list[DataFrame]:
    """Nodes (file, slot, digest) of each level, leaves first; the last one holds the files' roots."""
    levels = []
    below, order, width = digests, "offset", SPAN
    for _ in range(height):
        below = saved(
            below.withColumn("parent", F.floor(F.col(order) / width))
            .groupBy("file", "parent")
            .agg(_node(order).alias("digest"))
            .withColumnRenamed("parent", "slot"),
            "merkle",
        )
        levels.append(below)
        order, width = "slot", FANOUT
    return levels


def _differences(one: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Entries that only one side has or whose digests differ."""
    return (
        one.withColumnRenamed("digest", "expected")
        .join(other.withColumnRenamed("digest", "found"), ["file", key], "full")
        .where(~F.col("expected").eqNullSafe(F.col("found")))
    )


def audit_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records in which the second replica departs from the first.

    Both have file, offset, page_id and record. Returns file, offset, page_id,
    fault (``changed``, ``missing`` or ``extra``), expected and found digest.
    Equal or empty replicas give no rows.
    """
    one, other = record_digests(one), record_digests(other)
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in (one, other)) // SPAN
    height = 1
    while last:
        last //= FANOUT
        height += 1
    trees = [merkle_levels(side, height) for side in (one, other)]
    suspect = None
    for level in range(height, -1, -1):
        sides, key, width = [tree[level - 1] for tree in trees], "slot", FANOUT
        if not level:
            sides, key, width = [one.drop("page_id"), other.drop("page_id")], "offset", SPAN
        if suspect is not None:
            branch = small_side(suspect.select("file", F.col("slot").alias("parent")))
            sides = [
                side.withColumn("parent", F.floor(F.col(key) / width)).join(branch, ["file", "parent"], "left_semi").drop("parent")
                for side in sides
            ]
        suspect = saved(_differences(*sides, key), "suspects")
    pages = one.union(other).join(small_side(suspect.select("file", "offset")), ["file", "offset"], "left_semi")
    fault = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return suspect.join(pages.groupBy("file", "offset").agg(F.min("page_id").alias("page_id")), ["file", "offset"]).select(
        "file", "offset", "page_id", fault.alias("fault"), "expected", "found"
    )
