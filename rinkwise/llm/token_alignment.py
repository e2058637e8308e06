"""Which tokens of one tokenizer stand for which tokens of another.

Two tokenizers cut the same bytes. Where both end a token, a group of corresponding
tokens ends. Most groups hold one token of each, and while they do, the end of token
i on one side is the end of token i + shift on the other. So the ends are compared at
the current shift in ever longer steps, which jumps whole stretches of such groups.
Where the ends part, the group is resolved token by token and gives the next shift.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkwise.llm.storage import saved
from rinkwise.llm.words import blocks

#: How a byte-level vocabulary cuts text before it merges bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rows of the table of common links that every task gets, about 50 bytes each.
COMMON_LINKS = 1 << 18


@dataclass
class Tokenizer:
    """An encoder and the bytes of each of its tokens."""

    encode: object
    pieces: pa.Array


@lru_cache(maxsize=2)
def byte_level(definition: bytes) -> Tokenizer:
    """The byte-level BPE of a ``tokenizer.json`` file; special tokens are plain text to it."""
    parts = json.loads(definition)
    model, before = parts["model"], parts["pre_tokenizer"] or {}
    if model["type"] != "BPE" or before.get("type") != "ByteLevel" or not before.get("use_regex") or parts["normalizer"]:
        raise ValueError("not a plain byte-level BPE")
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"] for token in parts["added_tokens"]}
    ids = {bytes(map(byte_of.get, token)): i for token, i in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids do not follow the order of merges")
    coder = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ids, special_tokens={})
    pieces = [b""] * (max(ids.values()) + 1)
    for piece, i in ids.items():
        pieces[i] = piece
    return Tokenizer(lambda texts: [coder.encode_ordinary(" " + text) for text in texts], pa.array(pieces, pa.large_binary()))


@lru_cache(maxsize=2)
def piece_level(definition: bytes) -> Tokenizer:
    """The SentencePiece model of a ``.model`` file, which puts a space before each text."""
    coder = sentencepiece.SentencePieceProcessor(model_proto=definition)
    pieces = [
        bytes([int(piece[3:5], 16)]) if coder.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(coder.id_to_piece, range(coder.get_piece_size())))
    ]
    return Tokenizer(lambda texts: coder.encode(texts, num_threads=1), pa.array(pieces, pa.large_binary()))


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups of corresponding tokens end: the number of tokens up to there on both sides.

    ``a`` and ``b`` are the 64-bit byte offsets at which tokens end. Both grow, and both
    end at the same offset.
    """
    ends_a, ends_b = a.tolist(), b.tolist()
    raw_a, raw_b = a.tobytes(), b.tobytes()
    size, i, j = len(a), 0, 0
    stretches, irregular = [], []
    while i < size:
        # Offsets take 8 bytes; the first step compares eight of them.
        x, y, step = 8 * i, 8 * j, 64
        while raw_a[x : x + step] == raw_b[y : y + step] and x < 8 * size:
            x, y, step = x + step, y + step, 2 * step
        while step > 8:
            step >>= 1
            if raw_a[x : x + step] == raw_b[y : y + step]:
                x, y = x + step, y + step
        equal = x // 8 - i
        if i + equal > size:
            equal = size - i
        stretches += (i, j, equal)
        i, j = i + equal, j + equal
        if i == size:
            break
        end_a, end_b = ends_a[i], ends_b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
        i, j = i + 1, j + 1
        irregular += (i, j)
    first_a, first_b, equal = np.array(stretches, np.int64).reshape(-1, 3).T
    closed = np.array(irregular, np.int64).reshape(-1, 2).T
    # A stretch gives one group for each of its tokens, and one more for the irregular group after it.
    count = equal + (np.arange(len(equal)) < closed.shape[1])
    last = np.cumsum(count)
    inside = np.arange(1, last[-1] + 1 if len(last) else 1) - np.repeat(last - count, count)
    out = np.repeat(first_a, count) + inside, np.repeat(first_b, count) + inside
    for ends, closing in zip(out, closed):
        ends[last[: len(closing)] - 1] = closing
    return out


def _tokens(tokenizer: Tokenizer, texts: list[str], raw: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts in one row, each text's number of them, and whether they spell a space and the text."""
    found = tokenizer.encode(texts)
    sizes = np.array([len(ids) for ids in found], np.int64)
    ids = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
    _, ends, data = tokenizer.pieces.take(pa.array(ids)).buffers()
    ends = np.frombuffer(ends, np.int64)[: len(ids) + 1][np.concatenate([[0], np.cumsum(sizes)])].tolist()
    data = data.to_pybytes() if data else b""
    return ids, sizes, np.array([data[x:y] == b" " + text for x, y, text in zip(ends, ends[1:], raw)], bool)


def _ends(tokenizer: Tokenizer, ids: np.ndarray) -> np.ndarray:
    return np.cumsum(np.diff(np.frombuffer(tokenizer.pieces.buffers()[1], np.int64)[: len(tokenizer.pieces) + 1])[ids])


def _merged(group: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens of each group with how often they occur."""
    key, times = np.unique(group << 32 | token, return_counts=True)
    return key >> 32, key & 0xFFFFFFFF, times


def _links(text: np.ndarray, a: np.ndarray, b: np.ndarray, count_a: np.ndarray, count_b: np.ndarray) -> list[np.ndarray]:
    """Linked ids within each text, as text, a, b and times, in this order.

    ``text`` has each group's text, ``count_a`` and ``count_b`` its numbers of tokens.
    """
    group_a, group_b = np.repeat(np.arange(len(text)), count_a), np.repeat(np.arange(len(text)), count_b)
    single = (count_a == 1) & (count_b == 1)
    some_a, some_b = ~single[group_a], ~single[group_b]
    # A group of many tokens links all of one side with all of the other: equal tokens go first into one.
    left, right = _merged(group_a[some_a], a[some_a]), _merged(group_b[some_b], b[some_b])
    begin, end = (np.searchsorted(right[0], left[0], side) for side in ("left", "right"))
    width = end - begin
    at = np.repeat(begin - np.cumsum(width) + width, width) + np.arange(width.sum())
    size_a, size_b = int(a.max(initial=0)) + 1, int(b.max(initial=0)) + 1
    key = np.concatenate(
        [
            (text[single] * size_a + a[~some_a]) * size_b + b[~some_b],
            np.repeat((text[left[0]] * size_a + left[1]) * size_b, width) + right[1][at],
        ]
    )
    times = np.concatenate([np.ones(single.sum(), np.int64), np.repeat(left[2], width) * right[2][at]])
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    key = key[new]
    pair = key // size_b
    return [pair // size_a, pair % size_a, key % size_b, np.add.reduceat(times[order], new) if len(new) else times]


def _written(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, texts: np.ndarray) -> pa.Array:
    """Every text's groups as ``a1,a2|b1;a3|b2,b3``; ``texts`` has the group at which each text begins."""
    most = int(max(a.max(initial=0), b.max(initial=0))) + 1
    table = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(most)], pa.large_string())
    marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks_a[ends_a - 1], marks_b[ends_b - 1] = most, 2 * most
    filled = texts[1:][np.diff(texts) > 0]
    marks_b[ends_b[filled - 1] - 1] = 3 * most
    # A group's tokens of the first kind come before those of the second.
    before_b = np.repeat(ends_a, np.diff(ends_b, prepend=0)) + np.arange(len(b))
    line = np.empty(len(a) + len(b), np.int64)
    there = np.zeros(len(line), bool)
    there[before_b] = True
    line[there], line[~there] = b + marks_b, a + marks_a
    _, at, data = table.take(pa.array(line)).buffers()
    bounds = np.concatenate([[0], ends_a + ends_b])[texts]
    at = np.frombuffer(at, np.int64)[: len(line) + 1][bounds]
    return pa.LargeStringArray.from_buffers(len(texts) - 1, pa.py_buffer(at), data or pa.py_buffer(b""))


def _align(batches: Iterator[pa.RecordBatch], byte_file: bytes, piece_file: bytes) -> Iterator[pa.RecordBatch]:
    first, second = byte_level(byte_file), piece_level(piece_file)
    for batch in batches:
        for block in blocks(batch.column(1)):
            raw = block.texts()
            texts = [text.decode() for text in raw]
            a, size_a, good_a = _tokens(first, texts, raw)
            b, size_b, good_b = _tokens(second, texts, raw)
            good = good_a & good_b & (np.diff(block.offsets) > 0)
            a, b = a[np.repeat(good, size_a)], b[np.repeat(good, size_b)]
            size_a, size_b = size_a * good, size_b * good
            ends_a, ends_b = group_ends(_ends(first, a), _ends(second, b))
            at = np.searchsorted(ends_a, np.concatenate([[0], np.cumsum(size_a)]), "right")
            count_a, count_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
            text = np.repeat(np.arange(len(block)), np.diff(at))
            owner, *links = _links(text, a, b, count_a, count_b)
            n_links = np.concatenate([[0], np.cumsum(count_a * count_b)])[at]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, len(block)),
                    *map(pa.array, (size_a, size_b, np.diff(at), np.diff(n_links))),
                    _written(a, b, ends_a, ends_b, at).cast(pa.string()),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(owner, np.arange(len(block) + 1)), pa.int32()),
                        pa.StructArray.from_arrays(
                            [pa.array(links[0], pa.int32()), pa.array(links[1], pa.int32()), pa.array(links[2])],
                            ["a", "b", "times"],
                        ),
                    ),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
            )


def align_tokenizers(docs: DataFrame, byte_file: bytes, piece_file: bytes) -> DataFrame:
    """Cut every text with two tokenizers and group the tokens that cover the same bytes.

    ``docs`` has doc_id and text; other columns are ignored. ``byte_file`` is the content
    of a byte-level BPE's ``tokenizer.json``, ``piece_file`` that of a SentencePiece
    model. Both cut a space and the text. Returns one row per input row: doc_id, n_a and
    n_b (tokens), n_groups, n_links (pairs of tokens within a group), groups (ids as
    ``a1,a2|b1;a3|b2,b3``) and links (each pair of linked ids with the times it occurs).
    A text that is null or empty, or that one tokenizer does not give back byte for byte,
    has no tokens: zeros, '' and no links.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _align(batches, byte_file, piece_file),
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string,"
        " links array<struct<a: int, b: int, times: bigint>>",
    )


def add_link_support(aligned: DataFrame, common: int = COMMON_LINKS) -> DataFrame:
    """Replace links by how well the whole corpus supports them.

    ``aligned`` has a column links as :func:`align_tokenizers` gives it. A pair of ids
    counts as often as there are rows that hold it linked. Adds n_best, the links of a row
    whose pair counts most among all pairs of the same first id, ties included, and
    count_sum, the sum of the counts over a row's links; both are 0 without links.

    The commonest ``common`` pairs at most go to every task. Links of rarer pairs are
    looked up with a join by pair.
    """
    rows = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.explode("links").alias("link")).select(
        "row", F.expr("shiftleft(bigint(link.a), 32) + link.b").alias("pair"), "link.times"
    )
    counts = saved(links.groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    # One row per token id, so never more than the vocabulary has.
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("highest"))
    counts = saved(
        counts.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")).select(
            "pair", "n", (F.col("n") == F.col("highest")).alias("best")
        ),
        "pair-support",
    )
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    least, total = 0, 0
    for level, size in sizes:
        total += size
        if total > common:
            least = 2 ** (level + 1)
            break
    support = [F.sum(F.expr("IF(best, times, 0)")).alias("n_best"), F.sum(F.expr("n * times")).alias("count_sum")]
    known = links.join(F.broadcast(counts.where(F.col("n") >= least)), "pair", "left")
    if least:
        rare = known.where("n IS NULL").select("row", "pair", "times").join(counts.where(F.col("n") < least).hint("merge"), "pair")
        known = known.where("n IS NOT NULL").select("row", "times", "n", "best").union(rare.select("row", "times", "n", "best"))
    return (
        rows.drop("links")
        .join(known.groupBy("row").agg(*support), "row", "left")
        .drop("row")
        .fillna(0, ["n_best", "count_sum"])
    )


def read_file(folder: str | None, name: str) -> bytes:
    """A tokenizer's file from a folder on the driver, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
