"""An n-gram language model of the whole corpus and every text's probability.

The model is one trie. Its levels are words, pairs and so on; an n-gram hangs
below the words before it, its context. The trie lies in the shared folder in
slices, and a hash of the whole n-gram says which slice holds it, so a common
word's many followers are spread over all of them. To score texts, each block of
documents asks every slice for the n-grams that it holds there, and mixes the
answers of all levels into one probability for each token.

A block sends a slice one row for each level, and none where it has nothing to
ask. So there are never more rows than distinct n-grams in the blocks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkwise.llm.elias_fano import EliasFano, mapped
from rinkwise.llm.storage import saved
from rinkwise.llm.words import blocks, mix, unmix, words

BLOCK_BYTES = 8_000_000
SLICE_BYTES = 32_000_000
#: Codes for each doubling of a count; 16 bits reach counts of a trillion.
STEPS = 1600

_BEGIN, _END = np.uint64(0x0B1A_0B1A_0B1A_0B1A), np.uint64(0x0E4D_0E4D_0E4D_0E4D)
_BASE, _HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)


def _after(values: np.ndarray, offsets: np.ndarray, first: np.ndarray | np.uint64) -> np.ndarray:
    """Each token's value moved to the next token of its text, whose first token gets ``first``."""
    moved = np.roll(values, 1)
    moved[offsets[:-1]] = first
    return moved


def _grams(texts: pa.Array | pa.ChunkedArray, order: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Tokens of texts, block by block: where each text begins, and the n-gram that ends at each token by level.

    Every text has an end as its last token. An n-gram is 64 bits: half of them say
    its context and half its last word, so sorting brings a context's followers together.
    """
    for block in blocks(texts):
        found = words(block)
        offsets = found.offsets + np.arange(len(found.offsets))
        token = np.full(offsets[-1], _END)
        inside = np.ones(len(token), bool)
        inside[offsets[1:] - 1] = False
        token[inside] = found.hashes
        levels, context, lag = [token], np.zeros_like(token), token
        for _ in range(order - 1):
            lag = _after(lag, offsets, _BEGIN)
            context = mix(context * _BASE + lag)
            levels.append((context >> _HALF << _HALF) | (token >> _HALF))
        yield offsets, [mix(level) for level in levels]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in rising order and where each begins in the sorted ones, then their number."""
    values = np.sort(values)
    at = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[at], np.append(at, len(values))


def _packed(values: np.ndarray) -> bytes:
    """Integers byte by byte, all highest bytes first, which compresses well."""
    wide = values.astype(values.dtype.newbyteorder(">"))
    return wide.view(np.uint8).reshape(-1, wide.itemsize).T.tobytes()


def _unpacked(column: pa.Scalar, kind: type = np.uint64) -> np.ndarray:
    wide = np.dtype(kind).newbyteorder(">")
    planes = np.frombuffer(column.as_buffer(), np.uint8).reshape(wide.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(wide).ravel().astype(kind)


def _slices(values: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """The stretch of sorted n-grams that belongs to each slice, without the empty ones."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    at = np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])
    for k in np.flatnonzero(at[:-1] < at[1:]):
        yield int(k), int(at[k]), int(at[k + 1])


def _count(batches: Iterator[pa.RecordBatch], order: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams in about 8 MB of text at a time."""

    def rows(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        out = []
        for level, grams in enumerate(zip(*parts)):
            values, at = _distinct(np.concatenate(grams))
            counts = np.diff(at).astype(np.uint32)
            out += [(k, level, _packed(values[a:b]), _packed(counts[a:b])) for k, a, b in _slices(values, bits)]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            ["slice", "level", "grams", "counts"],
        )

    parts, size = [], 0
    for batch in batches:
        for _, levels in _grams(batch["text"], order):
            parts.append(levels)
            size += len(levels[0])
            if size * 6 > BLOCK_BYTES:
                yield rows(parts)
                parts, size = [], 0
    if parts:
        yield rows(parts)


@dataclass
class Level:
    """N-grams of one length in one slice: contexts, and below each the words that follow it.

    A follower is sought relative to its context: its value in the rising sequence
    is the context's place, then its own half of the n-gram. ``held`` has what
    is known of each: a word's count, or a longer n-gram's count as a 16-bit code.
    """

    contexts: EliasFano
    followers: EliasFano
    held: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, held: np.ndarray) -> Level:
        """Pack distinct n-grams in rising order."""
        context = grams >> _HALF
        new = np.concatenate([[True], context[1:] != context[:-1]])
        place = (np.cumsum(new) - 1).astype(np.uint64)
        followers = (place << _HALF) | (grams & np.uint64(0xFFFF_FFFF))
        size = int(new.sum())
        return cls(EliasFano.of(context[new], 1 << 32), EliasFano.of(followers, size << 32), held)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """What is held of each n-gram, 0 for unknown ones."""
        order = np.argsort(grams)
        grams, out = grams[order], np.zeros(len(grams), self.held.dtype)
        context = grams >> _HALF
        new = np.concatenate([[True], context[1:] != context[:-1]])
        place = self.contexts.find(context[new])[np.cumsum(new) - 1]
        known = np.flatnonzero(place >= 0)
        at = self.followers.find((place[known].astype(np.uint64) << _HALF) | (grams[known] & np.uint64(0xFFFF_FFFF)))
        out[order[known[at >= 0]]] = self.held[at[at >= 0]]
        return out

    def dump(self) -> bytes:
        """The level as bytes."""
        out = io.BytesIO()
        np.savez(out, held=self.held, **self.contexts.arrays("contexts"), **self.followers.arrays("followers"))
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Level:
        """A level from its bytes, memory-mapped."""
        with np.load(io.BytesIO(data)) as arrays:
            sides = (EliasFano.from_arrays(arrays, name) for name in ("contexts", "followers"))
            return cls(*sides, mapped(arrays["held"]))


def _build(key: tuple, table: pa.Table) -> pa.Table:
    """One level of one slice from the counts of all texts."""
    grams = unmix(np.concatenate([_unpacked(x) for x in table["grams"]]))
    counts = np.concatenate([_unpacked(x, np.uint32) for x in table["counts"]])
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order].astype(np.int64)
    at = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.add.reduceat(counts, at)
    level = key[1].as_py()
    held = counts if level == 0 else (1 + np.round(STEPS * np.log2(counts))).astype(np.uint16)
    data = Level.of(grams[at], held).dump()
    sums = (int(counts.sum()), len(counts)) if level == 0 else (0, 0)
    return pa.table(
        [pa.array([key[0].as_py()], pa.int32()), pa.array([level], pa.int32()), pa.array([data], pa.binary())]
        + [pa.array([x]) for x in sums],
        ["slice", "level", "trie", "tokens", "distinct"],
    )


def _ask(key: tuple, table: pa.Table, order: int, bits: int) -> pa.Table:
    """The distinct n-grams of a block, for each slice and level."""
    out = []
    for level, grams in enumerate(zip(*(levels for _, levels in _grams(table["text"], order)))):
        values = _distinct(np.concatenate(grams))[0]
        out += [(k, level, key[0].as_py(), _packed(values[a:b])) for k, a, b in _slices(values, bits)]
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
    return pa.table(
        [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], ["slice", "level", "block", "grams"]
    )


def _answer(key: tuple, asked: pa.Table, trie: pa.Table) -> pa.Table:
    """What a slice holds of each n-gram that the blocks ask for, in their order."""
    level = Level.load(trie["trie"][0].as_py()) if trie.num_rows else None
    kind = np.int64 if key[1].as_py() == 0 else np.uint16
    found = []
    for data in asked["grams"]:
        grams = unmix(_unpacked(data))
        found.append(_packed(level.find(grams) if level else np.zeros(len(grams), kind)))
    return asked.drop_columns("grams").append_column("found", pa.array(found, pa.binary()))


def _score(
    table: pa.Table, answers: pa.Table, order: int, strength: float, tokens: int, distinct: int
) -> pa.Table:
    """Every text's probability from the answers to its block."""
    parts = list(_grams(table["text"], order))
    starts = np.cumsum([0] + [part[-1] for part, _ in parts])
    offsets = np.concatenate([[0]] + [part[1:] + start for (part, _), start in zip(parts, starts)])
    answers = answers.sort_by([("level", "ascending"), ("slice", "ascending")])
    of_level, found = answers["level"].to_numpy(), answers["found"]
    chance = count = ends = None
    for level, grams in enumerate(zip(*(levels for _, levels in parts))):
        grams = np.concatenate(grams)
        kind = np.int64 if level == 0 else np.uint16
        held = np.concatenate([_unpacked(found[i], kind) for i in np.flatnonzero(of_level == level)])
        rising = np.argsort(grams)
        new = np.concatenate([[False], np.diff(grams[rising]) != 0])
        answer, held = held, np.empty(len(grams), kind)
        held[rising] = answer[np.cumsum(new)]
        if level == 0:
            count, known = held.astype(float), held > 0
            chance = (held + 0.5) / (tokens + 0.5 * (distinct + 1))
            base, ends = np.log10(chance), count[-1]
        else:
            # A text begins as often as one ends.
            seen = _after(count, offsets, ends)
            count = np.where(held > 0, np.exp2((held - 1.0) / STEPS), 0)
            chance = (count + strength * chance) / (seen + strength)
    start = offsets[:-1]
    return pa.table(
        [
            table["doc_id"],
            pa.array(np.diff(offsets)),
            pa.array(np.add.reduceat(known.astype(np.int64), start)),
            pa.array(np.add.reduceat(base, start)),
            pa.array(np.add.reduceat(np.log10(chance), start)),
        ],
        ["doc_id", "n_tokens", "n_known", "base_score", "score"],
    )


def _text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@dataclass
class NgramModel:
    """A stored trie with the number of its tokens and of distinct ones.

    ``strength`` says how many occurrences of a context weigh as much as what the
    shorter context foretells.
    """

    tries: DataFrame
    order: int
    bits: int
    strength: float
    tokens: int
    distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Log10 probability of every text; ``docs`` has doc_id and text.

        Returns one row per input row: doc_id, n_tokens (words and one end), n_known
        (tokens that the model has seen), base_score (from single words, add-half
        smoothed), score (from the whole model) and train_tokens. Null counts as an
        empty text, which is only an end.
        """
        order, bits, kind = self.order, self.bits, docs.schema["doc_id"].dataType.simpleString()
        number = _text_bytes(docs) // BLOCK_BYTES + 1
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(number)).alias("block")
        dealt = docs.select("doc_id", "text", block).groupBy("block")
        asked = dealt.applyInArrow(
            lambda key, table: _ask(key, table, order, bits), "slice int, level int, block long, grams binary"
        )
        tries = self.tries.select("slice", "level", "trie").groupBy("slice", "level")
        answers = asked.groupBy("slice", "level").cogroup(tries)
        answers = answers.applyInArrow(_answer, "slice int, level int, block long, found binary")
        shape = order, self.strength, self.tokens, self.distinct
        return (
            dealt.cogroup(answers.groupBy("block"))
            .applyInArrow(
                lambda key, table, found: _score(table, found, *shape),
                f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double",
            )
            .withColumn("train_tokens", F.lit(self.tokens).cast("long"))
        )


def fit_ngrams(docs: DataFrame, order: int = 2, strength: float = 1000.0) -> NgramModel:
    """Count the n-grams of up to ``order`` words in all texts and store them as a trie.

    ``docs`` has text. A-Z count as a-z, and every text ends with a token of its own.
    """
    bits = (_text_bytes(docs) // SLICE_BYTES).bit_length()
    counts = docs.select("text").mapInArrow(
        lambda batches: _count(batches, order, bits), "slice int, level int, grams binary, counts binary"
    )
    schema = "slice int, level int, trie binary, tokens long, distinct long"
    tries = saved(counts.groupBy("slice", "level").applyInArrow(_build, schema), "ngrams")
    tokens, distinct = tries.agg(F.sum("tokens"), F.sum("distinct")).first()
    return NgramModel(tries, order, bits, strength, tokens or 0, distinct or 0)
