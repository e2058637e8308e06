"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier for each bit reads
the text's byte trigrams. The language whose codeword has the least loss against
all classifiers' margins wins; a close second makes the answer ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkwise.llm.samples import labelled_sample
from rinkwise.llm.words import Block, blocks

SAMPLE_DOCUMENTS = 20_000
BUCKETS = 1 << 14
UNDETERMINED = "und"
#: Decoding loss of a text about which no classifier says anything.
NO_EVIDENCE = float(np.log(2))
#: So many trigrams of usual text are added to each text, as a short one says little about its language.
USUAL_TRIGRAMS = 20

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def trigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of each text's byte trigrams in lower case, and each text's offsets."""
    data = _LETTERS[block.data]
    # In UTF-8 the capitals of Latin-1 are 0xC3 and a byte 0x20 below that of the small letter.
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[capital] += 0x20
    wide = data.astype(np.uint32)
    code = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    code = (code * np.uint32(2_654_435_761)) >> np.uint32(18)
    counts = np.maximum(np.diff(block.offsets) - 2, 0)
    if not counts.sum():
        return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
    # A trigram begins in a text from the text's first byte to its third last.
    change = np.zeros(len(code) + 1, np.int64)
    np.add.at(change, block.offsets[:-1][counts > 0], 1)
    np.add.at(change, (block.offsets[1:] - 2)[counts > 0], -1)
    inside = np.cumsum(change)[:-1] > 0
    return code[inside], np.concatenate([[0], np.cumsum(counts)])


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language; every column splits the languages."""
    if languages <= 6:
        columns = np.arange(1, max(2 ** (languages - 1), 2))
        return np.where((columns >> np.arange(languages)[:, None]) & 1, 1, -1)
    random = np.random.default_rng(languages)
    bits = 10 * int(np.ceil(np.log2(languages)))
    words = random.permuted(np.arange(languages * bits).reshape(bits, languages) % 2, axis=1).T
    return np.where(words, 1, -1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for block in blocks(batch.column(0)):
            code, at = trigrams(block)
            for i in range(len(block)):
                own = sums.setdefault(labels[block.first + i], np.zeros(BUCKETS, np.int64))
                own += np.bincount(code[at[i] : at[i + 1]], minlength=BUCKETS)
    for label, counts in sums.items():
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(there), pa.string()), pa.array(there), pa.array(counts[there])],
            ["label", "bucket", "n"],
        )


def _lettered(block: Block) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    letter = np.isin(_LETTERS, np.arange(ord("a"), ord("z") + 1))[block.data]
    seen = np.concatenate([[0], np.cumsum(letter)])[block.offsets]
    known = np.diff(seen) > 0
    for i in np.flatnonzero(~known):
        rest = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode("utf-8", "ignore")
        known[i] = any(map(str.isalpha, rest))
    return known


@dataclass
class LanguageCodes:
    """Languages in order, their codewords, and each bit's weight for every trigram bucket.

    ``surprises`` has each language's surprise at every bucket, less its mean surprise at its own texts.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    surprises: np.ndarray
    usual: int = 0

    def identify(self, text: str | Column) -> Column:
        """A struct of lang, score (0 to 1), ambiguous and loss for each text.

        ``loss`` is the decoding loss of the language's codeword: 0 if every classifier
        clearly agrees with it, ``NO_EVIDENCE`` if none says anything. A text that is null
        or has no letter is ``und`` with score 0 and infinite loss.
        """

        @F.arrow_udf("lang string, score double, ambiguous boolean, loss double")
        def language(texts: pa.Array) -> pa.Array:
            names, scores, losses = [], [], []
            for block in blocks(texts):
                chance, loss, known = self._decoded(block)
                best = chance.argmax(axis=1) if self.languages else np.zeros(len(block), int)
                names += [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
                scores.append(np.where(known, chance.max(axis=1, initial=0), 0.0))
                losses.append(np.where(known, loss, np.inf))
            score = np.concatenate([*scores, []])
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(score), pa.array(score < 0.6), pa.array(np.concatenate([*losses, []]))],
                ["lang", "score", "ambiguous", "loss"],
            )

        return language(text)

    def strangeness(self, text: str | Column) -> Column:
        """How far each text's trigrams are from the nearest language's usual ones.

        The decoding loss cannot always tell this: it compares the languages with each
        other, and a text in none of them can still be much nearer to one. This is
        the mean surprise of a trigram (natural logarithm) beyond that language's
        own mean. A text that is null or has no letter is infinitely strange.
        """

        @F.arrow_udf("double")
        def distance(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([*map(self._distances, blocks(texts)), np.zeros(0)]))

        return distance(text)

    def _distances(self, block: Block) -> np.ndarray:
        code, at = trigrams(block)
        n = np.diff(at)
        filled = np.flatnonzero(n)
        least = np.full(len(block), np.inf)
        for surprise in self.surprises:
            beyond = np.zeros(len(block))
            if len(filled):
                beyond[filled] = np.add.reduceat(surprise[code], at[filled])
            least = np.minimum(least, beyond / (n + USUAL_TRIGRAMS))
        return np.where(_lettered(block), least, np.inf)

    def _decoded(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's chance of every language, its least loss, and whether it can be told at all."""
        code, at = trigrams(block)
        n = np.diff(at)
        margins = np.zeros((len(block), self.codes.shape[1]))
        filled = np.flatnonzero(n)
        for bit, weights in enumerate(self.weights):
            if len(filled):
                margins[filled, bit] = np.add.reduceat(weights[code], at[filled])
        # The evidence of a long text counts as that of 100 independent trigrams at most.
        margins *= (np.minimum(n, 100) / np.maximum(n, 1))[:, None]
        loss = np.log1p(np.exp(-np.clip(margins[:, None, :] * self.codes, -50, 50))).mean(axis=2)
        if self.languages:
            loss[n == 0, self.usual] -= 1e-6
        least = loss.min(axis=1, initial=np.inf)
        chance = np.exp(-4 * (loss - least[:, None]))
        chance /= np.maximum(chance.sum(axis=1, keepdims=True), 1e-300)
        return chance, least, _lettered(block) & bool(self.languages)


def fit_language_codes(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> LanguageCodes:
    """Learn the classifiers from at most ``most`` documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label (a language;
    null is ignored). Spark counts trigrams for each language; each bit's
    classifier compares the mean trigram shares of the languages on its sides.
    """
    counts = (
        labelled_sample(docs, labels, most)
        .select("text", "label")
        .mapInArrow(_count, "label string, bucket long, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts.label.unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counts.label), counts.bucket] = counts.n
    shares = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.zeros((0, 1), int)
    weights = [
        np.log(shares[side > 0].mean(axis=0) / shares[side < 0].mean(axis=0))
        if (side > 0).any() and (side < 0).any()
        else np.zeros(BUCKETS)
        for side in codes.T
    ]
    surprises = -np.log(shares)
    surprises -= (table * surprises).sum(axis=1, keepdims=True) / table.sum(axis=1, keepdims=True)
    usual = int(table.sum(axis=1).argmax()) if languages else 0
    return LanguageCodes(languages, codes, np.array(weights, np.float32), surprises, usual)
