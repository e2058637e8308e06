"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. The field sees simple shares of characters
in the line and its two neighbours, and how labels follow each other. A
document's quality is the length-weighted mean of its lines' probabilities of
being good, calibrated on the documents' labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkwise.llm.samples import labelled_sample
from rinkwise.llm.words import Block, blocks, words

SAMPLE_DOCUMENTS = 4_000
SEGMENT_LINES = 64
FEATURES = 34

_OTHER, _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _HIGH = range(7)
_KIND = np.full(256, _OTHER, np.int64)
_KIND[ord("a") : ord("z") + 1] = _LOWER
_KIND[ord("A") : ord("Z") + 1] = _UPPER
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[ord(c) for c in ".,;:?'\"-"]] = _STOP
_KIND[128:] = _HIGH


@dataclass
class Lines:
    """Features and byte lengths of a block's lines, and where each text's lines begin."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def line_features(block: Block) -> Lines:
    """Features of every line with those of its neighbours; an empty text is one empty line."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    # A break that ends a text and the next text's start fall on one offset; each opens a line.
    offsets = np.arange(len(block) + 1) + np.searchsorted(breaks, block.offsets)
    lengths = np.diff(np.append(starts, len(block.data)))
    line = np.repeat(np.arange(len(starts)), lengths)
    counts = np.bincount(line * 7 + _KIND[block.data], minlength=7 * len(starts)).reshape(-1, 7)
    found = words(block)
    place = np.searchsorted(starts, found.starts, "right") - 1
    again = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & (place[1:] == place[:-1])) + 1
    amount = np.maximum(np.bincount(place, minlength=len(starts)), 1)
    repeats = np.bincount(place[again], minlength=len(starts)) / amount
    own = np.column_stack(
        [counts / np.maximum(lengths, 1)[:, None], repeats, np.log1p(lengths) / 8, np.log1p(lengths / amount) / 4, lengths <= 1]
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[offsets[:-1]] = 0
    after[offsets[1:] - 1] = 0
    return Lines(np.column_stack([own, before, after, np.ones(len(own))]), lengths, offsets)


def marginals(scores: np.ndarray, offsets: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` is each line's log-odds of good, ``moves`` the 2 x 2 transition
    scores. Returns each line's label probabilities, and the expected number of
    each transition.
    """
    order = np.argsort(offsets[:-1] - offsets[1:], kind="stable")
    begin, size = offsets[:-1][order], np.diff(offsets)[order]
    local = np.column_stack([1 / (1 + np.exp(scores)), 1 / (1 + np.exp(-scores))])
    step = np.exp(moves)
    ahead, back = local.copy(), np.ones_like(local)
    longest = int(size[0]) if len(size) else 0
    live = [begin[: np.searchsorted(-size, -t)] + t for t in range(longest)]
    for now in live[1:]:
        ahead[now] = (ahead[now - 1] @ step) * local[now]
        ahead[now] /= ahead[now].sum(axis=1, keepdims=True)
    for now in live[:0:-1]:
        back[now - 1] = (back[now] * local[now]) @ step.T
        back[now - 1] /= back[now - 1].sum(axis=1, keepdims=True)
    both = ahead * back
    later = np.setdiff1d(np.arange(len(scores)), offsets[:-1])
    pairs = ahead[later - 1][:, :, None] * step * (back[later] * local[later])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both / both.sum(axis=1, keepdims=True), pairs.sum(axis=0)


@dataclass
class LineQuality:
    """A fitted field: line weights, transition scores and the document calibration."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def document_odds(self, block: Block) -> np.ndarray:
        """Log-odds of the length-weighted share of good lines, one per text."""
        lines = line_features(block)
        good = marginals(lines.features @ self.weights, lines.offsets, self.moves)[0][:, 1]
        weight = lines.lengths + 1.0
        share = np.add.reduceat(good * weight, lines.offsets[:-1]) / np.add.reduceat(weight, lines.offsets[:-1])
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, text: str | Column) -> Column:
        """Probability that a text is good, from 0 to 1; null counts as empty."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            odds = [self.document_odds(block) for block in blocks(texts)]
            return pa.array(1 / (1 + np.exp(-self.slope * np.concatenate([*odds, []]) - self.shift)))

        return quality(text)


def fit_line_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS, steps: int = 200) -> LineQuality:
    """Fit the field on at most ``most`` documents whose label is 1 (good) or 0.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label. Lines take
    their document's label. Without labelled documents every score is 0.5.
    """
    table = labelled_sample(docs, labels, most).toArrow().sort_by("doc_id")
    label = table["label"].to_numpy().astype(float)
    if not len(label):
        return LineQuality(np.zeros(FEATURES), np.zeros((2, 2)), slope=0.0)
    parts = list(blocks(table["text"]))
    found = [line_features(part) for part in parts]
    x = np.concatenate([one.features for one in found])
    sizes = np.concatenate([np.diff(one.offsets) for one in found])
    ends = np.cumsum(sizes)
    y = np.repeat(label, sizes)
    cuts = [np.arange(end - size, end, SEGMENT_LINES) for end, size in zip(ends, sizes)]
    offsets = np.append(np.concatenate(cuts), ends[-1])
    later = np.setdiff1d(np.arange(len(y)), offsets[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[later - 1].astype(int), y[later].astype(int)), 1)

    at = np.zeros(x.shape[1] + 4)
    speed, size = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        good, moved = marginals(x @ at[:-4], offsets, at[-4:].reshape(2, 2))
        slope = np.append(x.T @ (y - good[:, 1]), (seen - moved).ravel()) / len(y) - 1e-4 * at
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        at += 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    model = LineQuality(at[:-4], at[-4:].reshape(2, 2))

    odds = np.column_stack([np.concatenate([model.document_odds(part) for part in parts]), np.ones(len(label))])
    fit = np.array([1.0, 0.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-odds @ fit))
        curve = (odds * (chance * (1 - chance))[:, None]).T @ odds + 1e-2 * np.eye(2)
        fit += np.linalg.solve(curve, odds.T @ (label - chance) - 1e-2 * (fit - [1.0, 0.0]))
    model.slope, model.shift = max(float(fit[0]), 0.0), float(fit[1])
    return model
