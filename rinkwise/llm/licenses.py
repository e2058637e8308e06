"""License notices in texts, found by patience alignment.

Words that occur once in the text and once in the notice are anchors. The longest
run of anchors in the same order on both sides holds, and the gaps between them
are aligned again. A notice counts as found when most of its words align, and among
them all that tell it from related notices.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rinkwise.llm.license_texts import NOTICES
from rinkwise.llm.words import Block, blocks, words

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MARK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)]) & ~_SPACE


def align(text: Sequence[int], notice: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of positions whose words align, ascending on both sides."""
    found, todo = [], [(0, len(text), 0, len(notice))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        place = {text[i]: i for i in range(a, b) if here[text[i]] == 1}
        anchors = [(place[notice[j]], j) for j in range(c, d) if there[notice[j]] == 1 and notice[j] in place]
        # Longest increasing subsequence: the least last position for every length, with links back.
        ends, last, back = [], [], []
        for k, (i, _) in enumerate(anchors):
            at = bisect_left(ends, i)
            ends[at:at + 1], last[at:at + 1] = [i], [k]
            back.append(last[at - 1] if at else -1)
        k = last[-1] if last else -1
        while k >= 0:
            i, j = anchors[k]
            found.append((i, j))
            todo.append((i + 1, b, j + 1, d))
            b, d, k = i, j, back[k]
        if anchors:
            todo.append((a, b, c, d))
    return sorted(found)


def bare_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a block's words without punctuation at their edges, each one's place among its text's words, and offsets.

    Words of nothing but punctuation, such as the stars before the lines of a comment, are left out.
    """
    every, data = words(block), block.data
    if not len(data):
        return every.hashes, every.starts, every.offsets
    mark = _MARK[data]
    # Dashes and curly quotes begin with the bytes 0xE2 0x80.
    wide = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    mark[wide], mark[wide + 1], mark[wide + 2] = True, True, True
    soft = mark | _SPACE[data]
    bounds = block.offsets[block.offsets < len(data)]
    first = soft.copy()
    first[1:] &= ~soft[:-1]
    first[bounds] = True
    # Each part is a run of punctuation and space, and the letters up to the next run.
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data))
    edge = np.logical_or.reduceat(_SPACE[data], starts) | np.isin(starts, bounds)
    edge |= soft[ends - 1] & np.isin(ends, block.offsets)
    bare = words(Block(block.first, np.where(mark & np.repeat(edge, ends - starts), 0x20, data).astype(np.uint8), block.offsets))
    places = np.searchsorted(every.starts, bare.starts, "right") - 1
    return bare.hashes, places - np.repeat(every.offsets[:-1], np.diff(bare.offsets)), bare.offsets


@dataclass
class Form:
    """A notice's words, and the first and last place of each group that must stand unchanged."""

    license: str
    words: np.ndarray
    groups: list[tuple[int, int]]

    @classmethod
    def of(cls, license: str, notice: str) -> Form:
        """Read a notice whose groups are in braces."""
        parts = re.split(r"[{}]", notice)
        ends = np.cumsum([len(bare_words(next(blocks(pa.array([part]))))[0]) for part in parts]).tolist()
        hashes = bare_words(next(blocks(pa.array(["".join(parts)]))))[0]
        return cls(license, hashes, [(ends[k - 1], ends[k] - 1) for k in range(1, len(parts), 2)])

    def find(self, text: list[int], need: int, wide: int) -> list[tuple[int, int]]:
        """Aligned places from the beginning of ``text``; none if too few words or not all groups align."""
        best: list[tuple[int, int]] = []
        for stop in (len(self.words), wide):
            pairs = align(text[:stop], self.words.tolist())
            place = {j: i for i, j in pairs}
            whole = all(
                a in place and all(place.get(j) == place[a] + j - a for j in range(a, b + 1)) for a, b in self.groups
            )
            if whole and len(pairs) >= max(need, len(best) + 1):
                best = pairs
        return best


def _scan(batches: Iterator[pa.RecordBatch], forms: list[Form], least: float) -> Iterator[pa.RecordBatch]:
    known = np.unique(np.concatenate([form.words for form in forms]))
    own = [np.isin(np.append(known, 0), form.words) & (np.arange(len(known) + 1) < len(known)) for form in forms]
    musts = [{int(word) for a, b in form.groups for word in form.words[a : b + 1]} for form in forms]
    for batch in batches:
        rows: list[tuple] = []
        for block in blocks(batch.column(1)):
            hashes, places, offsets = bare_words(block)
            which = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            which = np.where(known[which] == hashes, which, len(known))
            there = set(known[np.unique(which[which < len(known)])].tolist())
            found = []
            for form, inside, must in zip(forms, own, musts):
                if not must <= there:
                    continue
                need, wide = int(np.ceil(least * len(form.words))), len(form.words) + len(form.words) // 4
                hits = np.concatenate([[0], np.cumsum(inside[which])])
                ends = np.minimum(np.arange(len(hashes)) + wide, len(hashes))
                next_free = 0
                # Only where a stretch holds enough of the notice's words can they align.
                for start in np.flatnonzero((hits[ends] - hits[:-1] >= need) & (np.diff(hits) > 0)).tolist():
                    if start < next_free:
                        continue
                    row = int(np.searchsorted(offsets, start, "right")) - 1
                    text = hashes[start : min(start + 2 * wide, int(offsets[row + 1]))].tolist()
                    if not must <= set(text[:wide]):
                        continue
                    pairs = form.find(text, need, wide)
                    if pairs:
                        # The notice may begin after ``start``, and then end after the stretch.
                        skip = pairs[0][0]
                        again = form.find(text[skip:], need, wide) if skip else []
                        if len(again) > len(pairs):
                            pairs = [(i + skip, j) for i, j in again]
                        next_free = start + pairs[-1][0] + 1
                        found.append((len(pairs), len(pairs) / len(form.words), start + pairs[0][0], next_free, row, form.license))
            # Related notices share most words: of those that overlap, the one with the most aligned words holds.
            taken = np.zeros(len(hashes), bool)
            for _, coverage, first, end, row, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2])):
                if not taken[first:end].any():
                    taken[first:end] = True
                    rows.append((block.first + row, name, int(places[first]), int(places[end - 1] - places[first]) + 1, coverage))
        row, name, first, size, coverage = zip(*rows) if rows else ([],) * 5
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(row, pa.int64())),
                pa.array(name, pa.string()),
                pa.array(first, pa.int64()),
                pa.array(size, pa.int64()),
                pa.array(coverage, pa.float64()),
            ],
            ["doc_id", "license", "first_word", "n_words", "coverage"],
        )


def license_notices(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, least: float = 0.8) -> DataFrame:
    """Every license notice in the texts: doc_id, license, first_word, n_words, coverage.

    ``docs`` has doc_id and text. ``coverage`` is the share of the notice's words
    that align, ``least`` or more; ``first_word`` counts from 0. A notice that
    occurs twice gives two rows; texts without one, null and empty texts give none.
    ``notices`` has the wordings of each license, see ``license_texts``. Letter case
    and punctuation around words do not count.
    """
    notices = NOTICES if notices is None else notices
    forms = [Form.of(name, notice) for name, wordings in notices.items() for notice in wordings]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scan(batches, forms, least),
        f"doc_id {kind}, license string, first_word long, n_words long, coverage double",
    )
