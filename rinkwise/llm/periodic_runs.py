"""Stretches of text that repeat with a period, and texts with the repeats taken out.

Short periods are found by comparing each word with the one a period before. Longer
ones go by scales. A scale hashes every run of words at least as long as its longest
period and keeps the smallest hash of every window. Inside a repeating stretch these
minima recur one period apart, and nothing between them is equal, so neighbouring
equal minima give the period. Each such pair is extended as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rinkwise.llm.words import blocks, mix, run_hashes, words

SHORT_PERIODS = 16


def periodic_runs(docs: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Find every repeating stretch of every text: one row per input row.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, runs and
    collapsed. A run is a stretch of at least ``least_words`` words and
    ``least_periods`` (three or more) periods in which words one period apart are equal,
    and which cannot grow; its period is the smallest that fits. ``runs`` lists start
    (word number from 0), length and period, by start and period. ``collapsed`` is the
    text's words joined by one space, without those that some run holds after its first
    period. A text that is null, empty or blank has no runs and collapses to ''.
    """
    if least_periods < 3:
        raise ValueError("a run takes three periods at least")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _search(batches, least_words, least_periods),
        f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )


def _search(batches: Iterator[pa.RecordBatch], least_words: int, least_periods: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            found = words(block, fold_case=False)
            text, start, length, period = find_runs(found.hashes, found.offsets, least_words, least_periods)
            at = np.searchsorted(text, np.arange(len(block) + 1))
            collapsed = []
            for i, raw in enumerate(block.texts()):
                kept = raw.split()
                if at[i] < at[i + 1]:
                    mine = slice(at[i], at[i + 1])
                    depth = np.zeros(len(kept) + 1, np.int64)
                    np.add.at(depth, start[mine] + period[mine], 1)
                    np.add.at(depth, start[mine] + length[mine], -1)
                    kept = compress(kept, np.cumsum(depth)[:-1] == 0)
                collapsed.append(b" ".join(kept))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, len(block)),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "runs", "collapsed"],
            )


def find_runs(values: np.ndarray, offsets: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """All runs of several sequences: four rows text, start, length and period, in this order.

    ``values[offsets[i]:offsets[i + 1]]`` are the 64-bit values of sequence i.
    """
    sizes = np.diff(offsets)
    found = [np.zeros((4, 0), np.int64)]

    def collect(line: np.ndarray, begin: np.ndarray, texts: np.ndarray, runs: np.ndarray) -> None:
        which = np.searchsorted(begin, runs[0], "right") - 1
        found.append(np.stack([texts[which], runs[0] - begin[which], runs[1], runs[2]]))

    longest = int(sizes.max(initial=0))
    if longest >= least_words:
        joined = _joined(values, offsets, np.flatnonzero(sizes >= least_words))
        for period in range(1, min(SHORT_PERIODS, longest // least_periods + 1)):
            collect(*joined, _lag_scan(joined[0], period, max(least_words, least_periods * period)))
    low = SHORT_PERIODS
    while max(least_periods * low, least_words) <= longest:
        high = low + low // 2
        joined = _joined(values, offsets, np.flatnonzero(sizes >= max(least_periods * low, least_words)))
        runs = _minimizer_scan(joined[0], low, high)
        collect(*joined, runs[:, runs[1] >= np.maximum(least_words, least_periods * runs[2])])
        low = high
    runs = np.concatenate(found, axis=1)
    # A stretch also repeats with every multiple of its period.
    runs = runs[:, np.lexsort((runs[3], runs[2], runs[1], runs[0]))]
    runs = runs[:, np.any(np.diff(runs[:3], prepend=-1) != 0, axis=0)]
    return runs[:, np.lexsort((runs[3], runs[1], runs[0]))]


def _joined(values: np.ndarray, offsets: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen sequences in one line with a value of its own after each, where each begins, and their numbers."""
    sizes = np.diff(offsets)[texts]
    begin = np.concatenate([[0], np.cumsum(sizes + 1)])
    line = mix(np.arange(1, begin[-1] + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    inside = np.arange(begin[-1]) - np.repeat(begin[:-1], sizes + 1)
    real = inside < np.repeat(sizes, sizes + 1)
    line[real] = values[(inside + np.repeat(offsets[:-1][texts], sizes + 1))[real]]
    return line, begin[:-1], texts


def _lag_scan(line: np.ndarray, period: int, least: int) -> np.ndarray:
    """Runs of one period, as start, length and period."""
    same = np.zeros(len(line) - period + 2, np.int8)
    same[1:-1] = line[period:] == line[:-period]
    first, last = np.flatnonzero(np.diff(same)).reshape(-1, 2).T
    length = last - first + period
    return np.stack([first, length, np.full(len(first), period)])[:, length >= least]


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _minimizer_scan(line: np.ndarray, low: int, high: int) -> np.ndarray:
    """Stretches with a period from ``low`` to below ``high``, among them all of three periods or more."""
    starts = np.arange(len(line) - high + 1)
    hashes = run_hashes(line, starts, starts + high)
    # Three periods hold one full window and the same window a period on.
    width = 2 * low - high + 1
    least = _sliding(np.minimum, hashes, width)
    nothing = np.zeros(width - 1, np.uint64)
    picked = np.flatnonzero(hashes == _sliding(np.maximum, np.concatenate([nothing, least, nothing]), width))
    picked = picked[np.argsort(hashes[picked], kind="stable")]
    lag = np.diff(picked)
    pair = (hashes[picked[1:]] == hashes[picked[:-1]]) & (lag >= low) & (lag < high)
    at, lag = picked[:-1][pair], lag[pair]
    order = np.lexsort((at, lag))
    runs, before, covered = [], 0, 0
    for period, place in zip(lag[order].tolist(), at[order].tolist()):
        if period == before and place < covered:
            continue
        left = _agree(line[:place][::-1], line[period : place + period][::-1])
        right = _agree(line[place:-period], line[place + period :])
        before, covered = period, place + right
        runs.append((place - left, left + right + period, period))
    return np.array(runs, np.int64).reshape(-1, 3).T


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sequences of equal length have in common from the start on."""
    at, step = 0, 64
    while at < len(a):
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at += step
        step *= 2
    return len(a)
