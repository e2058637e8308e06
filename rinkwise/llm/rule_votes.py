"""Quality from rules that vote, weighed by how often each one is right.

A filter that demands every rule to pass drops good texts for one odd trait. Here a
rule votes good or bad or abstains. How often its votes are right is estimated from
the votes of all texts alone, by expectation-maximisation: each step works out every
text's probability to be good from the current accuracies, then the accuracies from
these probabilities. Texts with equal votes count as one, so the estimate works on a
table of at most 3 ** rules rows, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkwise.llm.words import Block, blocks, mix, run_hashes, shingles, words

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_exclamations",
    "n_wordless",
    "n_sentence_ends",
    "n_odd_ends",
]

#: When each rule votes good and when bad; otherwise, and for texts without words, it abstains.
RULES = {
    "symbols": ("n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "word ends": ("n_odd_ends <= 0.05 * n_words", "n_odd_ends > 0.2 * n_words"),
    "words without letters": ("n_wordless <= 0.05 * n_words", "n_wordless > 0.2 * n_words"),
    "capitals": ("n_capitals <= 0.1 * n_letters", "n_capitals > 0.3 * n_letters"),
    "exclamations": ("n_exclamations <= 0.02 * n_words", "n_exclamations > 0.1 * n_words"),
    "sentences": ("n_sentence_ends BETWEEN 0.04 * n_words AND 0.3 * n_words", "n_sentence_ends < 0.02 * n_words"),
    "repeated lines": ("n_dup_lines <= 0.05 * n_lines", "n_dup_lines > 0.5 * n_lines"),
    "repeated phrases": ("n_repeat_words <= 0.1 * n_words", "n_repeat_words > 0.5 * n_words"),
    "word length": ("word_chars BETWEEN 3.5 * n_words AND 9 * n_words", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
}

STEPS = 200


def _byte_set(characters: str) -> np.ndarray:
    chosen = np.zeros(256, bool)
    chosen[list(characters.encode())] = True
    return chosen


_SPACES, _SYMBOLS, _FULL_STOPS = _byte_set(" \t\n\v\f\r"), _byte_set("#*$%&|<>"), _byte_set(".!?")
_CAPITALS = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_LETTERS[0x80:] = True
_USUAL_ENDS = _LETTERS | _byte_set("0123456789.!?,;:)\"'")
_WITHIN_CHARACTER = np.arange(256) >> 6 == 2


def _sums(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks set between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def _statistics(block: Block) -> list[np.ndarray]:
    data, bounds = block.data, block.offsets
    found = words(block, fold_case=False)
    sizes = np.diff(found.offsets)
    first = ~_WITHIN_CHARACTER[data]
    letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])
    last = data[found.ends - 1]

    # A line begins with its text or after a line feed, and holds no line feed.
    starts = np.union1d(np.flatnonzero(data == 0x0A) + 1, bounds[:-1][np.diff(bounds) > 0])
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends = ends - (data[ends - 1] == 0x0A)
    text = np.searchsorted(bounds, starts, "right") - 1
    filled = np.diff(np.searchsorted(found.starts, np.stack([starts, ends], 1)), axis=1).ravel() > 0
    lines = run_hashes(data.astype(np.uint64) + np.uint64(1), starts[filled], ends[filled])
    text = text[filled]
    line_bounds = np.searchsorted(text, np.arange(len(block) + 1))
    new = np.zeros(len(text), bool)
    new[np.unique(mix(lines + text.astype(np.uint64)), return_index=True)[1]] = True

    triples, at = shingles(found, 3)
    owner = np.repeat(np.arange(len(block)), np.diff(at))
    _, same, times = np.unique(mix(triples + owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    begin = (np.arange(len(triples)) - at[owner] + found.offsets[owner])[times[same] > 1]
    repeated = np.zeros(len(found.starts), bool)
    for k in range(3):
        repeated[begin + k] = True

    return [
        sizes,
        _sums(first & ~_SPACES[data], bounds),
        _sums(_SYMBOLS[data], bounds),
        _sums(~new, line_bounds),
        _sums(repeated, found.offsets),
        np.diff(line_bounds),
        _sums(_LETTERS[data] & first, bounds),
        _sums(_CAPITALS[data], bounds),
        _sums(data == ord("!"), bounds),
        _sums(letters[found.ends] == letters[found.starts], found.offsets),
        _sums(_FULL_STOPS[last], found.offsets),
        _sums(~_USUAL_ENDS[last], found.offsets),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts that the rules judge, one row per input row.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id and, as
    longs, n_words; word_chars (characters in words); n_symbols (``#*$%&|<>``);
    n_dup_lines (lines equal to an earlier one) of n_lines, both without blank ones;
    n_repeat_words (words in three-word windows that the text holds twice or more);
    n_letters (A-Z, a-z and everything outside ASCII), n_capitals (A-Z) and
    n_exclamations; and the words without any letter (n_wordless), those that end a
    sentence, and those that end in an unusual mark. A text that is null, empty or
    blank has zeros.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                columns = [pa.array(column, pa.int64()) for column in _statistics(block)]
                ids = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in STATISTICS))


def fit_accuracies(votes: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Share of good texts, and each rule's chance to vote good on a good and on a bad text when it votes.

    ``votes`` has one row for each combination of votes (1 good, -1 bad, 0 none), ``counts``
    how many texts gave it. The start says which side is which: most texts are good, and rules
    seldom vote bad on them.
    """
    good, bad = (votes == 1).astype(float), (votes == -1).astype(float)
    cast = good + bad
    share, on_good, on_bad = 0.8, np.full(votes.shape[1], 0.95), np.full(votes.shape[1], 0.5)
    for _ in range(STEPS):
        odds = np.log(share / (1 - share)) + good @ np.log(on_good / on_bad) + bad @ np.log((1 - on_good) / (1 - on_bad))
        likely = counts / (1 + np.exp(-odds))
        unlikely = counts - likely
        # Two votes more than counted keep chances off 0 and 1.
        share = (likely.sum() + 1) / (counts.sum() + 2)
        on_good = (likely @ good + 1.9) / (likely @ cast + 2)
        on_bad = (unlikely @ good + 1) / (unlikely @ cast + 2)
    return share, on_good, on_bad


def add_quality(table: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """Add quality, the probability that a row is good, from the votes of rules on its columns.

    ``rules`` names for each rule the condition to vote good and the one to vote bad, as
    SQL on the columns of ``table``; good counts if both hold, and a null abstains. A row
    on which all rules abstain gets the share of good rows. ``table`` is read twice, so
    pass a written one.
    """
    ballot = [
        F.expr(f"CASE WHEN n_words = 0 THEN 0 WHEN {good} THEN 1 WHEN {bad} THEN -1 ELSE 0 END") for good, bad in rules.values()
    ]
    found = table.groupBy(F.array(*ballot).alias("votes")).count().collect()
    if not found:
        return table.withColumn("quality", F.lit(None).cast("double"))
    share, on_good, on_bad = fit_accuracies(np.array([row[0] for row in found]), np.array([row[1] for row in found], float))
    odds = F.lit(float(np.log(share / (1 - share))))
    for vote, yes, no in zip(ballot, np.log(on_good / on_bad), np.log((1 - on_good) / (1 - on_bad))):
        odds += F.when(vote == 1, float(yes)).when(vote == -1, float(no)).otherwise(0.0)
    return table.withColumn("quality", 1 / (1 + F.exp(-odds)))
