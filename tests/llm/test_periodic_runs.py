"""Periodic runs against a word-by-word search, on sequences and texts made up for the tests."""

import random

import numpy as np
import pytest

from rinkwise.llm.jobs import run_report
from rinkwise.llm.periodic_runs import find_runs, periodic_runs


def slow_runs(words: list, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least_words, least_periods * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((*place, period) for place, period in found.items())


def made_up(draw: random.Random, size: int) -> list[int]:
    """A sequence of random stretches and repeated blocks, from few or many different words."""
    out = []
    while len(out) < size:
        block = [draw.randint(0, draw.choice([1, 3, 50])) for _ in range(draw.randint(1, draw.choice([3, 20, 120])))]
        out += (block * draw.choice([1, 3, 4, 30]))[: draw.randint(1, 900)]
    return out


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (3, 3), (10, 5)])
def test_runs_match_a_slow_search(least_words, least_periods):
    draw = random.Random(least_words)
    values = np.random.default_rng(5).integers(1, 2**63, 51, dtype=np.uint64)
    for _ in range(20):
        texts = [made_up(draw, draw.choice([0, 5, 300, 900])) for _ in range(3)]
        offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
        got = find_runs(values[np.array(sum(texts, []), int)], offsets, least_words, least_periods)
        expected = [(i, *run) for i, text in enumerate(texts) for run in slow_runs(text, least_words, least_periods)]
        assert list(map(tuple, got.T.tolist())) == expected


def test_texts_keep_one_period_of_each_run(spark):
    block = [f"word{i}" for i in range(40)]
    long = ["x"] + block * 500 + ["y"]
    rows = [
        (1, "start " + "Tick tock " * 12 + "end", None),
        (2, "tick Tock TICK " * 7, "x"),
        (3, None, "x"),
        (4, "", "x"),
        (5, " \n\t ", "x"),
        (6, " ".join(long), "x"),
        (7, "é é " * 24, "x"),
        (None, "a " * 24, "x"),
        (1, "start " + "Tick tock " * 12 + "end", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()}
    assert got == {
        1: ([(1, 24, 2)], "start Tick tock end"),
        2: ([], " ".join(["tick Tock TICK"] * 7)),
        3: ([], ""),
        4: ([], ""),
        5: ([], ""),
        6: ([(1, 20_000, 40)], " ".join(["x", *block, "y"])),
        7: ([(0, 24, 1)], "é é"),
        None: ([(0, 24, 1)], "a"),
    }
    assert periodic_runs(docs).count() == 9 and periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    text = "a b " * 15 + "q " + "c d e " * 10 + "q " + "f g " * 15
    docs = spark.createDataFrame([(1, text), (2, "nothing repeats")], "doc_id long, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert first[1:6] == (3, 0, 30, 2, 15_000) and second[1:6] == (0, None, None, None, None)
