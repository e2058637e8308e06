"""Text counts against a plain version, and the votes against known accuracies."""

import re

import numpy as np
import pytest

from rinkwise.llm.rule_votes import STATISTICS, add_quality, fit_accuracies, text_statistics
from tests.llm.test_corpus import invented

WORD = r"[^\x20\x09-\x0D]+"


def plain_statistics(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
    letter = "[A-Za-z\u0080-\U0010ffff]"
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
        len(re.findall(letter, text)),
        len(re.findall("[A-Z]", text)),
        text.count("!"),
        sum(not re.search(letter, word) for word in words),
        sum(word[-1] in ".!?" for word in words),
        sum(not re.search(letter + "|[0-9.!?,;:)\"']", word[-1]) for word in words),
    )


def test_counts_match_a_plain_version(spark):
    texts = [
        None,
        "",
        " \n\n\t ",
        "\n",
        "one",
        "a b c a b c a b",
        "a b a b",
        "Same line\nSame line\nSame line \n\nother\r\nother\r\n",
        "last\nlast",
        "last",
        "Ünïcode ñ… 日本語。 <b>| | |</b> $5!! *** x\u0085y",
        "x " * 30_000 + "\n" + "X!\n" * 500,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "one", "x")], "doc_id long, text string, n_words string")
    rows = {r["doc_id"]: tuple(r)[1:] for r in text_statistics(docs).collect()}
    slow = dict(enumerate(texts))
    slow.pop(11)
    assert len(rows) == len(texts) + 1 and rows[None] == rows[4]
    assert {i: rows[i] for i in slow} == {i: plain_statistics(text) for i, text in slow.items()}
    assert rows[11][:6] == (30_500, 31_000, 0, 499, 30_500, 501)
    assert text_statistics(docs).columns[1:] == STATISTICS


def test_accuracies_are_recovered_from_votes_alone():
    draw = np.random.default_rng(7)
    on_good, on_bad = np.array([0.99, 0.9, 0.97, 0.8, 0.95]), np.array([0.1, 0.4, 0.2, 0.5, 0.3])
    truth = draw.random(200_000) < 0.7
    votes = np.where(draw.random((200_000, 5)) < np.where(truth[:, None], on_good, on_bad), 1, -1)
    votes[draw.random(votes.shape) < 0.2] = 0
    combinations, counts = np.unique(votes, axis=0, return_counts=True)
    share, good, bad = fit_accuracies(combinations, counts)
    assert share == pytest.approx(0.7, abs=0.01)
    assert good == pytest.approx(on_good, abs=0.01) and bad == pytest.approx(on_bad, abs=0.02)


def test_one_odd_trait_does_not_sink_a_text(spark):
    clean = [(i, ". ".join(invented(10 * i + k, 12).capitalize() for k in range(8)) + ".") for i in range(80)]
    junk = [(i, " | ".join(w.upper() + "$$" for w in invented(i, 60).split())) for i in range(100, 112)]
    odd = [(200, clean[0][1].replace(". ", " ")), (201, None), (202, "")]
    docs = spark.createDataFrame(clean + junk + odd, "doc_id long, text string")
    quality = {r["doc_id"]: r["quality"] for r in add_quality(text_statistics(docs)).collect()}
    assert min(quality[i] for i, _ in clean) > 0.5 > max(quality[i] for i, _ in junk)
    assert quality[200] > 0.5 and quality[201] == quality[202] == pytest.approx(0.87, abs=0.03)
    assert add_quality(text_statistics(docs.limit(0))).count() == 0
