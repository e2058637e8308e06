"""Token correspondences against a plain version that works text by text."""

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rinkwise.llm.token_alignment import add_link_support, align_tokenizers, group_ends, read_file

#: Made up for the test; among them markers of both vocabularies, which are plain text here.
TEXTS = [
    None,
    "",
    " ",
    "Plain words, 1234 numbers and unbelievable antidisestablishmentarianism.",
    "naïve café — 日本語 🏒🏒 ▁ x",
    "naïve café — 日本語 🏒🏒 x",
    "<|endoftext|> </s> <s> <unk> <0x41>",
    "  two  spaces\t\ttabs\r\nlines\n\n\n end ",
    "a" * 5000 + "\x00\x01" + "ab" * 3000,
    "The goal was scored. " * 40,
    "The goal was scored. " * 40,
]


def plain_groups(text):
    """Groups of ids as (a ids, b ids), from each token's bytes; none if the bytes differ from the text's."""
    if not text:
        return []
    first = Tokenizer.from_str(read_file(None, "byte_bpe_50k.json").decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=read_file(None, "piece_bpe_32k.model"))
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
    pieces = [(i, second.id_to_piece(i)) for i in b]
    bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum(list(map(len, bytes_a))).tolist(), np.cumsum(list(map(len, bytes_b))).tolist()
    groups, x, y = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        i, j = ends_a.index(end, x) + 1, ends_b.index(end, y) + 1
        groups.append((a[x:i], b[y:j]))
        x, y = i, j
    return groups


@pytest.fixture(scope="module")
def aligned(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, links string")
    return align_tokenizers(docs, read_file(None, "byte_bpe_50k.json"), read_file(None, "piece_bpe_32k.model"))


def test_groups_and_support_match_a_plain_version(aligned):
    groups = list(map(plain_groups, TEXTS))
    links = [Counter((a, b) for x, y in one for a in x for b in y) for one in groups]
    counts = Counter(pair for one in links for pair in one)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = [
        (
            i,
            sum(len(x) for x, _ in one),
            sum(len(y) for _, y in one),
            len(one),
            sum(mine.values()),
            ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in one),
            sum(n for (a, b), n in mine.items() if counts[a, b] == highest[a]),
            sum(n * counts[pair] for pair, n in mine.items()),
        )
        for i, (one, mine) in enumerate(zip(groups, links))
    ]
    assert [one == [] for one in groups] == [True, True, False, False, True] + [False] * 6
    for common in (1 << 18, 100, 0):
        rows = add_link_support(aligned, common).orderBy("doc_id").collect()
        assert [tuple(row) for row in rows] == expected
    assert add_link_support(aligned.limit(0)).count() == 0


def test_group_ends_match_shared_offsets():
    draw = random.Random(4)
    for share in (0.0, 0.02, 0.5, 1.0):
        for size in (0, 1, 7, 400):
            end = [size] if size else []
            a = sorted({x for x in range(1, size) if draw.random() < 0.7} | set(end))
            b = sorted({x for x in range(1, size) if (x in a) != (draw.random() < share)} | set(end))
            shared = sorted(set(a) & set(b))
            got = group_ends(np.array(a, np.int64), np.array(b, np.int64))
            assert got[0].tolist() == [a.index(x) + 1 for x in shared] and got[1].tolist() == [b.index(x) + 1 for x in shared]
