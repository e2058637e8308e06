"""Homomorphic fingerprints of texts, as plain Spark expressions.

A text is a multiset of clauses, the pieces of its paragraphs between punctuation.
Each clause hashes to a wide vector, and the fingerprint is the sum of the vectors
modulo powers of two. Order does not matter, clauses can be added and taken away
later, and two fingerprints tell how much their texts have in common.

A fingerprint is an array of 17 longs: the number of clauses, a sum of 62-bit
hashes, and 60 lanes of 14 bits, four to a long with a spare bit between them that
takes the carry. Each lane counts the clauses that have one bit of another hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 15
_ONES = sum(1 << WIDTH * lane for lane in range(4))
_LANES = _ONES * ((1 << WIDTH - 1) - 1)
_WHOLE = (1 << 62) - 1


def _column(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def clauses(text: str | Column) -> Column:
    """The pieces of a text between line breaks and punctuation; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(_column(text), F.lit("")), r"[.,;:!?|\n]+\s*"), "")


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text. Null counts as empty."""
    zero = F.lit(0).cast("long")

    def ones(hashes: Column, bit: int) -> Column:
        return F.aggregate(
            hashes, zero, lambda total, h: (total + F.shiftright(h, bit).bitwiseAND(_ONES)).bitwiseAND(_LANES)
        )

    def vector(parts: Column) -> Column:
        total = F.aggregate(
            parts, zero, lambda total, x: (total + F.xxhash64(x, F.lit(1)).bitwiseAND(_WHOLE)).bitwiseAND(_WHOLE)
        )
        hashes = F.array(F.transform(parts, lambda part: F.xxhash64(part)))
        sums = F.transform(hashes, lambda found: F.array(*[ones(found, bit) for bit in range(WIDTH)]))[0]
        return F.concat(F.array(F.size(parts).cast("long"), total), sums)

    # Arrays of one element let Spark split and hash once and not for every sum.
    return F.transform(F.array(clauses(text)), vector)[0]


def _modulus(place: Column) -> Column:
    return F.when(place < 2, F.lit(_WHOLE)).otherwise(F.lit(_LANES))


def added(one: str | Column, other: str | Column) -> Column:
    """Fingerprint of both texts' clauses together."""
    sums = F.zip_with(one, other, lambda a, b: a + b)
    return F.transform(sums, lambda total, place: total.bitwiseAND(_modulus(place)))


def removed(whole: str | Column, part: str | Column) -> Column:
    """Fingerprint of what is left of a text when a part's clauses are taken away."""

    def negative(x: Column, place: Column) -> Column:
        most = _modulus(place)
        return (x.bitwiseXOR(most) + F.when(place < 2, F.lit(1)).otherwise(F.lit(_ONES))).bitwiseAND(most)

    return added(whole, F.transform(part, negative))


def fingerprint_text(vector: str | Column) -> Column:
    """The fingerprint as hexadecimal digits, 16 for each long."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def lanes(vector: str | Column) -> Column:
    """Each lane's surplus of ones over zeros, as doubles; it stays small where the count wraps."""
    vector, half = _column(vector), 1 << WIDTH - 2
    spread = F.flatten(
        F.transform(
            F.slice(vector, 3, WIDTH),
            lambda x: F.array(*[F.shiftright(x, WIDTH * lane).bitwiseAND(2 * half - 1) for lane in range(4)]),
        )
    )
    return F.transform(spread, lambda ones: (F.pmod(ones * 2 - vector[0] + half, F.lit(2 * half)) - half).cast("double"))


def likeness(one: str | Column, other: str | Column) -> Column:
    """Common share of two texts' clauses, estimated from their ``lanes``: 0 to 1.

    Texts without any clause are alike only among themselves. The estimate's
    standard error is about 0.1.
    """
    zero = F.lit(0.0)
    both = F.aggregate(F.zip_with(one, other, lambda a, b: a * b), zero, lambda total, x: total + x)
    size = [F.aggregate(v, zero, lambda total, x: total + x * x) for v in (one, other)]
    total = size[0] + size[1]
    return F.when(total == 0, 1.0).otherwise(F.greatest(zero, F.least(F.lit(1.0), 2 * both / total)))
