"""A seeded random order of all rows that no single task has to sort."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_BITS = 12


def seeded_rank(*keys: str | int | Column) -> Column:
    """A row's place in a random order of its keys: an even spread over 0 .. 2 ** 63 - 1."""
    columns = [F.lit(key) if isinstance(key, int) else F.col(key) if isinstance(key, str) else key for key in keys]
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def piece(rank: Column) -> Column:
    """Which of 4,096 equal stretches of the order holds a rank."""
    return F.shiftright(rank, 63 - PIECE_BITS)


def word_count(text: str) -> Column:
    """Words of a text as Spark expressions; null and blank texts have none."""
    framed = F.concat(F.lit("a "), F.coalesce(F.col(text), F.lit("")), F.lit(" a"))
    return (F.size(F.split(framed, r"[\x20\x09-\x0D]+")) - 2).cast("long")
