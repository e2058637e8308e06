"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: list[str] | str,
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact table to a keyed dimension.

    The dimension is counted first. Within the limit it is broadcast, so the
    fact side is never shuffled for it. Beyond the limit the join is left to a
    shuffle join, where adaptive execution splits hot keys (one shooter may
    take a large share of all shots).
    """
    if dim.count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
