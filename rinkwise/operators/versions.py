"""Fold landed row versions into current keyed tables.

The feed sends a corrected row again under the same key with a later
``modified_timestamp`` and sometimes resends a row unchanged. The current
table holds, per key, the version with the greatest ``modified_timestamp``.
Where two rows share a key and timestamp the feed sends identical copies, so
any one of them is the winner. Penalties make no such promise; there equal
timestamps are broken by the remaining columns, so the winner never depends
on partitioning or arrival order. Null key parts compare equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkwise.sources.schemas import VERSION_KEYS

# Tables whose rows equal in key and modified_timestamp may still differ.
TIE_BREAK_TABLES = {"penalties"}


def _latest_first(df: DataFrame, keys: list[str], tie_break: bool, by: str = "modified_timestamp") -> list:
    order = [F.col(by).desc_nulls_last()]
    if tie_break:
        rest = [c for c in df.columns if c not in keys and c != by]
        order += [F.col(c).asc_nulls_last() for c in rest]
    return order


def latest_per_key(
    df: DataFrame, keys: list[str], tie_break: bool = False, by: str = "modified_timestamp"
) -> DataFrame:
    """One row per key: the latest version by column ``by``, found with one shuffle on the key.

    Without ``tie_break`` the sort reads only the timestamp, so columns the
    caller never uses are pruned from the scan. Set it when rows equal in key
    and timestamp can differ.
    """
    w = Window.partitionBy(*keys).orderBy(*_latest_first(df, keys, tie_break, by))
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_rows(df: DataFrame, table: str) -> DataFrame:
    """Current rows of a landed table under its version key."""
    return latest_per_key(df, VERSION_KEYS[table], table in TIE_BREAK_TABLES)


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key parts are all present; a keyed write skips the others."""
    return df.dropna(subset=keys)


def version_history(df: DataFrame, keys: list[str], tie_break: bool = True) -> DataFrame:
    """Per key: the winning row plus ``versions``, its number of distinct landed rows.

    Exact resends are collapsed first, within each input partition and then by
    the whole row, so a key resent any number of times reaches its task once for
    each distinct version.
    """
    distinct_rows = df.dropDuplicates()
    w_key = Window.partitionBy(*keys)
    w_order = w_key.orderBy(*_latest_first(df, keys, tie_break))
    return (
        distinct_rows.withColumn("versions", F.count(F.lit(1)).over(w_key))
        .withColumn("_version_rank", F.row_number().over(w_order))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
