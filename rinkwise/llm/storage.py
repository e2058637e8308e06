"""Intermediate tables in the cluster's shared folder, and size-checked joins."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkwise.sources.tables import run_folder

#: About 10 MB of a table with two or three numbers in a row.
BROADCAST_ROWS = 250_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not the steps before.
    """
    path = run_folder(df.sparkSession, f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a narrow, saved table for broadcast if it has few enough rows.

    A larger one is returned as it is, and Spark joins by shuffling.
    """
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column whose row i is the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    raw = np.ascontiguousarray(data)
    at = (np.asarray(offsets, np.int64) * raw.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(raw)])
