"""Shared test helpers: DuckDB views over the landed tables and frame comparison."""

import os

import duckdb
import numpy as np
import pandas as pd

from rinkwise.sources.schemas import SCHEMAS

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "rinkwise", "plans")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def plan_sql(name: str) -> str:
    with open(os.path.join(PLANS, f"{name}.sql")) as f:
        return f.read()


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9):
    """Assert two frames hold the same rows (any order); floats within ``tol``."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(key, na_position="last").reset_index(drop=True)
    b = expected.sort_values(key, na_position="last").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf = x.astype(float).to_numpy()
            yf = y.astype(float).to_numpy()
            same = (np.isnan(xf) & np.isnan(yf)) | (np.abs(xf - yf) <= tol * np.maximum(1, np.abs(yf)))
        else:
            same = (x.isna() & y.isna()) | (x.astype(object) == y.astype(object))
        assert bool(np.all(same)), f"column {c} differs in {int((~np.asarray(same)).sum())} rows"
