"""Compare a Spark result with DuckDB check SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("page_views", "shop_transactions", "landing_lines", "page_catalogue")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _arrow_table(rel):
    t = rel.arrow()
    return t.read_all() if hasattr(t, "read_all") else t


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda x: x.isoformat() if hasattr(x, "isoformat") else x)
    return out


def rows(df: pd.DataFrame) -> list[tuple]:
    df = _normalise(df)
    recs = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v for v in r)
            for r in df.itertuples(index=False, name=None)]
    return sorted(recs, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    return a == b


def assert_matches_sql(result, sql: str, tables_dir: str, tol: float = 1e-9) -> None:
    """The Spark DataFrame ``result`` equals the DuckDB answer of ``sql`` as a multiset of rows."""
    got = result.toPandas()
    want = _arrow_table(duck(tables_dir).sql(sql)).to_pandas()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        assert all(_same(x, y, tol) for x, y in zip(rg, rw)), f"row {i}: {rg} != {rw}"


def assert_same_frames(a, b, tol: float = 1e-9) -> None:
    """Two Spark DataFrames hold the same multiset of rows."""
    ga, gb = rows(a.toPandas()), rows(b.toPandas())
    assert len(ga) == len(gb), f"row count {len(ga)} != {len(gb)}"
    for i, (x, y) in enumerate(zip(ga, gb)):
        assert all(_same(p, q, tol) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
