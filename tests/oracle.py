"""Compare a Spark DataFrame with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("reservations", "pos", "pos_items")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, folder: str, views: dict[str, pd.DataFrame] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, frame in (views or {}).items():
        con.register(name, frame)
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if len(str(a)) == 10 or len(str(b)) == 10:
            return str(a)[:10] == str(b)[:10]
        return str(a)[:19] == str(b)[:19]
    return a == b


def rows_of(frame: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in frame[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, sql: str, folder: str, key: list[str] | None = None, rel=1e-6, abs_tol=1e-6,
                views: dict[str, pd.DataFrame] | None = None, ignore: tuple[str, ...] = (),
                loose: dict[str, float] | None = None):
    """Same columns, same row multiset, numbers equal within tolerance."""
    got = spark_df.toPandas()
    want = duck(sql, folder, views)
    cols = [c for c in got.columns if c not in ignore]
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    order = key or cols
    idx = [cols.index(k) for k in order]

    def sk(r):
        return _sort_key(tuple(r[i] for i in idx) + tuple(r))

    g = sorted(rows_of(got, cols), key=sk)
    w = sorted(rows_of(want, cols), key=sk)
    bad = []
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            tol = (loose or {}).get(c, abs_tol)
            if not _close(x, y, rel, tol):
                bad.append((c, x, y, a[: len(order)]))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
    return len(got)
