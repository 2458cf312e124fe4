"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from hallmark.schemas import TABLES


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:+.6e}")
                 for v in row)


def _same(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches(spark_df, sql: str, root: str, key: list[str] | None = None, rel: float = 1e-9):
    """Row-for-row equality of ``spark_df`` and ``sql`` (columns by name, rows by ``key``)."""
    cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(sql, root)
    assert [c.lower() for c in d_cols] == [c.lower() for c in cols], (d_cols, cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    s_sorted = sorted(s_rows, key=lambda r: _key([r[i] for i in idx]))
    d_sorted = sorted(d_rows, key=lambda r: _key([r[i] for i in idx]))
    for s, d in zip(s_sorted, d_sorted):
        for c, a, b in zip(cols, s, d):
            assert _same(a, b, rel), f"{c}: spark={a!r} duckdb={b!r}\n spark row={s}\n duck row={d}"
