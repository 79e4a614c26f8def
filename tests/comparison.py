"""Row-multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDED_TABLES = ["cities", "current_payloads", "archive_payloads", "snapshot_rows", "archive_rows"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "NaN" if math.isnan(v) else f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def compare_rows(got_rows, want_rows, rel: float = 1e-9) -> str | None:
    """None when both row collections are the same multiset (floats equal within ``rel``)."""
    got = sorted((tuple(_plain(v) for v in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(_plain(v) for v in r) for r in want_rows), key=_sort_key)
    if len(got) != len(want):
        extra = Counter(map(repr, got)) - Counter(map(repr, want))
        missing = Counter(map(repr, want)) - Counter(map(repr, got))
        return (f"{len(got)} rows vs {len(want)} expected; only in result "
                f"{list(extra)[:3]}; only expected {list(missing)[:3]}")
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_same(a, b, rel) for a, b in zip(g, w)):
            return f"first differing row: result {g} expected {w}"
    return None


def diff(spark_df, sql: str, root: str, rel: float = 1e-9) -> str | None:
    """None when Spark and DuckDB return the same multiset of rows, else a description."""
    cols, expected = duckdb_rows(sql, root)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    return compare_rows(spark_df.collect(), expected, rel)


def diff_frames(got, want, rel: float = 1e-9) -> str | None:
    """None when two Spark DataFrames hold the same rows (floats within ``rel``)."""
    if got.columns != want.columns:
        return f"columns differ: {got.columns} vs {want.columns}"
    return compare_rows(got.collect(), want.collect(), rel)
