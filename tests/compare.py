"""Comparing query results with reference SQL run in DuckDB, as multisets of rows."""

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "millstream" / "plans" / "sql"
TABLES = ["machines", "machine_messages", "bronze_events", "silver_events", "gold_kpis"]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(sql: str, tables: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    return a == b


def assert_same_rows(df, expected_cols, expected_rows, rel=1e-9, ignore=()):
    got_cols = df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in expected_cols], (
        got_cols,
        expected_cols,
    )
    keep = [i for i, c in enumerate(got_cols) if c not in ignore]
    got = [tuple(_norm(r[i]) for i in keep) for r in df.collect()]
    exp = [tuple(_norm(r[i]) for i in keep) for r in expected_rows]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_same(a, b, rel) for a, b in zip(g, e)), f"row {g} != {e}"


def assert_matches_sql(df, name, tables, rel=1e-9, ignore=()):
    cols, rows = duck_rows(reference_sql(name), tables)
    assert_same_rows(df, cols, rows, rel, ignore)


def assert_frames_close(df, expected_df, rel=1e-9, ignore=()):
    """Two Spark results hold the same rows (floats within ``rel``)."""
    assert_same_rows(df, expected_df.columns, expected_df.collect(), rel, ignore)
