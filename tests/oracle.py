"""Compare a Spark result with a DuckDB statement over the same feed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

FEED_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
               "lap_times", "qualifying")
CLOCK_COLUMNS = {"created_date", "ingestion_date"}


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        path = os.path.join(feed_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.7g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.7g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, skip=CLOCK_COLUMNS):
    cols = [c for c in df.columns if c not in skip]
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, skip=CLOCK_COLUMNS):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in skip]
    idx = [rel.columns.index(c) for c in cols]
    return cols, [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _next_digit(a: tuple, b: tuple) -> bool:
    return all(x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1.1e-6)
               for x, y in zip(a, b, strict=True))


def assert_same(df, con, sql, ordered_by=None):
    """Same column names, same multiset of rows; optionally the same order of a key."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    # Equal numbers may round to neighbouring digits; such rows are left over on both sides.
    order = lambda rows: sorted(rows.elements(), key=lambda row: [(v is not None, str(type(v)), v or 0) for v in row])
    diff_s = order(Counter(srows) - Counter(drows))
    diff_d = order(Counter(drows) - Counter(srows))
    assert len(diff_s) == len(diff_d) and all(map(_next_digit, diff_s, diff_d)), (diff_s[:5], diff_d[:5])
    if ordered_by:
        i = scols.index(ordered_by)
        assert [r[i] for r in srows] == [r[i] for r in drows]
