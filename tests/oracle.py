"""Run reference SQL in DuckDB over a folder of tables and compare with a job's rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("stores", "sale_tickets", "cancellations", "credits", "payments", "report_runs",
          "raw_requests", "raw_tasks", "attempts", "acks")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def compare(spark_df, folder: str, sql: str, key: list[str]) -> None:
    cols, rows = duck_rows(folder, sql)
    expected = {tuple(r[cols.index(k)] for k in key): dict(zip(cols, r)) for r in rows}
    got = {tuple(r[k] for k in key): r.asDict() for r in spark_df.collect()}
    assert set(got) == set(expected), (len(got), len(expected), list(set(got) ^ set(expected))[:5])
    bad = []
    for k, exp in expected.items():
        row = got[k]
        for c, v in exp.items():
            if c in row and not _same(row[c], v):
                bad.append((k, c, row[c], v))
    assert not bad, bad[:10]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    return v


def compare_bag(spark_df, folder: str, sql: str) -> None:
    """Equal as multisets of rows (floats to six places), for outputs without a key."""
    from collections import Counter

    cols, rows = duck_rows(folder, sql)
    got_rows = spark_df.select(*cols).collect()
    expected = Counter(tuple(_norm(v) for v in r) for r in rows)
    got = Counter(tuple(_norm(v) for v in r) for r in got_rows)
    assert got == expected, (list((got - expected).items())[:5], list((expected - got).items())[:5])


def rank_ok(values, q, got) -> bool:
    """True when ``got`` sits at a rank within q*n +/- 0.01*n of ``values`` (ties take any of their ranks)."""
    n = len(values)
    s = sorted(values)
    lo = sum(1 for v in s if v < got) + 1
    hi = sum(1 for v in s if v <= got)
    return hi >= lo and (lo <= q * n + 0.01 * n + 1) and (hi >= q * n - 0.01 * n)
