"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "corpus_files", "stop_words", "trip_lines", "zone_vertices", "points", "members", "ledger", "ledger_deltas",
]


def data_dir(scale: str) -> str:
    """The folder of one scale's tables, under the folder named by ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_rows, duck_rows, places: int = 6, tolerance: float = 1.5e-6) -> list[str]:
    """Differences between two row multisets; floats may differ by ``tolerance``."""
    a, b = normalized(spark_rows, places), normalized(duck_rows, places)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
    for x, y in zip(a, b):
        if x == y:
            continue
        close = len(x) == len(y) and all(
            (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= tolerance) or p == q
            for p, q in zip(x, y)
        )
        if not close:
            problems.append(f"spark {x} != duckdb {y}")
        if len(problems) > 10:
            break
    return problems
