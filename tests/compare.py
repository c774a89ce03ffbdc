"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb


def duck(sql: str, source_dir: Path) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(source_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("float", round(v, 9))
    if isinstance(v, int):
        return ("dec", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_rows, duck_rows, label: str = "") -> None:
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{label}: spark {sum(a.values())} rows, duckdb {sum(b.values())} rows;"
                             f" only in spark: {only_a}; only in duckdb: {only_b}")
