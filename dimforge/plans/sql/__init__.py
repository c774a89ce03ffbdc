"""Reference SQL (DuckDB dialect) stating what several jobs return, used by the tests
to check the Spark jobs against an independent engine over the same tables.

Files that start with ``-- with: typed`` are given a ``typed`` common table
expression: the staging table typed by the same rules as ``type_strict``.  Files
that start with ``-- with: warehouse`` also get the eight dimensions and the fact
table (without its load time) as common table expressions under their own names.
"""

from __future__ import annotations

from importlib import resources

from dimforge.model import (
    DATE_COLUMNS, DECIMAL_COLUMNS, INTEGER_COLUMNS, STAGING_COLUMNS, typed_name,
)


def typed_cte() -> str:
    cols = []
    for c in STAGING_COLUMNS:
        raw = f"NULLIF({c}, '')"
        if c in INTEGER_COLUMNS:
            expr = f"CAST({raw} AS INTEGER)"
        elif c in DECIMAL_COLUMNS:
            expr = f"CAST({raw} AS DECIMAL(38,18))"
        elif c in DATE_COLUMNS:
            expr = f"CAST(strptime({raw}, '%m/%d/%Y') AS DATE)"
        else:
            expr = raw
        cols.append(f"    {expr} AS {typed_name(c)}")
    return "typed AS (\n  SELECT\n" + ",\n".join(cols) + "\n  FROM sale_rows\n)"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    text = _read(name)
    lines = text.splitlines()
    header = lines[0].strip() if lines else ""
    if header not in ("-- with: typed", "-- with: warehouse"):
        return text
    ctes = [typed_cte()]
    if header == "-- with: warehouse":
        ctes.append(_read("_warehouse").strip())
    body = "\n".join(lines[1:]).strip()
    if body[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
