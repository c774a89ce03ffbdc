"""Declaring, filling and emptying the warehouse tables in the session catalog.

Tables are external Parquet tables at explicit locations, created only when absent;
existing tables and their rows are left untouched.  Inserts select the target's
columns in order, cast to the target types, and fill omitted columns with their
default (the load time for ``loaded_at``) or NULL;
emptying a table also empties every table that references it, following the
model's foreign keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.model import FOREIGN_KEYS, TABLES, WAREHOUSE_SCHEMAS


DEFAULTS = {"loaded_at": F.current_timestamp}


def create_warehouse(spark: SparkSession, database: str, root: str) -> list[str]:
    """Create the namespace and the nine tables if absent; returns the table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for t in TABLES:
        cols = WAREHOUSE_SCHEMAS[t]
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{t}` ({cols}) USING parquet "
                  f"LOCATION '{root}/{t}'")
    return [f"{database}.{t}" for t in TABLES]


def insert_select(rows: DataFrame, target: str, columns: Mapping[str, Column | str] | None = None) -> None:
    """Append ``rows`` to a catalog table: target columns in order, each taken from
    ``columns`` (or the same-named column), cast to the target type; an absent column gets
    its default, else NULL."""
    spark = rows.sparkSession
    schema = spark.table(target).schema
    given = dict(columns or {})
    present = set(rows.columns)
    out = []
    for f in schema.fields:
        src = given.get(f.name, f.name if f.name in present else None)
        if src is None:
            value = DEFAULTS[f.name]() if f.name in DEFAULTS else F.lit(None)
        else:
            value = F.col(src) if isinstance(src, str) else src
        out.append(value.cast(f.dataType).alias(f.name))
    rows.select(*out).write.insertInto(target, overwrite=False)


def dependants(tables: Iterable[str]) -> list[str]:
    """The given tables plus every table that references them, directly or not."""
    found = list(dict.fromkeys(tables))
    changed = True
    while changed:
        changed = False
        for child, _, parent, _ in FOREIGN_KEYS:
            if parent in found and child not in found:
                found.append(child)
                changed = True
    return found


def truncate_cascade(spark: SparkSession, database: str, tables: Iterable[str]) -> list[str]:
    """Empty the tables and all their dependants; returns what was emptied.  Ids are
    assigned by rank on every load, so there is no sequence to restart."""
    emptied = dependants(tables)
    for t in emptied:
        name = f"`{database}`.`{t}`"
        # External tables refuse TRUNCATE; an empty overwrite has the same effect.
        spark.createDataFrame([], spark.table(name).schema).write.insertInto(name, overwrite=True)
    return emptied
