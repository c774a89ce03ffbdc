"""Constraint checks over stored tables.

Parquet tables enforce no keys, so these jobs find violations instead: NULL or
repeated primary keys, repeated natural keys (a key with a NULL part is exempt),
NULLs in mandatory columns and references without a parent.  Each check
aggregates before it joins, so only distinct values cross the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.model import FOREIGN_KEYS, NATURAL_KEYS, NOT_NULL_COLUMNS, PRIMARY_KEYS


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_column, key_value, occurrences) for NULL or repeated keys."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.where(F.col(key).isNull() | (F.col("occurrences") > 1))
    return bad.select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
        F.col(key).cast(T.StringType()).alias("key_value"), "occurrences")


def _key_text(c: str, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast(T.StringType())


def unique_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """(table_name, key_value, occurrences) for natural keys held by more than one row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    complete = df.dropna(subset=list(keys))
    counts = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.where(F.col("occurrences") > 1)
    return bad.select(
        F.lit(table).alias("table_name"),
        F.concat_ws("|", *[_key_text(k, types[k]) for k in keys]).alias("key_value"),
        "occurrences")


def not_null_violations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for mandatory columns holding NULLs."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns
    ])).alias("s"))
    return stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_rows").where(
        F.col("null_rows") > 0)


def foreign_key_violations(child: DataFrame, table: str, column: str,
                           parent: DataFrame, parent_key: str) -> DataFrame:
    """(table_name, column_name, missing_value, child_rows) for unresolved references."""
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("child_rows"))
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    missing = values.join(keys, values[column] == keys["_pk"], "left_anti")
    return missing.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(column).cast(T.LongType()).alias("missing_value"), "child_rows")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([primary_key_violations(tables[t], t, k) for t, k in PRIMARY_KEYS.items()])


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([unique_violations(tables[t], t, k) for t, k in NATURAL_KEYS.items()])


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL_COLUMNS:
        by_table.setdefault(t, []).append(c)
    return _union([not_null_violations(tables[t], t, cols) for t, cols in by_table.items()])


def check_foreign_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([foreign_key_violations(tables[c], c, col, tables[p], pk)
                   for c, col, p, pk in FOREIGN_KEYS])


def violation_counts(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """By kind of constraint, (table_name, columns, violations) of each constraint broken."""
    columns = F.create_map(*[x for t, k in NATURAL_KEYS.items() for x in (F.lit(t), F.lit(",".join(k)))])
    return {
        "primary": check_primary_key(tables).groupBy("table_name", F.col("key_column").alias("columns")).agg(
            F.sum("occurrences").alias("violations")),
        "unique": check_unique(tables).groupBy("table_name").agg(F.sum("occurrences").alias("violations")).select(
            "table_name", columns[F.col("table_name")].alias("columns"), "violations"),
        "not_null": check_not_null(tables).select(
            "table_name", F.col("column_name").alias("columns"), F.col("null_rows").alias("violations")),
        "foreign": check_foreign_key(tables).groupBy("table_name", F.col("column_name").alias("columns")).agg(
            F.sum("child_rows").alias("violations")),
    }


def audit_counts(tables: Mapping[str, DataFrame]) -> list[Row]:
    """One row per constraint (kind, table_name, columns, violations): 9 primary keys, 8
    natural keys, 12 mandatory columns and 8 references, 37 rows.  Violations are counted in
    Spark, by one job per kind of constraint, all at once."""
    from concurrent.futures import ThreadPoolExecutor

    counts = violation_counts(tables)
    with ThreadPoolExecutor(max_workers=len(counts)) as pool:
        found = {kind: pool.submit(df.collect) for kind, df in counts.items()}
        totals = {(kind, r.table_name, r.columns): r.violations for kind, f in found.items() for r in f.result()}
    return [Row(kind=k, table_name=t, columns=c, violations=totals.get((k, t, c), 0))
            for k, t, c in constraint_catalog()]


def constraint_catalog() -> list[tuple[str, str, str]]:
    return ([("primary", t, k) for t, k in PRIMARY_KEYS.items()]
            + [("unique", t, ",".join(k)) for t, k in NATURAL_KEYS.items()]
            + [("not_null", t, c) for t, c in NOT_NULL_COLUMNS]
            + [("foreign", c, col) for c, col, _, _ in FOREIGN_KEYS])
