"""A new warehouse version in preparation.

A draft starts as the current version and is changed step by step: rows of deliveries are
added or taken out, segments are joined.  Every step writes new folders and touches none that a
published version uses; readers see nothing of it until ``publish`` writes the commit record.

Rows keep where they came from: a sale its delivery and record, a dimension row whether a
delivery brought it.  Sales of a delivery taken out stay stored but hidden until the next
compaction, so taking one out never rewrites the sales.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import sort_nulls_last
from dimforge.model import LOAD_WAVES, NATURAL_KEYS, PRIMARY_KEYS, TABLES, TYPED_SCHEMA
from dimforge.operators.frames import load_timestamp
from dimforge.operators.keys import checkpoint, dense_ids, insert_if_absent
from dimforge.plans import dimensions as dims
from dimforge.plans.facts import FACT_ORDER, fact_rows
from dimforge.plans.warehouse import (
    FACT_LAYOUT_KEYS, commit, current_version, merge_log, new_version, read_delivered, read_segments, run_concurrently,
    version_record, write_fact_layout,
)

DELIVERED = ["delivery_id", "record_no", *TYPED_SCHEMA.fieldNames()]


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def _turn(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c == "turn"]


class Draft:
    def __init__(self, spark: SparkSession, root: str, loaded_at: dt.datetime | None = None):
        self.spark, self.root = spark, root
        self.loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.parent = current_version(spark, root)
        record = version_record(spark, root, self.parent)
        self.rows = {t.table_name: int(t.rows) for t in record.tables}
        self.rows_before = dict(self.rows)
        self.paths = {t.table_name: list(t.paths) for t in record.tables}
        self.log = merge_log(record)
        self.version = new_version()
        self.folder = f"{root}/versions/{self.version}"

    def table(self, name: str) -> DataFrame:
        return read_segments(self.spark, name, self.paths[name], self.log.hidden)

    def counted(self) -> list[int]:
        """Ids of the deliveries whose rows count."""
        return [d[0] for d in self.log.deliveries.values() if d[3]]

    def _candidates(self, name: str, typed: DataFrame) -> DataFrame:
        """One row per natural key found in typed rows, its references resolved.  Where the rows
        have a ``turn``, it comes from those with the first turn."""
        turn = _turn(typed)
        if name == "dim_customer":
            return dims.resolve_customer_pet(dims.customer_candidates(typed, turn), self.table("dim_pet"), turn)
        if name == "dim_product":
            return dims.resolve_product_links(dims.product_candidates(typed, turn), self.table("dim_pet_category"),
                                              self.table("dim_supplier"), turn)
        return {"dim_date": dims.dim_date, "dim_pet_category": dims.pet_category_candidates,
                "dim_supplier": dims.supplier_candidates, "dim_store": dims.store_candidates,
                "dim_pet": dims.pet_candidates, "dim_seller": dims.seller_candidates}[name](typed, turn)

    def _write(self, name: str, rows: DataFrame, folder: str) -> tuple[int, list[str]]:
        """Number of rows written and their segment, none for no rows."""
        rows.write.mode("errorifexists").parquet(folder)
        n = self.spark.read.schema(rows.schema).parquet(folder).count()
        return n, [folder] if n else []

    # Adding rows

    def add(self, typed: DataFrame, in_turn: list[int] | None = None) -> None:
        """Add typed rows with ``delivery_id`` and ``record_no``: one sale each, and one row for
        every natural key not stored yet.

        With ``in_turn``, the deliveries in order, every table gets the same rows, ids and segments
        as from adding them one after another, but all are worked out together."""
        folder = f"{self.folder}/delivered"
        typed.select(*DELIVERED).write.mode("errorifexists").parquet(folder)
        self.log.delivered.append(folder)
        typed = read_delivered(self.spark, [folder])
        if in_turn:
            turns = self.spark.createDataFrame(list(enumerate(in_turn)), "turn int, delivery_id bigint")
            typed = typed.join(turns, "delivery_id")
        for wave in LOAD_WAVES[:-1]:
            run_concurrently({name: partial(self._insert, name, typed) for name in wave})
        self._append_sales(typed)

    def _insert(self, name: str, typed: DataFrame) -> None:
        stored, candidates, turn = self.table(name), self._candidates(name, typed), _turn(typed)
        if name == "dim_date":
            new = candidates.join(stored.select("date"), "date", "left_anti")
        else:
            new = insert_if_absent(stored, candidates, NATURAL_KEYS[name], PRIMARY_KEYS[name],
                                   order=[*turn, *NATURAL_KEYS[name]])
        new = new.withColumn("delivered", F.lit(True)).select(*stored.columns, *turn)
        if turn:
            new.write.mode("errorifexists").partitionBy(*turn).parquet(f"{self.folder}/{name}")
            n, segments = self._turns(f"{self.folder}/{name}")
        else:
            n, segments = self._write(name, new, f"{self.folder}/{name}")
        self.rows[name] += n
        self.paths[name] += segments

    def _turns(self, folder: str) -> tuple[int, list[str]]:
        """Number of rows in a folder written by turn, and its segments, one per turn."""
        sizes = self.spark.read.schema("turn int").option("basePath", folder).parquet(folder).groupBy("turn").count()
        found = sorted(map(tuple, sizes.collect()))
        return sum(n for _, n in found), [f"{folder}/turn={t}" for t, _ in found]

    def _append_sales(self, typed: DataFrame) -> None:
        turn = _turn(typed)
        rows = fact_rows(typed, self.table("dim_customer"), self.table("dim_seller"), self.table("dim_product"),
                         self.table("dim_store"), carry=("delivery_id", "record_no", *turn))
        sales = load_timestamp(dense_ids(rows, [*turn, *FACT_ORDER], "sale_id", start=self.log.last_sale_id + 1), self.loaded_at)
        folder = f"{self.folder}/fact_sales"
        written = write_fact_layout(sales, folder, by=turn)
        n, segments = self._turns(folder) if turn else (written.count(), [folder])
        self.rows["fact_sales"] += n
        self.log.last_sale_id += n
        self.paths["fact_sales"] += segments if n else []

    # Taking deliveries out

    def take_out(self, ids: list[int]) -> None:
        """Take out all that the given deliveries brought.  A dimension row they share with other
        deliveries keeps its id and is built anew from the rows of those; one that nothing else
        brought goes.  Rows of the last refresh stay as they are."""
        gone = [i for i in ids if i in self.counted()]
        if not gone:
            return
        delivered = read_delivered(self.spark, self.log.delivered)
        self.log.deliveries |= {i: (*self.log.deliveries[i][:3], False) for i in gone}
        out = delivered.where(F.col("delivery_id").isin(gone))
        # A join, since the list grows with every delivery ever merged.
        counted = self.spark.createDataFrame([(i,) for i in self.counted()], "delivery_id bigint")
        rest = delivered.join(counted, "delivery_id", "left_semi")
        for wave in LOAD_WAVES[:-1]:
            run_concurrently({name: partial(self._withdraw, name, out, rest) for name in wave})
        self.rows["fact_sales"] -= self.table("fact_sales").where(F.col("delivery_id").isin(gone)).count()
        self.log.hidden += gone

    def _withdraw(self, name: str, out: DataFrame, rest: DataFrame) -> None:
        stored, keys, id_col = self.table(name), NATURAL_KEYS[name], PRIMARY_KEYS[name]
        # References of rows taken out do not matter, only their keys.
        left = self._candidates(name, out).select(*keys)
        brought = stored.where("delivered")
        touched = checkpoint(brought.join(left, _same(brought, left, keys), "left_semi").select(
            F.col(id_col).alias("_id"), *[F.col(k).alias(f"_{k}") for k in keys]))
        if touched.isEmpty():
            return
        found = self._candidates(name, rest).drop(id_col)
        match = reduce(Column.__and__, [found[k].eqNullSafe(touched[f"_{k}"]) for k in keys])
        rebuilt = found.join(touched, match).withColumn(id_col, F.col("_id").cast(stored.schema[id_col].dataType))
        kept = stored.join(touched, stored[id_col] == touched["_id"], "left_anti")
        rows = kept.unionByName(rebuilt.withColumn("delivered", F.lit(True)).select(*stored.columns))
        self.rows[name], self.paths[name] = self._write(name, rows, f"{self.folder}/{name}-kept")

    # Joining segments

    def compact(self) -> None:
        """Store each table as one segment with the rows it has, hidden sales left out."""
        names = [t for t in TABLES if len(self.paths[t]) > 1 or (t == "fact_sales" and self.log.hidden)]
        if names:
            run_concurrently({name: partial(self._join_segments, name) for name in names})
        self.log.hidden = []

    def _join_segments(self, name: str) -> None:
        rows, folder = self.table(name), f"{self.folder}/{name}-compact"
        if name == "fact_sales":
            write_fact_layout(rows.repartitionByRange(*sort_nulls_last([F.col(k) for k in FACT_LAYOUT_KEYS])), folder)
        else:
            rows.repartitionByRange(PRIMARY_KEYS[name]).sortWithinPartitions(PRIMARY_KEYS[name]).write.mode(
                "errorifexists").parquet(folder)
        self.paths[name] = [folder] if self.rows[name] else []

    def publish(self) -> None:
        commit(self.spark, self.root, self.version, {t: (self.rows[t], self.paths[t]) for t in TABLES},
               self.loaded_at, self.log, parent=self.parent)
