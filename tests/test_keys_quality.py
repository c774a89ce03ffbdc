"""Key management and constraint checks on small hand-made tables with NULLs,
repeats and ties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dimforge.operators import quality
from dimforge.operators.keys import dense_ids, first_row_per_key, insert_if_absent
from dimforge.plans.warehouse import AuditFailed, read_current, refresh
from dimforge.sources.staging import read_staging


def test_dense_ids_equal_a_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3, 7, 7, 7]), rnd.choice([None, "a", "b", "B", ""]), i % 5)
            for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, v int")
    got = dense_ids(df.repartition(13), ["k", "s", "v"], "id").collect()
    expected = sorted(rows, key=lambda t: ((t[0] is None, t[0] or 0), (t[1] is None, t[1] or ""), t[2]))
    assert sorted(r.id for r in got) == list(range(1, 501))
    by_id = sorted(got, key=lambda r: r.id)
    assert [(r.k, r.s, r.v) for r in by_id] == expected


def test_first_row_per_key_takes_whole_smallest_row(spark):
    rows = [(1, None, "z"), (1, "b", None), (1, "b", "a"), (2, None, None), (2, None, "x"), (None, "q", "q")]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    got = {r.k: (r.a, r.b) for r in first_row_per_key(df, ["k"], ["a", "b"]).collect()}
    assert got == {1: ("b", "a"), 2: (None, "x"), None: ("q", "q")}


def test_insert_if_absent_is_null_safe_and_idempotent(spark):
    stored = spark.createDataFrame([(1, "cat", None), (2, "dog", "Rex")], "pet_id long, t string, n string")
    new = spark.createDataFrame([("cat", None), ("cat", "Tom"), ("ant", None)], "t string, n string")
    added = insert_if_absent(stored, new, ["t", "n"], "pet_id")
    got = sorted((r.pet_id, r.t, r.n) for r in added.collect())
    assert got == [(3, "ant", None), (4, "cat", "Tom")]
    merged = stored.unionByName(added.select(*stored.columns))
    assert insert_if_absent(merged, new, ["t", "n"], "pet_id").count() == 0


def test_checks_find_seeded_violations(spark):
    dims = {
        "dim_date": spark.createDataFrame([(20210101, dt.date(2021, 1, 1), 2021, 1, 1, 1),
                                           (20210101, dt.date(2021, 1, 1), None, 1, 1, 1)],
                                          "date_key int, date date, year smallint, month smallint, day smallint, quarter smallint"),
        "dim_pet": spark.createDataFrame([(1, "cat", None, None), (2, "cat", None, None)],
                                         "pet_id long, pet_type string, pet_name string, pet_breed string"),
    }
    pk = quality.primary_key_violations(dims["dim_date"], "dim_date", "date_key").collect()
    assert [(r.key_value, r.occurrences) for r in pk] == [("20210101", 2)]
    uq = quality.unique_violations(dims["dim_date"], "dim_date", ["date"]).collect()
    assert [(r.key_value, r.occurrences) for r in uq] == [("2021-01-01", 2)]
    # A repeated pet key containing NULL is exempt.
    assert quality.unique_violations(dims["dim_pet"], "dim_pet", ["pet_type", "pet_name", "pet_breed"]).count() == 0
    nn = quality.not_null_violations(dims["dim_date"], "dim_date", ["date", "year"]).collect()
    assert [(r.column_name, r.null_rows) for r in nn] == [("year", 1)]
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "pet_id long")
    fk = quality.foreign_key_violations(child, "dim_customer", "pet_id", dims["dim_pet"], "pet_id").collect()
    assert [(r.missing_value, r.child_rows) for r in fk] == [(9, 2)]


def test_failed_refresh_leaves_previous_version(spark, data_dir, tmp_path):
    staging = read_staging(spark, str(data_dir / "sf0.001" / "sale_rows.parquet"))
    root = str(tmp_path / "wh")
    first = refresh(spark, staging, root, loaded_at=dt.datetime(2024, 1, 1))

    def refuse(_tables):
        raise AuditFailed("refused for the test")

    with pytest.raises(AuditFailed):
        refresh(spark, staging, root, gate=refuse)
    current = read_current(spark, root)
    assert current.version == first.version
    # A value that cannot be typed stops the load before anything is published.
    bad = staging.limit(5).withColumn("sale_quantity", F.lit("2.0"))
    with pytest.raises(Exception):
        refresh(spark, bad, root)
    assert read_current(spark, root).version == first.version
    second = refresh(spark, staging, root, loaded_at=dt.datetime(2024, 1, 2))
    assert read_current(spark, root).version == second.version
    for name, table in first.tables.items():
        a = table.drop("loaded_at") if name == "fact_sales" else table
        b = second.tables[name].drop("loaded_at") if name == "fact_sales" else second.tables[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_few_rows_are_numbered_in_few_partitions(spark):
    few = spark.range(0, 100_000, 1, 16).groupBy((F.col("id") % 10).alias("k")).count()
    numbered = dense_ids(few, ["k"], "n")
    assert numbered.rdd.getNumPartitions() <= 2
    assert [(r.n, r.k) for r in numbered.orderBy("n").collect()] == [(i + 1, i) for i in range(10)]
