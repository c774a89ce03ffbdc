"""CSV exports and the catalog helpers: a lossless round trip through files whose
names hold spaces and parentheses, strict parsing, and declared tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimforge.model import STAGING_COLUMNS
from dimforge.plans.catalog import create_warehouse, dependants, insert_select, truncate_cascade
from dimforge.sources.staging import csv_scan, load_csv_batch, read_staging, staged_literal_rows, write_csv


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ten_file_round_trip_is_lossless(spark, data_dir, tmp_path, folder):
    rows = read_staging(spark, str(data_dir / folder / "sale_rows.parquet"))
    parts = rows.withColumn("_f", F.abs(F.xxhash64(*STAGING_COLUMNS)) % 10)
    paths = []
    for i in range(10):
        path = str(tmp_path / (f"MOCK_DATA ({i}).csv" if i else "MOCK_DATA.csv"))
        write_csv(parts.where(F.col("_f") == i).drop("_f"), path)
        paths.append(path)
    back = load_csv_batch(spark, paths, str(tmp_path / "staging"))
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    # Loading again replaces the content instead of doubling it.
    assert load_csv_batch(spark, paths, str(tmp_path / "staging")).count() == rows.count()


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_empty_fields_and_quotes(spark, tmp_path):
    header = ",".join(reversed(STAGING_COLUMNS))  # header names are ignored; position binds
    body = '1,,""' + "," * 47 + '"say ""hi"", ok\nnext line"'
    got = csv_scan(spark, _write(tmp_path / "a.csv", header + "\n" + body + "\n")).first()
    assert (got.id, got.customer_first_name, got.customer_last_name) == ("1", None, "")
    assert got.supplier_country == 'say "hi", ok\nnext line'


def test_ragged_file_fails(spark, tmp_path):
    header = ",".join(STAGING_COLUMNS)
    path = _write(tmp_path / "bad.csv", header + "\n1,2,3\n")
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
        csv_scan(spark, path).collect()


def test_catalog_tables_insert_and_truncate(spark, tmp_path):
    names = create_warehouse(spark, "dimforge_test_catalog", str(tmp_path / "wh"))
    assert len(names) == 9
    dates = spark.createDataFrame([("2021-01-02",)], "d string").select(
        F.lit(20210102).alias("date_key"), F.to_date("d").alias("date"))
    insert_select(dates, "dimforge_test_catalog.dim_date")
    row = spark.table("dimforge_test_catalog.dim_date").first()
    assert row.date_key == 20210102 and row.year is None
    assert dependants(["dim_pet"]) == ["dim_pet", "dim_customer", "fact_sales"]
    emptied = truncate_cascade(spark, "dimforge_test_catalog", ["dim_date"])
    assert emptied == ["dim_date", "fact_sales"]
    assert spark.table("dimforge_test_catalog.dim_date").count() == 0


def test_exports_written_in_one_pass_read_back_by_name(spark, scratch):
    rows = staged_literal_rows(spark, [[name, "", None, 'a "b", c', *[None] * (len(STAGING_COLUMNS) - 4)] for name in "xyx"])
    write_csv(rows.withColumn("export", F.concat("id", F.lit(" (1).csv"))), f"{scratch}/out", by="export")
    for name, count in (("x", 2), ("y", 1)):
        got = csv_scan(spark, f"{scratch}/out/export={name} (1).csv").collect()
        assert [tuple(r)[:4] for r in got] == [(name, "", None, 'a "b", c')] * count


def test_exports_are_written_without_sorting_the_rows(spark, scratch):
    rows = staged_literal_rows(spark, [[str(i), *[None] * 48, ""] for i in range(60)])
    # More exports than are kept open at a time.
    write_csv(rows.withColumn("export", F.col("id").cast("int") % 20), f"{scratch}/out", by="export")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    written = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in written and "Sort" not in written
    for export in range(20):
        got = csv_scan(spark, f"{scratch}/out/export={export}").collect()
        assert sorted(int(r.id) for r in got) == [export, export + 20, export + 40]
        assert all(r.supplier_country == "" and r.sale_date is None for r in got)
