"""Taking deliveries back, compaction, recovery of rejected sales, drift and customer history,
on a few rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge.model import STAGING_COLUMNS
from dimforge.operators.quality import audit_counts
from dimforge.plans.history import customer_details, update_history
from dimforge.plans.reports import store_daily_sales
from dimforge.plans.typed import type_strict
from dimforge.plans.warehouse import  refresh
from dimforge.sources.staging import staged_literal_rows


def sale(customer, name, date="1/2/2021", store="A", quantity="1", **more):
    values = {"id": "1", "sale_customer_id": customer, "customer_first_name": name, "customer_pet_type": "cat",
              "customer_pet_name": name, "sale_date": date, "store_name": store, "sale_quantity": quantity,
              "sale_total_price": "2.50", "product_price": "2.50", "sale_product_id": customer, "sale_seller_id": "1",
              "supplier_name": f"S{customer}", "pet_category": f"C{customer}"} | more
    return [values.get(c) for c in STAGING_COLUMNS]


def delivered(spark, **deliveries):
    """Staged rows of deliveries named d1, d2 and so on."""
    rows = [(int(d[1:]), d, n, *row) for d in deliveries for n, row in enumerate(deliveries[d], 1)]
    columns = ", ".join(f"{c} string" for c in STAGING_COLUMNS)
    return spark.createDataFrame(rows, f"delivery_id bigint, file_name string, record_no bigint, {columns}")


def typed(rows):
    return type_strict(rows, keep=("delivery_id", "record_no"))


def offer(spark, *deliveries):
    return spark.createDataFrame([(i, f, dt.datetime(2024, 1, i)) for i, f in deliveries],
                                 "delivery_id bigint, file_name string, arrived_at timestamp")


BASE = [sale("1", "Ann"), sale("1", "Ann"), sale(None, None)]
FIRST = [sale("2", "Cy", store="B"), sale("1", "Zoe")]
SECOND = [sale("2", "Bo", date="1/1/2022"), sale("3", "Di", store="B", date="5/5/2022")]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("upkeep"))
    refresh(spark, staged_literal_rows(spark, BASE), root)
    return root


def test_customer_history_adds_a_version_per_change(spark, scratch):
    day = lambda n: dt.datetime(2024, 1, n)
    start = customer_details(type_strict(staged_literal_rows(spark, [sale("1", "Bob"), sale("1", "Ann"), sale(None, "X")])))
    later = typed(delivered(spark, d2=[sale("1", "Ann")], d3=[sale("1", "Eve"), sale("2", "Cy")], d4=[sale("1", "Ann")]))
    later = customer_details(later.withColumn("at", F.make_timestamp(
        F.lit(2024), F.lit(1), F.col("delivery_id").cast("int"), F.lit(0), F.lit(0), F.lit(0))), since="at")
    want = [(1, 1, None, day(3), "Ann"), (1, 2, day(3), day(4), "Eve"), (1, 3, day(4), None, "Ann"),
            (2, 1, day(3), None, "Cy")]
    for _ in range(2):  # the second time nothing is new
        got = update_history(spark, scratch, start.unionByName(later))
        columns = ["customer_src_id", "version", "valid_from", "valid_to", "first_name"]
        assert [tuple(r) for r in got.select(columns).orderBy("customer_src_id", "version").collect()] == want
