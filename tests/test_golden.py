"""A six-row staging batch whose warehouse is worked out by hand.  Row 6 is an exact
copy of row 5; values cover NULL versus '', zero-padded ids, conflicting attributes
for one key, rounding ties and a pet key containing NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dimforge.model import STAGING_COLUMNS
from dimforge.plans import reports
from dimforge.plans.warehouse import read_current, refresh
from dimforge.sources.staging import staged_literal_rows

E = ""
ROWS = {
    "id": ["1", "1", "2", E, "4", "4"],
    "sale_date": ["5/4/2021", "05/04/2021", "12/31/2021", E, "2/29/2020", "2/29/2020"],
    "sale_customer_id": ["1", "01", "2", E, "3", "3"],
    "customer_first_name": ["Bob", "Ann", "Cy", None, "Di", "Di"],
    "customer_pet_type": ["cat", "cat", None, None, "dog", "dog"],
    "customer_pet_name": [None, E, "Rex", None, "Rex", "Rex"],
    "sale_seller_id": ["1", "1", "2", E, "2", "2"],
    "sale_product_id": ["1", "1", "2", E, "3", "3"],
    "product_category": ["Toy", "Food", "Cage", "Toy", E, E],
    "product_price": ["10.00", "12.50", "3", None, "1.00", "1.00"],
    "sale_total_price": ["20.005", "5.005", E, "7.00", "1.00", "1.00"],
    "pet_category": ["Cats", "Dogs", None, None, "Cats", "Cats"],
    "store_name": ["A", "A", "B", E, "B", "B"],
    "store_state": [None, E, None, None, None, None],
    "store_phone": ["2", "1", None, None, None, None],
    "supplier_name": ["S", "S", E, None, "T", "T"],
    "supplier_contact": ["Zed", "Amy", "Kim", None, None, None],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    rows = [[ROWS.get(c, [None] * 6)[i] for c in STAGING_COLUMNS] for i in range(6)]
    staging = staged_literal_rows(spark, rows)
    root = str(tmp_path_factory.mktemp("golden"))
    refresh(spark, staging, root, loaded_at=dt.datetime(2024, 1, 1))
    return staging, read_current(spark, root).tables


def test_dimensions(warehouse):
    _, t = warehouse
    dates = sorted((r.date_key, r.quarter) for r in t["dim_date"].collect())
    assert dates == [(20200229, 1), (20210504, 2), (20211231, 4)]
    pets = sorted((r.pet_id, r.pet_type, r.pet_name, r.pet_breed) for r in t["dim_pet"].collect())
    assert pets == [(1, "cat", None, None), (2, "dog", "Rex", None)]
    cust = sorted((r.customer_id, r.customer_src_id, r.first_name, r.pet_id) for r in t["dim_customer"].collect())
    assert cust == [(1, 1, "Ann", 1), (2, 2, "Cy", None), (3, 3, "Di", 2)]
    assert sorted(r.seller_src_id for r in t["dim_seller"].collect()) == [1, 2]
    assert sorted((r.pet_category_id, r.name) for r in t["dim_pet_category"].collect()) == [(1, "Cats"), (2, "Dogs")]
    assert sorted((r.name, r.contact) for r in t["dim_supplier"].collect()) == [("S", "Amy"), ("T", None)]
    assert sorted((r.name, r.phone) for r in t["dim_store"].collect()) == [("A", "1"), ("B", None)]
    cats = {r.pet_category_id: r.name for r in t["dim_pet_category"].collect()}
    sups = {r.supplier_id: r.name for r in t["dim_supplier"].collect()}
    prods = sorted((r.product_id, r.category, r.price, cats.get(r.pet_category_id), sups.get(r.supplier_id))
                   for r in t["dim_product"].collect())
    assert prods == [(1, "Food", Decimal("12.50"), "Dogs", "S"), (2, "Cage", Decimal("3.00"), None, None),
                     (3, None, Decimal("1.00"), "Cats", "T")]


def test_fact_keeps_every_row(warehouse):
    _, t = warehouse
    facts = t["fact_sales"].collect()
    assert len(facts) == 6
    assert sorted(r.sale_id for r in facts) == [1, 2, 3, 4, 5, 6]
    first = [r for r in facts if r.unit_price == Decimal("10.00")]
    assert len(first) == 1 and first[0].total_price == Decimal("20.01")
    assert {r.loaded_at for r in facts} == {dt.datetime(2024, 1, 1)}


def test_reports(warehouse):
    staging, t = warehouse
    assert tuple(reports.missing_key_report(t).first()) == (1, 1, 1, 1, 1)
    top = [tuple(r) for r in reports.top_categories_by_revenue(t).collect()]
    assert top == [("Food", Decimal("25.02")), (None, Decimal("2.00")), ("Cage", None)]
    assert tuple(reports.source_cardinalities(staging).first()) == (5, 3, 4, 3)
    dates = [tuple(r) for r in reports.source_top_sale_dates(staging).collect()]
    assert dates == [("2/29/2020", 2), ("", 1), ("05/04/2021", 1), ("12/31/2021", 1), ("5/4/2021", 1)]
    cats = [(r[0], r[1]) for r in reports.source_top_categories(staging).collect()]
    assert cats == [("Toy", Decimal("27.005")), ("Food", Decimal("5.005")), ("", Decimal("2.00")), ("Cage", None)]


def test_empty_batch_gives_empty_tables_and_null_missing_report(spark, tmp_path):
    staging = staged_literal_rows(spark, [])
    root = str(tmp_path / "empty")
    refresh(spark, staging, root, loaded_at=dt.datetime(2024, 1, 1))
    t = read_current(spark, root).tables
    assert all(t[name].count() == 0 for name in t)
    assert tuple(reports.missing_key_report(t).first()) == (None, None, None, None, None)
