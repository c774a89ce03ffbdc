"""Dimension loads (date, pet category, supplier, store, pet, customer, seller, product).

Each builder takes typed staging rows and returns the dimension in its warehouse
column order.  Where several staged rows share a natural key, the row that sorts
first by the dimension's attributes (ascending, NULLs last, strings by code point)
supplies all attributes together; ids number the keys 1..n in ascending key order.

Lookups that feed an attribute (a customer's pet, a product's category and
supplier) are resolved after de-duplication, on the surviving rows only: the id of
each lookup is numbered in the same order as the natural key it replaces, so
ordering by the key gives the same survivor as ordering by the id would.

The ``*_candidates`` functions take columns to ``lead`` the order: with the turn of a delivery in
front, a key's row comes from the first delivery that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import date_key, date_parts, hash_key
from dimforge.model import STORE_KEY_FIELDS, SUPPLIER_KEY_FIELDS
from dimforge.operators.frames import filter_not_null, project_rename
from dimforge.operators.keys import checkpoint, dense_ids, first_row_per_key, left_lookup
from dimforge.plans.typed import rounded

Materialize = Callable[[DataFrame], DataFrame]


def _distinct(rows: DataFrame, lead: Sequence[str]) -> DataFrame:
    """Distinct rows but for the columns ``lead``, which keep their smallest value."""
    return rows.groupBy(*[c for c in rows.columns if c not in lead]).agg(*[F.min(c).alias(c) for c in lead]) if lead else rows.distinct()


def dim_date(typed: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
    """One row per observed sale date; not a gap-free calendar."""
    dates = _distinct(typed.where(F.col("sale_date").isNotNull()).select(F.col("sale_date").alias("date"), *lead), lead)
    return dates.select(date_key("date").alias("date_key"), "date", *date_parts("date"), *lead)


def dim_pet_category(typed: DataFrame, materialize: Materialize = checkpoint) -> DataFrame:
    return dense_ids(pet_category_candidates(typed), ["name"], "pet_category_id",
                     materialize=materialize).select("pet_category_id", "name")


SUPPLIER_ATTRS = ["name", "contact", "email", "phone", "address", "city", "country"]


def supplier_candidates(typed: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
    """One row per supplier_key with the attributes of its first row."""
    rows = typed.where(F.col("supplier_name").isNotNull()).select(
        hash_key(*SUPPLIER_KEY_FIELDS).alias("supplier_key"),
        *[F.col(f"supplier_{a}").alias(a) for a in SUPPLIER_ATTRS], *lead,
    )
    return first_row_per_key(rows, ["supplier_key"], [*lead, *SUPPLIER_ATTRS])


def dim_supplier(typed: DataFrame, materialize: Materialize = checkpoint) -> DataFrame:
    return dense_ids(supplier_candidates(typed), ["supplier_key"], "supplier_id",
                     materialize=materialize).select("supplier_id", "supplier_key", *SUPPLIER_ATTRS)


STORE_ATTRS = ["name", "location", "city", "state", "country", "phone", "email"]


def store_candidates(typed: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
    """One row per store_key with the attributes of its first row."""
    rows = typed.where(F.col("store_name").isNotNull()).select(
        hash_key(*STORE_KEY_FIELDS).alias("store_key"),
        *[F.col(f"store_{a}").alias(a) for a in STORE_ATTRS], *lead,
    )
    return first_row_per_key(rows, ["store_key"], [*lead, *STORE_ATTRS])


def dim_store(typed: DataFrame, materialize: Materialize = checkpoint) -> DataFrame:
    return dense_ids(store_candidates(typed), ["store_key"], "store_id",
                     materialize=materialize).select("store_id", "store_key", *STORE_ATTRS)


PET_KEY = ["pet_type", "pet_name", "pet_breed"]


def pet_candidates(typed: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
    """Distinct (type, name, breed) triples of buyers whose pet type is known."""
    return _distinct(typed.where(F.col("customer_pet_type").isNotNull()).select(
        F.col("customer_pet_type").alias("pet_type"),
        F.col("customer_pet_name").alias("pet_name"),
        F.col("customer_pet_breed").alias("pet_breed"), *lead,
    ), lead)


def dim_pet(typed: DataFrame, materialize: Materialize = checkpoint) -> DataFrame:
    return dense_ids(pet_candidates(typed), PET_KEY, "pet_id", materialize=materialize).select(
        "pet_id", *PET_KEY)


def pet_category_candidates(typed: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
    return _distinct(typed.where(F.col("pet_category").isNotNull()).select(
        F.col("pet_category").alias("name"), *lead), lead)


CUSTOMER_ATTRS = ["first_name", "last_name", "age", "email", "country", "postal_code"]


def customer_candidates(typed: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
    """One row per source customer id, before its pet is resolved."""
    rows = typed.where(F.col("sale_customer_id").isNotNull()).select(
        F.col("sale_customer_id").alias("customer_src_id"),
        *[F.col(f"customer_{a}").alias(a) for a in CUSTOMER_ATTRS],
        F.col("customer_pet_type").alias("pet_type"),
        F.col("customer_pet_name").alias("pet_name"),
        F.col("customer_pet_breed").alias("pet_breed"), *lead,
    )
    return first_row_per_key(rows, ["customer_src_id"], [*lead, *CUSTOMER_ATTRS, *PET_KEY])


def resolve_customer_pet(candidates: DataFrame, pets: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    linked = left_lookup(candidates, pets, [(k, k) for k in PET_KEY], "pet_id", null_safe=True)
    return linked.select("customer_src_id", *CUSTOMER_ATTRS, "pet_id", *carry)


def dim_customer(typed: DataFrame, pets: DataFrame, materialize: Materialize = checkpoint) -> DataFrame:
    linked = resolve_customer_pet(customer_candidates(typed), pets)
    return dense_ids(linked, ["customer_src_id"], "customer_id", materialize=materialize).select(
        "customer_id", "customer_src_id", *CUSTOMER_ATTRS, "pet_id")


SELLER_ATTRS = ["first_name", "last_name", "email", "country", "postal_code"]


def seller_candidates(typed: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
    rows = project_rename(filter_not_null(typed, "sale_seller_id"), {
        "seller_src_id": "sale_seller_id", **{a: f"seller_{a}" for a in SELLER_ATTRS}, **{c: c for c in lead}})
    return first_row_per_key(rows, ["seller_src_id"], [*lead, *SELLER_ATTRS])


def dim_seller(typed: DataFrame, materialize: Materialize = checkpoint) -> DataFrame:
    return dense_ids(seller_candidates(typed), ["seller_src_id"], "seller_id",
                     materialize=materialize).select("seller_id", "seller_src_id", *SELLER_ATTRS)


PRODUCT_ATTRS = [
    "name", "category", "price", "quantity", "weight", "color", "size", "brand", "material",
    "description", "rating", "reviews", "release_date", "expiry_date",
]


def product_candidates(typed: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
    """One row per source product id; ``pet_category`` and ``supplier_key`` stand in for
    the ids they resolve to (both are numbered in the same order)."""
    rows = typed.where(F.col("sale_product_id").isNotNull()).select(
        F.col("sale_product_id").alias("product_src_id"),
        F.col("product_name").alias("name"),
        F.col("product_category").alias("category"),
        rounded("product_price").alias("price"),
        F.col("product_quantity").alias("quantity"),
        rounded("product_weight").alias("weight"),
        F.col("product_color").alias("color"),
        F.col("product_size").alias("size"),
        F.col("product_brand").alias("brand"),
        F.col("product_material").alias("material"),
        F.col("product_description").alias("description"),
        rounded("product_rating").alias("rating"),
        F.col("product_reviews").alias("reviews"),
        F.col("product_release_date").alias("release_date"),
        F.col("product_expiry_date").alias("expiry_date"),
        F.col("pet_category"),
        F.when(F.col("supplier_name").isNotNull(), hash_key(*SUPPLIER_KEY_FIELDS)).alias("supplier_key"), *lead,
    )
    return first_row_per_key(rows, ["product_src_id"], [*lead, *PRODUCT_ATTRS, "pet_category", "supplier_key"])


def resolve_product_links(candidates: DataFrame, categories: DataFrame, suppliers: DataFrame,
                          carry: Sequence[str] = ()) -> DataFrame:
    with_cat = left_lookup(candidates, categories, [("pet_category", "name")], "pet_category_id")
    with_sup = left_lookup(with_cat, suppliers, [("supplier_key", "supplier_key")], "supplier_id")
    return with_sup.select("product_src_id", *PRODUCT_ATTRS, "pet_category_id", "supplier_id", *carry)


def dim_product(typed: DataFrame, categories: DataFrame, suppliers: DataFrame,
                materialize: Materialize = checkpoint) -> DataFrame:
    linked = resolve_product_links(product_candidates(typed), categories, suppliers)
    return dense_ids(linked, ["product_src_id"], "product_id", materialize=materialize).select(
        "product_id", "product_src_id", *PRODUCT_ATTRS, "pet_category_id", "supplier_id")
