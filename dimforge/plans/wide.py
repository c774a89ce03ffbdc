"""The warehouse flattened into one wide table for BI tools and exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _prefixed(dim: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """The dimension's ``keys`` as they are, all other columns named after the dimension."""
    return dim.select(*[F.col(c).alias(c if c in keys or c.startswith(prefix) else prefix + c) for c in dim.columns])


def sales_wide(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per sale with the attributes of all eight dimensions; those of a missing
    reference are NULL.  Each dimension is joined once on its id, so no sale is multiplied."""
    customers = _prefixed(tables["dim_customer"], "customer_", "pet_id").join(tables["dim_pet"], "pet_id", "left")
    products = (
        _prefixed(tables["dim_product"], "product_", "pet_category_id", "supplier_id")
        .join(_prefixed(tables["dim_pet_category"], "pet_category_"), "pet_category_id", "left")
        .join(_prefixed(tables["dim_supplier"], "supplier_"), "supplier_id", "left"))
    dates = tables["dim_date"].select(
        F.col("date_key").alias("sale_date_key"), F.col("date").alias("sale_date"),
        *[F.col(c).alias(f"sale_{c}") for c in ("year", "quarter", "month", "day")])
    wide = tables["fact_sales"].withColumnsRenamed({
        "quantity": "sale_quantity", "unit_price": "sale_unit_price", "total_price": "sale_total_price"}).drop("loaded_at")
    for dim, key in ((dates, "sale_date_key"), (customers, "customer_id"), (products, "product_id"),
                     (_prefixed(tables["dim_seller"], "seller_"), "seller_id"),
                     (_prefixed(tables["dim_store"], "store_"), "store_id")):
        wide = wide.join(dim, key, "left")
    first = ["sale_id", "sale_date", "sale_year", "sale_quarter", "sale_month", "sale_day",
             "sale_quantity", "sale_unit_price", "sale_total_price", "source_row_id"]
    ids = {"sale_date_key", "customer_id", "pet_id", "seller_id", "product_id", "pet_category_id", "supplier_id",
           "store_id"}
    blocks = ("customer_", "pet_type", "pet_name", "pet_breed", "seller_", "product_", "pet_category_", "supplier_",
              "store_")
    rest = [c for b in blocks for c in wide.columns if c.startswith(b) and c not in ids]
    return wide.select(*first, *rest)
