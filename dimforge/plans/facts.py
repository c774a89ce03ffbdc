"""The sales fact load: one row per typed staging row, none dropped.

The date key is computed from the sale date directly (the date dimension holds
every observed sale date, so the lookup would return the same key).  The other
four keys are left lookups on narrow (natural key, id) projections of the
dimensions.  Measures come from the row itself, rounded half away from zero to
cents; the line total is copied, never recomputed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import date_key, hash_key
from dimforge.model import STORE_KEY_FIELDS
from dimforge.operators.frames import load_timestamp
from dimforge.operators.keys import checkpoint, dense_ids, left_lookup
from dimforge.plans.typed import rounded

FACT_ORDER = [
    "sale_date_key", "customer_id", "seller_id", "product_id", "store_id",
    "quantity", "unit_price", "total_price", "source_row_id",
]


def fact_rows(typed: DataFrame, customers: DataFrame, sellers: DataFrame,
              products: DataFrame, stores: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows without sale_id and load time; ``carry`` columns ride along."""
    rows = typed.select(
        *carry,
        date_key("sale_date").alias("sale_date_key"),
        "sale_customer_id", "sale_seller_id", "sale_product_id",
        F.when(F.col("store_name").isNotNull(), hash_key(*STORE_KEY_FIELDS)).alias("store_key"),
        F.col("sale_quantity").alias("quantity"),
        rounded("product_price").alias("unit_price"),
        rounded("sale_total_price").alias("total_price"),
        "source_row_id",
    )
    rows = left_lookup(rows, customers, [("sale_customer_id", "customer_src_id")], "customer_id")
    rows = left_lookup(rows, sellers, [("sale_seller_id", "seller_src_id")], "seller_id")
    rows = left_lookup(rows, products, [("sale_product_id", "product_src_id")], "product_id")
    rows = left_lookup(rows, stores, [("store_key", "store_key")], "store_id")
    return rows.select(*FACT_ORDER, *carry)


def fact_sales(typed: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame,
               stores: DataFrame, loaded_at: dt.datetime,
               materialize: Callable[[DataFrame], DataFrame] = checkpoint) -> DataFrame:
    """The fact table: sale_id numbers rows 1..n over all nine loaded columns
    (NULLs last); identical rows are interchangeable, so the numbering is
    reproducible.  ``loaded_at`` is one value for the whole refresh."""
    rows = fact_rows(typed, customers, sellers, products, stores)
    numbered = dense_ids(rows, FACT_ORDER, "sale_id", materialize=materialize)
    return load_timestamp(numbered.select("sale_id", *FACT_ORDER), loaded_at)
