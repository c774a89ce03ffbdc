"""Sales sorted by each key that people look them up by.

The fact table is sorted by date first, so the sales of one customer, seller, product or store
are spread over all of it.  As a database keeps an index per foreign key, this keeps a copy of
the narrow fact table per key, sorted by it: a lookup then reads the few row groups whose range
of keys holds the value wanted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.model import WAREHOUSE_SCHEMAS
from dimforge.plans.warehouse import Published, run_concurrently
from dimforge.sources.files import latest_load, new_load

KEYS = ["customer_id", "seller_id", "product_id", "store_id"]
ROW_GROUP_BYTES = 8 << 20  # small, so that a lookup reads little


def _folder(published: Published, key: str) -> str:
    return f"{published.root}/lookups/{published.version}/{key}"


def write_lookups(spark: SparkSession, published: Published, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write the sorted copies of a published version that do not exist yet.  Sales without a
    value for a key can't be looked up by it and are left out of its copy."""
    def write(key: str) -> None:
        order = [key, "sale_date_key", "sale_id"]
        published.tables["fact_sales"].where(F.col(key).isNotNull()).repartitionByRange(*order).sortWithinPartitions(
            *order).write.option("parquet.block.size", row_group_bytes).parquet(new_load(_folder(published, key)))

    missing = {key: partial(write, key) for key in KEYS if latest_load(spark, _folder(published, key)) is None}
    if missing:
        run_concurrently(missing)


def sales_with(spark: SparkSession, published: Published, key: str, value: int) -> DataFrame:
    """The sales of one customer, seller, product or store."""
    folder = latest_load(spark, _folder(published, key))
    if folder is None:
        raise FileNotFoundError(f"write_lookups has not run for version {published.version}")
    return spark.read.schema(WAREHOUSE_SCHEMAS["fact_sales"]).parquet(folder).where(F.col(key) == value)
