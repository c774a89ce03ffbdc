"""Loading sales that typing rejected.

A record with an unreadable value is a sale all the same.  Here such records are merged with
every failing value taken as NULL, while the original text of those values is kept beside the
warehouse for someone to correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.model import STAGING_COLUMNS, WAREHOUSE_SCHEMAS
from dimforge.plans.draft import Draft
from dimforge.plans.drift import sales_by_natural_keys
from dimforge.plans.landing_loads import has_failing_value
from dimforge.plans.typed import CHECKED_COLUMNS, type_lenient, value_fails

RECORD = ["delivery_id", "record_no"]
UNREADABLE_SCHEMA = ("delivery_id bigint, record_no bigint, file_name string, "
                     "unreadable array<struct<column:string,raw_value:string>>")


def recover_rejected(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Merge the rejected ones among raw staging rows (with delivery_id, file_name and record_no)
    of merged deliveries, and return one row per sale recovered so far.  Records recovered
    before are skipped, so running it again adds nothing."""
    draft = Draft(spark, root)
    rejected = rows.where(has_failing_value() & F.col("delivery_id").isin(draft.counted()))
    if draft.log.recovered:
        rejected = rejected.join(unreadable_values(spark, draft.log.recovered), RECORD, "left_anti")
    texts = F.array(*[F.when(value_fails(c), F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")))
                      for c in CHECKED_COLUMNS])
    folder = f"{draft.folder}/unreadable"
    rejected.select(*RECORD, "file_name", F.array_compact(texts).alias("unreadable")).write.parquet(folder)
    if not unreadable_values(spark, [folder]).isEmpty():
        readable = rejected.select(*RECORD, *[
            F.when(~value_fails(c), F.col(c)).alias(c) if c in CHECKED_COLUMNS else c for c in STAGING_COLUMNS])
        draft.add(type_lenient(readable, keep=tuple(RECORD)))
        draft.log.recovered.append(folder)
        draft.publish()
    return recovered_sales(draft)


def unreadable_values(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Recovered records with the original text of their unreadable values."""
    return spark.read.schema(UNREADABLE_SCHEMA).parquet(*folders)


def recovered_sales(draft: Draft) -> DataFrame:
    """One row per recovered sale with the natural keys of the dimension rows it refers to."""
    tables = {t: draft.table(t) for t in WAREHOUSE_SCHEMAS}
    if draft.log.recovered:
        records = unreadable_values(draft.spark, draft.log.recovered).select(*RECORD, "file_name")
    else:
        records = draft.spark.createDataFrame([], "delivery_id bigint, record_no bigint, file_name string")
    tables["fact_sales"] = tables["fact_sales"].join(records, RECORD)
    return sales_by_natural_keys(tables, keep=("file_name", "record_no", "sale_id", "loaded_at")).select(
        "file_name", "record_no", "sale_id", "sale_date", "customer_src_id", "seller_src_id", "product_src_id",
        "store_key", "quantity", "unit_price", "total_price", "source_row_id", "loaded_at")
