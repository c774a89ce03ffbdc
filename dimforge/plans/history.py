"""Every version of a customer's details as deliveries change them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.keys import first_row_per_key
from dimforge.plans.dimensions import CUSTOMER_ATTRS, PET_KEY
from dimforge.sources.files import latest_load, new_load

DETAILS = CUSTOMER_ATTRS + PET_KEY


def customer_details(typed: DataFrame, since: str | None = None) -> DataFrame:
    """Customers' details in typed rows, valid from the column ``since`` (NULL: from the start).
    Without a pet type the other pet details count for nothing."""
    pet = [F.when(F.col("customer_pet_type").isNotNull(), F.col(f"customer_{c}")).alias(c) for c in PET_KEY]
    start = F.col(since) if since else F.lit(None)
    return typed.where(F.col("sale_customer_id").isNotNull()).select(
        F.col("sale_customer_id").alias("customer_src_id"), start.cast("timestamp").alias("valid_from"),
        *[F.col(f"customer_{c}").alias(c) for c in CUSTOMER_ATTRS], *pet)


def versions(details: DataFrame) -> DataFrame:
    """Number the versions of each customer: one starts whenever the details differ from those
    before.  Of several details from one instant the first in order counts.  That leaves at most
    one row per customer and arrival before the window, however many sales a customer has."""
    states = first_row_per_key(details, ["customer_src_id", "valid_from"], DETAILS)
    order = Window.partitionBy("customer_src_id").orderBy(F.col("valid_from").asc_nulls_first())
    now = F.struct(*DETAILS)
    changed = states.withColumn("_new", F.lag(F.lit(True)).over(order).isNull()
                                | ~F.lag(now).over(order).eqNullSafe(now)).where("_new")
    return changed.select(
        "customer_src_id", F.row_number().over(order).alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), *DETAILS)


def update_history(spark: SparkSession, folder: str, details: DataFrame) -> DataFrame:
    """Bring the history table below ``folder`` up to date and return it.  Details seen before
    repeat versions that are there, so they add none.  The new state is written beside the old
    one, which stays readable."""
    last = latest_load(spark, folder)
    if last:
        details = details.unionByName(spark.read.parquet(last).select(*details.columns))
    target = new_load(folder)
    versions(details).write.parquet(target)
    return spark.read.parquet(target)


def as_of_sale(sales: DataFrame, history: DataFrame) -> DataFrame:
    """``sales`` (sale_date, customer_src_id and more) with the version of the customer's details that
    was known on the day of sale, or the first one for customers who appeared later.

    The version is looked up once per customer and day: both are put in one order per customer,
    where each day takes the last version before its end.  Sales then join by customer and day, so
    neither all pairs of sales and versions are formed nor does one customer's every sale meet in one task."""
    days = sales.select("customer_src_id", "sale_date").dropna().distinct().select(
        "customer_src_id", "sale_date", F.date_add("sale_date", 1).cast("timestamp").alias("at"),
        F.lit(None).cast("int").alias("version"))
    starts = history.select("customer_src_id", F.lit(None).cast("date").alias("sale_date"), F.col("valid_from").alias("at"), "version")
    # A version that starts at the very end of a day does not count for it, so days come first.
    order = Window.partitionBy("customer_src_id").orderBy(F.col("at").asc_nulls_first(), F.col("sale_date").isNull(), "version")
    known = days.unionByName(starts).withColumn("version", F.coalesce(
        "version", F.last("version", ignorenulls=True).over(order), F.lit(1))).where(F.col("sale_date").isNotNull()).drop("at")
    details = known.join(history.select("customer_src_id", "version", *DETAILS), ["customer_src_id", "version"])
    return sales.join(details, ["customer_src_id", "sale_date"], "left")
