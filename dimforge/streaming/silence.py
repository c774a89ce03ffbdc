"""Alerts on senders that stop sending deliveries while others go on.

The clock is the latest arrival so far from anyone.  One row per sender is carried from batch to
batch: its last delivery, how many it has sent and whether its silence was reported.  Alerts and
these rows are written to a folder per batch.  A batch repeated after a stop starts from the
rows of the batch before and writes its own folder again, so no alert is lost or repeated.

Arrivals count to the microsecond, which event-time timers (milliseconds) would not allow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.sources.files import exists
from dimforge.streaming.deliveries import delivery_stream

SENDERS_SCHEMA = "sender string, arrived_at timestamp, deliveries bigint, reported boolean"
ALERTS_SCHEMA = "sender string, last_arrival timestamp, alert_at timestamp, deliveries bigint"


def take_up(known: DataFrame, files: DataFrame, allowed: dt.timedelta) -> tuple[DataFrame, DataFrame]:
    """Alerts due once the given deliveries have arrived, and the senders' new state.  ``known`` is
    their state before.  Deliveries of one sender at the same instant count as one arrival."""
    arrivals = files.select("sender", "arrived_at", F.lit(1).cast("bigint").alias("deliveries"), F.lit(False).alias("reported"))
    order = Window.partitionBy("sender").orderBy("arrived_at")
    line = known.unionByName(arrivals).groupBy("sender", "arrived_at").agg(
        F.sum("deliveries").alias("deliveries"), F.max("reported").alias("reported")).select(
        "sender", "arrived_at", F.sum("deliveries").over(order).alias("deliveries"), "reported",
        F.lead("arrived_at").over(order).alias("next"))
    clock = known.select("arrived_at").union(files.select("arrived_at")).agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    alert_at = F.col("arrived_at") + F.lit(allowed)
    silent = F.coalesce(F.col("next"), F.timestamp_micros(F.lit(clock))) > alert_at
    alerts = line.where(silent & ~F.col("reported")).select(
        "sender", F.col("arrived_at").alias("last_arrival"), alert_at.alias("alert_at"), "deliveries")
    return alerts, line.where(F.col("next").isNull()).select(
        "sender", "arrived_at", "deliveries", (F.col("reported") | silent).alias("reported"))


def watch(spark: SparkSession, manifest_dir: str, out_root: str, checkpoint_dir: str,
          allowed: dt.timedelta = dt.timedelta(days=7), files_per_trigger: int = 1) -> None:
    """Take up every delivery that has arrived, in order, then stop; rerun to go on from there."""

    def run(files: DataFrame, batch_id: int) -> None:
        before = f"{out_root}/senders/batch_id={batch_id - 1}"
        known = spark.read.schema(SENDERS_SCHEMA).parquet(before) if batch_id else spark.createDataFrame([], SENDERS_SCHEMA)
        alerts, senders = take_up(known, files, allowed)
        alerts.write.mode("overwrite").parquet(f"{out_root}/alerts/batch_id={batch_id}")
        senders.write.mode("overwrite").parquet(f"{out_root}/senders/batch_id={batch_id}")

    delivery_stream(spark, manifest_dir, files_per_trigger).writeStream.foreachBatch(run).option(
        "checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per silence so far: the last delivery before it, when it was due to be reported and
    how many deliveries the sender had sent by then."""
    if not exists(spark, f"{out_root}/alerts"):
        return spark.createDataFrame([], ALERTS_SCHEMA)
    return spark.read.schema(ALERTS_SCHEMA).parquet(f"{out_root}/alerts").select("sender", "last_arrival", "alert_at", "deliveries")
