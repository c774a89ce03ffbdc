"""Jobs over ingested landing deliveries: typing with rejects set apart, per-sender
summaries, arrival counts and lateness against an arrival-time watermark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.columns import blank_to_null, lenient_date
from dimforge.model import STAGING_COLUMNS
from dimforge.plans.typed import CHECKED_COLUMNS, type_lenient, typing_failures, value_fails
from dimforge.sources import landing

KEYS = ("file_name", "record_no")
DIGEST = ["digest_1", "digest_2"]


def has_failing_value() -> Column:
    return reduce(Column.__or__, [value_fails(c) for c in CHECKED_COLUMNS])


def clean_typed_rows(rows: DataFrame, keep: tuple[str, ...] = KEYS) -> DataFrame:
    """Typed rows of the ingested records that have no failing value, with the columns ``keep``."""
    return type_lenient(rows.where(~has_failing_value()), keep=keep)


def sender_summary(status: DataFrame, rows: DataFrame) -> DataFrame:
    """Per sender: deliveries by status, loaded records and typing rejects."""
    per_status = status.groupBy("sender").agg(
        F.count(F.lit(1)).alias("deliveries"),
        *[F.count_if(F.col("status") == s).alias(s) for s in
          ("accepted", "superseded", "truncated", "malformed")],
    )
    accepted = status.where(F.col("status") == "accepted").select("file_name", "sender")
    loaded = rows.select(*KEYS).join(accepted, "file_name").groupBy("sender").agg(
        F.count(F.lit(1)).alias("loaded_records"))
    rejects = typing_failures(rows, KEYS).select(*KEYS).join(accepted, "file_name").groupBy(
        "sender").agg(F.count(F.lit(1)).alias("typing_rejects"))
    out = per_status.join(loaded, "sender", "left").join(rejects, "sender", "left")
    return out.select(
        "sender", "deliveries", "accepted", "superseded", "truncated", "malformed",
        F.coalesce("loaded_records", F.lit(0)).cast(T.LongType()).alias("loaded_records"),
        F.coalesce("typing_rejects", F.lit(0)).cast(T.LongType()).alias("typing_rejects"))


def delivery_latency(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per sender: deliveries, those holding a valid sale date, and the mean, smallest and
    largest number of hours from midnight (UTC) of a delivery's newest sale date to its
    arrival.  Every delivery counts, whatever its status; malformed records do not."""
    parsed = landing.data_records(records).where(~F.col("malformed"))
    sold = lenient_date(blank_to_null(landing.field_value(
        F.get(F.col("fields"), STAGING_COLUMNS.index("sale_date")))))
    newest = parsed.groupBy("delivery_id").agg(F.max(sold).alias("newest"))
    hours = (F.unix_micros("arrived_at") / 1e6 - F.unix_date("newest") * 86400.0) / 3600
    return files.join(newest, "delivery_id", "left").withColumn("hours", hours).groupBy("sender").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count("newest").alias("dated_deliveries"),
        F.avg("hours").alias("mean_hours"), F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"))


def _micros(c: str):
    return F.unix_micros(F.col(c))


def prior_max(per_delivery: DataFrame, value: str) -> DataFrame:
    """For each delivery, the largest ``value`` among deliveries that arrived strictly
    earlier.  Days bound the work: a running maximum over per-day maxima (one row
    per day) plus a running maximum within each day."""
    d = per_delivery.withColumn("_day", F.to_date("arrived_at")).withColumn("_t", _micros("arrived_at"))
    per_day = d.groupBy("_day").agg(F.max(value).alias("_day_max"))
    days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = per_day.select("_day", F.max("_day_max").over(days).alias("_before_day"))
    within = Window.partitionBy("_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.max(value).over(within)).join(before_day, "_day", "left")
    return d.withColumn("prior_max", F.greatest("_before_day", "_within")).drop(
        "_day", "_t", "_within", "_before_day")


def late_deliveries(status: DataFrame, rows: DataFrame, days: int = 7) -> DataFrame:
    """Accepted deliveries holding rows whose sale date is older than the watermark
    at their arrival: the latest sale date seen in earlier deliveries minus ``days``."""
    accepted = status.where(F.col("status") == "accepted").select("delivery_id", "file_name", "arrived_at")
    typed = clean_typed_rows(rows).select("file_name", "sale_date").join(accepted, "file_name")
    per = typed.groupBy("delivery_id").agg(F.max("sale_date").alias("max_date"))
    per = accepted.join(per, "delivery_id", "left")
    marks = prior_max(per, "max_date").select(
        "delivery_id", F.date_sub("prior_max", days).alias("watermark"))
    late = typed.join(marks, "delivery_id").where(F.col("sale_date") < F.col("watermark"))
    out = late.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("sale_date").alias("oldest_sale_date"))
    return out.join(accepted, "delivery_id").select(
        "delivery_id", "file_name", "arrived_at", "late_rows", "oldest_sale_date")


def rows_with_delivery(status: DataFrame, rows: DataFrame) -> DataFrame:
    """Clean typed rows with the delivery they came from and its arrival (one accepted
    delivery per file)."""
    accepted = status.where(F.col("status") == "accepted").select("delivery_id", "file_name", "arrived_at")
    return clean_typed_rows(rows).join(accepted, "file_name")


def _cells(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per staging row and column.  Two 64-bit digests stand for the column and its text, so
    long descriptions are never shuffled; both are NULL where there is no text."""
    return rows.select(*keys, *STAGING_COLUMNS).unpivot(list(keys), STAGING_COLUMNS, "column_name", "text").select(
        *keys, "column_name", *[F.when(F.col("text") != "", F.xxhash64(F.lit(i), "column_name", "text")).alias(d)
                               for i, d in enumerate(DIGEST)])


def column_drift(rows: DataFrame, deliveries: DataFrame, staged: DataFrame) -> DataFrame:
    """For each delivery and column the share of empty values, the same share in the staging
    history, and the share of its other values that the history doesn't hold in that column.

    ``rows`` are raw staging rows with ``file_name``, which ``deliveries`` maps to delivery_id."""
    new = _cells(rows.join(deliveries.select("delivery_id", "file_name"), "file_name"), "delivery_id").groupBy(
        "delivery_id", "column_name", *DIGEST).agg(F.count(F.lit(1)).alias("n"))
    known = _cells(staged).select(*DIGEST).dropna().distinct().withColumn("known", F.lit(True))
    # The history is by far the larger side: its empty values are counted in place, not cell by cell.
    n = F.count(F.lit(1))
    staged_empty = staged.agg(F.create_map(*[x for c in STAGING_COLUMNS for x in (
        F.lit(c), F.try_divide(n - F.count(blank_to_null(c)), n))])).scalar()
    filled = F.when(F.col(DIGEST[0]).isNotNull(), F.col("n"))
    return new.join(known, DIGEST, "left").groupBy("delivery_id", "column_name").agg(
        F.sum("n").alias("rows"),
        (F.sum(F.when(F.col(DIGEST[0]).isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("empty_share"),
        (F.sum(F.when(F.col("known").isNull(), filled).when(filled.isNotNull(), 0)) / F.sum(filled)).alias("new_share")).select(
        "delivery_id", "column_name", "rows", "empty_share",
        staged_empty[F.col("column_name")].alias("staged_empty_share"), "new_share")
