"""Loading landing deliveries into the staging table.

``batch_ingest`` loads every accepted delivery in one pass: it writes the status of all
deliveries, the staging rows and a quarantine table of the rejected deliveries with
their reason to a new folder.  Readers take the newest complete folder, so an
interrupted load leaves the old result whole.

``resumable_ingest`` gives the same final rows but commits deliveries in batches,
so the job can be stopped at any point and started again: every batch writes its
rows to a fresh folder tagged with the batch, then writes a commit record naming
the batch and its deliveries.  Readers take only rows whose batch has a commit
record, so an interrupted write is discarded; committed deliveries are skipped on
restart, so none is loaded twice.  Both the rows and the commit records become
visible only when their Spark write job commits.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.model import STAGING_COLUMNS
from dimforge.sources import landing
from dimforge.operators.keys import dense_ids
from dimforge.sources.files import exists, latest_load, new_load
from dimforge.sources.landing_zone import of_deliveries

OUTPUT_COLUMNS = ["file_name", "record_no", *STAGING_COLUMNS]


@dataclass(frozen=True)
class IngestResult:
    status: DataFrame
    rows: DataFrame


def read_landing(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    base = source_dir.rstrip("/")
    files = spark.read.parquet(f"{base}/landing_files.parquet").select(
        "delivery_id", "file_name", "sender", "arrived_at", "declared_records")
    records = spark.read.parquet(f"{base}/landing_records.parquet").select(
        "delivery_id", "record_no", "record")
    return files, records


def batch_ingest(files: DataFrame, records: DataFrame, root: str) -> IngestResult:
    """Write a new load below ``root``: the status of all deliveries, the rows of the accepted
    ones and the rejected ones with their reason."""
    spark = files.sparkSession
    load = new_load(root)
    parsed = landing.data_records(records)
    landing.delivery_status(files, records, parsed).write.parquet(f"{load}/status")
    # Read back, so that the rows do not work out every delivery's status again.
    status = spark.read.schema(STATUS_SCHEMA).parquet(f"{load}/status")
    rows = landing.staging_rows(parsed, status.where(F.col("status") == "accepted"))
    rejected = status.where(F.col("status") != "accepted").select(
        "delivery_id", "file_name", "sender", "arrived_at", F.col("status").alias("reason"))
    rows.select(*OUTPUT_COLUMNS).write.parquet(f"{load}/staging")
    rejected.write.parquet(f"{load}/{LAST_WRITTEN}")
    return _read_load(spark, load)


LAST_WRITTEN = "rejected"
STATUS_SCHEMA = ("delivery_id bigint, file_name string, sender string, arrived_at timestamp, "
                 "declared_records bigint, data_records bigint, status string")


def read_ingest(spark: SparkSession, root: str) -> IngestResult | None:
    """The status and staging rows of the newest finished batch ingest below ``root``."""
    load = latest_load(spark, root, f"{LAST_WRITTEN}/_SUCCESS")
    return _read_load(spark, load) if load else None


def _read_load(spark: SparkSession, load: str) -> IngestResult:
    rows_schema = "file_name string, record_no bigint, " + ", ".join(f"`{c}` string" for c in STAGING_COLUMNS)
    return IngestResult(spark.read.schema(STATUS_SCHEMA).parquet(f"{load}/status"),
                        spark.read.schema(rows_schema).parquet(f"{load}/staging"))


class Interrupted(RuntimeError):
    """Raised by ``resumable_ingest`` when asked to stop after some batches."""


COMMIT_SCHEMA = "batch string, delivery_id bigint"


def committed(spark: SparkSession, root: str) -> DataFrame:
    if not exists(spark, f"{root}/_commits"):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits")


def committed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows of committed batches only."""
    commits = committed(spark, root).select("batch").distinct()
    if not exists(spark, f"{root}/rows"):
        return spark.createDataFrame([], landing_rows_schema(spark))
    rows = spark.read.schema(landing_rows_schema(spark)).parquet(f"{root}/rows")
    return rows.join(commits, "batch", "left_semi").select(*OUTPUT_COLUMNS)


def landing_rows_schema(spark: SparkSession) -> str:
    return "batch string, file_name string, record_no bigint, " + ", ".join(
        f"`{c}` string" for c in STAGING_COLUMNS)


def resumable_ingest(files: DataFrame, records: DataFrame, root: str, batch_size: int = 1000,
                     stop_after: int | None = None) -> IngestResult:
    """Load accepted deliveries in batches of ``batch_size`` in arrival order,
    committing each batch; returns the committed staging rows.  ``stop_after``
    interrupts the run after that many batches (to exercise restarts)."""
    spark = files.sparkSession
    status = landing.delivery_status(files, records)
    accepted = status.where(F.col("status") == "accepted").select("delivery_id", "file_name", "arrived_at")
    pending = accepted.join(committed(spark, root).select("delivery_id"), "delivery_id", "left_anti")
    # Number the pending deliveries in arrival order without gathering them anywhere;
    # each batch then fetches only its own (at most batch_size) delivery ids.
    numbered = dense_ids(pending, ["arrived_at", "delivery_id"], "_n")
    batches = -(-numbered.count() // batch_size)
    run = uuid.uuid4().hex[:12]
    for b in range(batches):
        if stop_after is not None and b >= stop_after:
            raise Interrupted(f"stopped after {b} batches")
        lo, hi = b * batch_size + 1, (b + 1) * batch_size
        batch = numbered.where(F.col("_n").between(lo, hi)).select("delivery_id", "file_name", "arrived_at").collect()
        tag = f"{run}-{b:06d}"
        ids = [r.delivery_id for r in batch]
        chosen = spark.createDataFrame([(r.delivery_id, r.file_name) for r in batch],
                                       "delivery_id bigint, file_name string")
        parsed = landing.data_records(of_deliveries(records, batch))
        rows = landing.staging_rows(parsed, chosen).select(F.lit(tag).alias("batch"), *OUTPUT_COLUMNS)
        rows.write.mode("append").parquet(f"{root}/rows")
        spark.createDataFrame([(tag, i) for i in ids], COMMIT_SCHEMA).coalesce(1).write.mode(
            "errorifexists").json(f"{root}/_commits/batch={tag}")
    return IngestResult(status, committed_rows(spark, root))
