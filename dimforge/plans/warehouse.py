"""Full warehouse refresh with atomic publishing.

A refresh writes every table of a new version under ``<root>/versions/<version>``,
audits the written tables, and only then writes a commit record under
``<root>/_commits``.  Readers resolve the newest committed version once and read
all nine tables from it, so they see either the previous complete warehouse or
the new one.  A refresh that fails (typing, rounding, audit) leaves no commit
record and the previous version stays current.  Uncommitted version folders are
never read.

Waves follow the dependencies: the typed rows are materialized once; then date,
pet category, supplier, store, pet and seller; then customer and product; then
the fact table, laid out by sale year and sorted by its keys.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.columns import year_of_date_key
from dimforge.model import TABLES, TYPED_SCHEMA, WAREHOUSE_SCHEMAS
from dimforge.operators import quality
from dimforge.plans import dimensions as dims
from dimforge.plans.facts import fact_sales
from dimforge.plans.typed import type_strict
from dimforge.session import configure
from dimforge.sources.files import exists, remove_own_folder

TYPED = "typed_staging"
FACT_LAYOUT_KEYS = ["sale_date_key", "customer_id", "seller_id", "product_id", "store_id"]


class AuditFailed(RuntimeError):
    """Raised when a built warehouse breaks a constraint; nothing is published."""


@dataclass(frozen=True)
class Published:
    root: str
    version: str
    tables: dict[str, DataFrame]


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def _table_path(root: str, version: str, table: str) -> str:
    return f"{root}/versions/{version}/{table}"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_fact_layout(fact: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write facts partitioned by sale year (undated facts in a partition of their own)
    and sorted within partitions by the five keys.  Numbering the facts has already
    range-partitioned them by these keys, so no further shuffle is needed.  Columns ``by`` get
    folders of their own above the years."""
    laid = fact.withColumn("sale_year", year_of_date_key("sale_date_key"))
    order = [*by, F.col("sale_year").asc_nulls_last()] + [F.col(k).asc_nulls_last() for k in FACT_LAYOUT_KEYS]
    laid.sortWithinPartitions(*order).write.mode("errorifexists").partitionBy(*by, "sale_year").parquet(path)
    return read_fact_layout(fact.sparkSession, path)


def read_fact_layout(spark: SparkSession, path: str) -> DataFrame:
    return _read_layout(spark, path).select(*_names(WAREHOUSE_SCHEMAS["fact_sales"]))


def _names(schema: str) -> list[str]:
    return [f.split(" ")[0] for f in schema.split(", ")]


def _with_origin(table: str) -> str:
    """Schema of a stored table with the columns that merges add (NULL in rows of a refresh):
    the delivery and record of a sale, and whether a dimension row came with a delivery."""
    origin = "delivery_id bigint, record_no bigint" if table == "fact_sales" else "delivered boolean"
    return f"{WAREHOUSE_SCHEMAS[table]}, {origin}"


def _read_layout(spark: SparkSession, path: str) -> DataFrame:
    schema = _with_origin("fact_sales")
    facts = spark.read.schema(f"{schema}, sale_year int").parquet(path)
    # Always true; lets a filter on one date pick its year's folder.  Date ranges skip the
    # other years by the statistics of the sorted files.
    return facts.where(F.col("sale_year").eqNullSafe(year_of_date_key("sale_date_key"))).select(*_names(schema))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's parallelism when the scan leaves more than half of it
    idle (a file written as one row group is read by one task).  A scan that comes close is left
    alone: shuffling every wide row costs more than a few idle cores."""
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if 2 * df.rdd.getNumPartitions() <= want else df


def run_concurrently(tasks: Mapping[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent Spark jobs from several threads of the driver so small jobs
    share the executors instead of queueing one after another."""
    if len(tasks) == 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def write_typed(staging: DataFrame, path: str) -> DataFrame:
    """Type the staging rows once for all loads.  Every column is written, so any value that
    can't be typed fails here."""
    return _write(type_strict(spread(staging)), path)


def typed_rows(spark: SparkSession, root: str, version: str) -> DataFrame:
    """The typed rows behind the sales of a version: those of the last refresh, and those of the
    deliveries merged since that still count."""
    record = committed_versions(spark, root).where(F.col("version") == version)
    row = record.first()
    rows = spark.read.schema(TYPED_SCHEMA).parquet(row.typed)
    if not row.delivered:
        return rows
    counted = record.select(F.inline("deliveries")).where("counted").select("delivery_id")
    return rows.unionByName(read_delivered(spark, list(row.delivered)).join(
        counted, "delivery_id", "left_semi").select(*rows.columns))


def read_delivered(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Typed rows that merges have added, with their delivery and record."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TYPED_SCHEMA)
    return spark.read.schema(f"delivery_id bigint, record_no bigint, {fields}").parquet(*folders)


def build_tables(typed: DataFrame, root: str, version: str, loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """Build and write all nine tables of one version; returns them as read back."""

    def put(name: str, build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: _write(build(), _table_path(root, version, name))

    out = run_concurrently({
        "dim_date": put("dim_date", lambda: dims.dim_date(typed)),
        "dim_pet_category": put("dim_pet_category", lambda: dims.dim_pet_category(typed)),
        "dim_supplier": put("dim_supplier", lambda: dims.dim_supplier(typed)),
        "dim_store": put("dim_store", lambda: dims.dim_store(typed)),
        "dim_pet": put("dim_pet", lambda: dims.dim_pet(typed)),
        "dim_seller": put("dim_seller", lambda: dims.dim_seller(typed)),
    })
    out.update(run_concurrently({
        "dim_customer": put("dim_customer", lambda: dims.dim_customer(typed, out["dim_pet"])),
        "dim_product": put("dim_product", lambda: dims.dim_product(
            typed, out["dim_pet_category"], out["dim_supplier"])),
    }))
    fact = fact_sales(typed, out["dim_customer"], out["dim_seller"], out["dim_product"],
                      out["dim_store"], loaded_at)
    out["fact_sales"] = write_fact_layout(fact, _table_path(root, version, "fact_sales"))
    return out


COMMIT_SCHEMA = (
    "version string, parent string, loaded_at timestamp, "
    "tables array<struct<table_name:string,rows:bigint,paths:array<string>>>, "
    "deliveries array<struct<delivery_id:bigint,file_name:string,arrived_at:timestamp,counted:boolean>>, "
    "delivered array<string>, hidden array<bigint>, recovered array<string>, last_sale_id bigint, typed string"
)


@dataclass
class MergeLog:
    """What merges have done to a warehouse, kept in its commit records.

    ``deliveries`` holds, by id, every delivery seen: (delivery_id, file_name, arrived_at,
    counted), the last false for one that was rejected, replaced or taken back.  ``delivered``
    names the folders with their typed rows, ``recovered`` those listing records loaded after
    typing had rejected them, and ``hidden`` the deliveries whose sales are still stored but no
    longer count.  ``typed`` is the folder with the typed rows of the last refresh."""

    deliveries: dict[int, tuple] = field(default_factory=dict)
    delivered: list[str] = field(default_factory=list)
    hidden: list[int] = field(default_factory=list)
    recovered: list[str] = field(default_factory=list)
    last_sale_id: int = 0
    typed: str | None = None


def merge_log(record) -> MergeLog:
    return MergeLog({d.delivery_id: tuple(d) for d in record.deliveries}, list(record.delivered),
                    list(record.hidden), list(record.recovered), record.last_sale_id, record.typed)


def commit(spark: SparkSession, root: str, version: str, tables: Mapping[str, tuple[int, list[str]]],
           loaded_at: dt.datetime, log: MergeLog, parent: str | None = None) -> None:
    """Publish a version: one small commit record naming, per table, its row count and
    the folders (segments) holding its rows.  The record becomes visible only when its
    write job commits, so readers see all nine tables of the version or none."""
    record = spark.createDataFrame(
        [(version, parent, loaded_at, [(t, int(tables[t][0]), list(tables[t][1])) for t in TABLES],
          list(log.deliveries.values()), log.delivered, log.hidden, log.recovered, log.last_sale_id, log.typed)],
        COMMIT_SCHEMA,
    )
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/version={version}")


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Commit records of a warehouse root."""
    return spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version, or None if nothing was ever published."""
    if not exists(spark, f"{root}/_commits"):
        return None
    row = committed_versions(spark, root).agg(F.max("version")).first()
    return row[0] if row else None


def version_record(spark: SparkSession, root: str, version: str):
    return committed_versions(spark, root).where(F.col("version") == version).first()


def read_segments(spark: SparkSession, table: str, paths: list[str], hidden: list[int]) -> DataFrame:
    """A stored table with the columns that merges add.  However many merges there were, it
    takes one scan, or two for the sales: the first and largest segment is read by year."""
    schema = _with_origin(table)
    if not paths:
        return spark.createDataFrame([], schema)
    if table != "fact_sales":
        return spark.read.schema(schema).parquet(*paths)
    out = _read_layout(spark, paths[0])
    if len(paths) > 1:
        out = out.unionByName(
            spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths[1:]))
    return out.where(F.col("delivery_id").isNull() | ~F.col("delivery_id").isin(hidden)) if hidden else out


def read_version(spark: SparkSession, root: str, version: str) -> dict[str, DataFrame]:
    rec = version_record(spark, root, version)
    return {t.table_name: read_segments(spark, t.table_name, list(t.paths), list(rec.hidden)).select(
        *_names(WAREHOUSE_SCHEMAS[t.table_name])) for t in rec.tables}


def read_current(spark: SparkSession, root: str) -> Published:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed warehouse version under {root}")
    return Published(root, version, read_version(spark, root, version))


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one job."""
    frames = [tables[t].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in tables]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return {r.table_name: r.rows for r in union.collect()}


def refresh(spark: SparkSession, staging: DataFrame, root: str,
            loaded_at: dt.datetime | None = None,
            gate: Callable[[Mapping[str, DataFrame]], None] | None = None,
            typed_at: str | None = None) -> Published:
    """Rebuild and publish the whole warehouse from staging rows, or from their typed form where
    ``typed_at`` names a folder that ``write_typed`` wrote.

    Raises (and publishes nothing) if a value cannot be typed or rounded, if the
    audit finds a violation, or if ``gate`` (an extra check on the built tables,
    run just before publishing) raises.  A rerun on the same input publishes
    identical tables except for ``loaded_at``.
    """
    configure(spark)
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = new_version()
    try:
        if typed_at is None:
            typed_at = _table_path(root, version, TYPED)
            write_typed(staging, typed_at)
        tables = build_tables(spark.read.schema(TYPED_SCHEMA).parquet(typed_at), root, version, loaded_at)
        report = [r for r in quality.audit_counts(tables) if r.violations > 0]
        if report:
            raise AuditFailed("warehouse audit failed: " + "; ".join(
                f"{r.kind} {r.table_name}({r.columns}) x{r.violations}" for r in report))
        if gate is not None:
            gate(tables)
        counts = count_rows(tables)
    except BaseException:
        # Nothing was published; the unpublished version folder made above goes away.
        remove_own_folder(spark, f"{root}/versions/{version}")
        raise
    commit(spark, root, version,
           {t: (counts[t], [_table_path(root, version, t)] if counts[t] else []) for t in TABLES}, loaded_at,
           MergeLog(last_sale_id=counts["fact_sales"], typed=typed_at))
    return Published(root, version, tables)


def row_counts(published: Published) -> DataFrame:
    """(table_name, rows) of a published version, sorted by table name."""
    spark = next(iter(published.tables.values())).sparkSession
    rec = committed_versions(spark, published.root).where(F.col("version") == published.version)
    return rec.select(F.explode("tables").alias("t")).select(
        F.col("t.table_name").alias("table_name"), F.col("t.rows").cast(T.LongType()).alias("rows")
    ).orderBy(F.col("table_name").asc_nulls_last())

