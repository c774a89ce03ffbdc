"""Runnable jobs, one per report or load, each taking a session and the folder that
holds the source tables (``sale_rows.parquet``, ``landing_files.parquet``,
``landing_records.parquet``) and returning a DataFrame.

Warehouse reports read the newest published warehouse built from that folder's
``sale_rows``.  The warehouse lives below the shared work folder, keyed by a
fingerprint of the source files and of the library version, so it is rebuilt (and
republished atomically) only when either changes, the way a scheduled refresh
followed by reports would run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.model import TYPED_SCHEMA
from dimforge.operators import quality
from dimforge.plans import reports
from dimforge.plans.warehouse import (
    Published, current_version, read_version, refresh, row_counts, write_typed,
)
from dimforge.session import configure, work_dir
from dimforge.sources.files import fingerprint, latest_load, new_load
from dimforge.sources.staging import read_staging


def sale_rows_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/sale_rows.parquet"


def staging(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return read_staging(spark, sale_rows_path(source_dir))


def typed_folder(spark: SparkSession, source_dir: str) -> str:
    """The folder with the typed staging rows of this source, which are written once."""
    root = work_dir(spark, "typed", fingerprint(spark, [sale_rows_path(source_dir)]))
    folder = latest_load(spark, root)
    if folder is None:
        folder = new_load(root)
        write_typed(staging(spark, source_dir), folder)
    return folder


def typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed staging rows.  They need not fit the narrower columns of the warehouse."""
    configure(spark)
    return spark.read.schema(TYPED_SCHEMA).parquet(typed_folder(spark, source_dir))


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    return work_dir(spark, "warehouse", fingerprint(spark, [sale_rows_path(source_dir)]))


def published_warehouse(spark: SparkSession, source_dir: str) -> Published:
    """The newest committed warehouse for this source, refreshing it if none exists."""
    configure(spark)
    root = warehouse_root(spark, source_dir)
    version = current_version(spark, root)
    if version is None:
        return refresh(spark, staging(spark, source_dir), root, typed_at=typed_folder(spark, source_dir))
    return Published(root, version, read_version(spark, root, version))


def tables(spark: SparkSession, source_dir: str):
    return published_warehouse(spark, source_dir).tables


# Typing and loads -----------------------------------------------------------------

def typed_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging rows; fails on the first value that cannot be typed."""
    return typed(spark, source_dir)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per observed sale date with its yyyymmdd key and calendar parts."""
    return tables(spark, source_dir)["dim_date"]


def dim_pet_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct pet category names numbered in code-point order."""
    return tables(spark, source_dir)["dim_pet_category"]


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per six-field supplier hash key."""
    return tables(spark, source_dir)["dim_supplier"]


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per five-field store hash key."""
    return tables(spark, source_dir)["dim_store"]


def dim_pet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (type, name, breed) triples of buyers' pets."""
    return tables(spark, source_dir)["dim_pet"]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per source customer id, linked to the customer's pet."""
    return tables(spark, source_dir)["dim_customer"]


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per source seller id."""
    return tables(spark, source_dir)["dim_seller"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per source product id with rounded measures and its category and supplier links."""
    return tables(spark, source_dir)["dim_product"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per staged row with five keys, three measures, source id and load time."""
    return tables(spark, source_dir)["fact_sales"]


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full refresh now and return (table_name, rows) of the published version."""
    configure(spark)
    root = warehouse_root(spark, source_dir)
    return row_counts(refresh(spark, staging(spark, source_dir), root, typed_at=typed_folder(spark, source_dir)))


def fact_sales_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per sale-year partition of the fact table as laid out on disk."""
    pub = published_warehouse(spark, source_dir)
    path = f"{pub.root}/versions/{pub.version}/fact_sales"
    parts = spark.read.parquet(path).groupBy("sale_year").agg(F.count(F.lit(1)).alias("rows"))
    return parts.select(F.col("sale_year").cast("int"), "rows")


# Audits -----------------------------------------------------------------------------

def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_key(tables(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(tables(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(tables(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_key(tables(spark, source_dir))


def warehouse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per constraint (37 rows), the four groups of checks run concurrently."""
    rows = quality.audit_counts(tables(spark, source_dir))
    return spark.createDataFrame(
        [tuple(r) for r in rows], "kind string, table_name string, columns string, violations bigint")


# Reports ------------------------------------------------------------------------------

def source_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.source_row_count(staging(spark, source_dir))


def source_cardinalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.source_cardinalities(staging(spark, source_dir))


def source_top_sale_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.source_top_sale_dates(staging(spark, source_dir))


def source_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.source_top_categories(staging(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_reconciliation(typed(spark, source_dir), tables(spark, source_dir))


def fact_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fact_row_count(tables(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.table_row_counts(tables(spark, source_dir))


def missing_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.missing_key_report(tables(spark, source_dir))


def top_categories_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_categories_by_revenue(tables(spark, source_dir))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_month(tables(spark, source_dir))


def revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_store(tables(spark, source_dir))


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seller_performance(tables(spark, source_dir))


def revenue_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_supplier(tables(spark, source_dir))


def revenue_by_pet_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_pet_category(tables(spark, source_dir))


def revenue_by_customer_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_customer_country(tables(spark, source_dir))


def revenue_rollup_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_rollup_country_category(tables(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(tables(spark, source_dir))


def top_products_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_quantity(tables(spark, source_dir))


def product_rank_within_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_rank_within_category(tables(spark, source_dir))


def revenue_by_pet_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_pet_type(tables(spark, source_dir))


def running_revenue_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.running_revenue_by_date(tables(spark, source_dir))


def month_over_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_over_month_revenue(tables(spark, source_dir))


def customer_age_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_age_band_revenue(tables(spark, source_dir))


def repeat_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_customer_share(tables(spark, source_dir))


def expired_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.expired_product_sales(tables(spark, source_dir))


def unit_price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unit_price_deviation(tables(spark, source_dir))


def line_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.line_total_mismatch(tables(spark, source_dir))


def unreferenced_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unreferenced_suppliers(tables(spark, source_dir))


def store_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_daily_sales(tables(spark, source_dir))


def store_sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_sales_by_weekday(tables(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(tables(spark, source_dir))



# Landing deliveries ------------------------------------------------------------------

def _landing(spark: SparkSession, source_dir: str):
    from dimforge.sources.ingest import read_landing

    configure(spark)
    return read_landing(spark, source_dir)


# Deliveries taken up at once when many are waiting.  Every micro-batch runs the same few Spark jobs
# whatever it holds, so small ones would make a long backlog a matter of job starts.
BACKLOG = 1000


def landing_zone(spark: SparkSession, source_dir: str) -> str:
    """The folder with the landing records laid out by arrival, which happens once.  Its manifests
    hold ``BACKLOG`` deliveries each."""
    from dimforge.sources.landing_zone import laid_out, lay_out

    files, records = _landing(spark, source_dir)
    root = landing_root(spark, source_dir, "landing-zone")
    return laid_out(spark, root) or lay_out(files, records, root, BACKLOG)


def manifests(spark: SparkSession, source_dir: str, deliveries: int) -> str:
    """A folder with the manifests alone, so many ``deliveries`` in each, written once."""
    from dimforge.sources.landing_zone import write_manifests

    files, _ = _landing(spark, source_dir)
    root = landing_root(spark, source_dir, f"manifests-{deliveries}")
    return latest_load(spark, root) or write_manifests(files, new_load(root), deliveries)


def landing_fingerprint(spark: SparkSession, source_dir: str) -> str:
    base = source_dir.rstrip("/")
    return fingerprint(spark, [f"{base}/landing_files.parquet", f"{base}/landing_records.parquet"])


def landing_root(spark: SparkSession, source_dir: str, job: str) -> str:
    return work_dir(spark, job, landing_fingerprint(spark, source_dir))


def delivery_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of every delivery: accepted, superseded, truncated or malformed."""
    from dimforge.sources import landing

    files, records = _landing(spark, source_dir)
    return landing.delivery_status(files, records).drop("sender")


def _ingested(spark: SparkSession, source_dir: str, reload: bool = False):
    """The batch ingest of this landing folder: loaded now when ``reload`` is set or
    when no finished load of the same input (and library version) exists yet."""
    from dimforge.sources.ingest import batch_ingest, read_ingest

    files, records = _landing(spark, source_dir)
    root = landing_root(spark, source_dir, "ingest")
    done = None if reload else read_ingest(spark, root)
    return done or batch_ingest(files, records, root)


def csv_batch_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the staging table with the rows of all accepted deliveries."""
    return _ingested(spark, source_dir, reload=True).rows


def ingest_resume_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resumable delivery ingest; a rerun continues where a stopped run left off."""
    from dimforge.sources.ingest import resumable_ingest
    from dimforge.sources.landing_zone import read_records

    files, _ = _landing(spark, source_dir)
    records = read_records(spark, landing_zone(spark, source_dir))
    return resumable_ingest(files, records, landing_root(spark, source_dir, "ingest-resumable")).rows


def typed_landing_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans.typed import typing_failures

    return typing_failures(_ingested(spark, source_dir).rows, ("file_name", "record_no"))


def typed_landing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans.landing_loads import clean_typed_rows

    return clean_typed_rows(_ingested(spark, source_dir).rows)


def delivery_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How old the newest sales are when a delivery arrives, in hours, per sender."""
    from dimforge.plans import landing_loads

    return landing_loads.delivery_latency(*_landing(spark, source_dir))


def sender_rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans.landing_loads import sender_summary

    result = _ingested(spark, source_dir)
    return sender_summary(result.status, result.rows)


def _offered(spark: SparkSession, source_dir: str):
    """Clean typed rows of the accepted landing deliveries, and the deliveries.  The rows are
    typed once and stored by delivery, so merging one delivery reads only its own."""
    from dimforge.plans.landing_loads import rows_with_delivery

    result = _ingested(spark, source_dir)
    accepted = result.status.where(F.col("status") == "accepted").select("delivery_id", "file_name", "arrived_at")
    root = landing_root(spark, source_dir, "typed-deliveries")
    folder = latest_load(spark, root)
    if folder is None:
        folder = new_load(root)
        order = ["delivery_id", "record_no"]
        rows_with_delivery(result.status, result.rows).repartitionByRange(*order).sortWithinPartitions(
            *order).write.parquet(folder)
    return spark.read.parquet(folder), accepted


def _copy_of(spark: SparkSession, root: str, job: str) -> str:
    """A warehouse of its own for ``job``, starting at the current version under ``root``; it
    shares the stored segments."""
    import uuid

    from dimforge.plans.merge import clone

    target = work_dir(spark, job, uuid.uuid4().hex[:12])
    clone(spark, root, target)
    return target


def merged_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Root of the published warehouse with all accepted deliveries merged, which happens once."""
    from dimforge.plans.merge import clone, merge

    pub = published_warehouse(spark, source_dir)
    root = work_dir(spark, "merged", f"{landing_fingerprint(spark, source_dir)}-{pub.version}")
    if current_version(spark, root) is None:
        clone(spark, pub.root, root)
    merge(spark, root, *_offered(spark, source_dir))
    return root


def warehouse_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the accepted landing deliveries into a copy of the published warehouse
    and report rows before and rows added."""
    from dimforge.plans.merge import merge, merge_report

    root = _copy_of(spark, published_warehouse(spark, source_dir).root, "merge")
    return merge_report(spark, merge(spark, root, *_offered(spark, source_dir)))


def last_accepted(spark: SparkSession, source_dir: str) -> int | None:
    """The accepted delivery that arrived last."""
    last = _offered(spark, source_dir)[1].orderBy(F.desc("arrived_at"), F.desc("delivery_id")).first()
    return last.delivery_id if last else None


def delivery_undo(spark: SparkSession, source_dir: str, delivery_id: int | None = None) -> DataFrame:
    """Take a delivery (the last accepted one by default) back out of a copy of the merged
    warehouse and report rows before and rows removed."""
    from dimforge.plans.merge import merge_report, take_back

    root = _copy_of(spark, merged_warehouse(spark, source_dir), "undo")
    if delivery_id is None:
        delivery_id = last_accepted(spark, source_dir)
    return merge_report(spark, take_back(spark, root, delivery_id)).select(
        "table_name", "rows_before", (-F.col("rows_added")).alias("rows_removed"))


def warehouse_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the accepted deliveries, each on its own in order of arrival, then join the segments
    this leaves behind and report their number before and after."""
    from dimforge.plans.merge import compact, merge

    root = _copy_of(spark, published_warehouse(spark, source_dir).root, "compaction")
    merge(spark, root, *_offered(spark, source_dir), in_turn=True)
    return spark.createDataFrame([(c.table_name, c.segments_before, c.segments_after, c.rows) for c in compact(spark, root)],
                                 "table_name string, segments_before bigint, segments_after bigint, rows bigint")


def rejected_sales_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales that typing rejected into a copy of the merged warehouse, unreadable
    values as NULL, and return them."""
    from dimforge.plans.recovery import recover_rejected

    root = _copy_of(spark, merged_warehouse(spark, source_dir), "recovery")
    rows = _ingested(spark, source_dir).rows
    return recover_rejected(spark, root, rows.join(
        _offered(spark, source_dir)[1].select("delivery_id", "file_name"), "file_name"))


def warehouse_rebuild_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the merged warehouse with what a full rebuild from all data would give."""
    from dimforge.plans.drift import rebuild_drift
    from dimforge.plans.warehouse import read_current

    merged = read_current(spark, merged_warehouse(spark, source_dir))
    staged = typed(spark, source_dir)
    return rebuild_drift(merged.tables, staged.unionByName(_offered(spark, source_dir)[0].select(*staged.columns)))


def warehouse_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a merge of all deliveries, taking the last one back and a full rebuild from all rows
    each changed in a copy of the published warehouse."""
    from dimforge.plans.changes import change_log
    from dimforge.plans.merge import merge, take_back

    root = _copy_of(spark, published_warehouse(spark, source_dir).root, "change-log")
    rows, accepted = _offered(spark, source_dir)
    merge(spark, root, rows, accepted)
    take_back(spark, root, last_accepted(spark, source_dir))
    staged, everything = typed(spark, source_dir), new_load(f"{root}/typed")
    staged.unionByName(rows.select(*staged.columns)).write.parquet(everything)
    refresh(spark, staging(spark, source_dir), root, typed_at=everything)
    return change_log(spark, root)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of the customers' details, from the staged rows on through all deliveries."""
    from dimforge.plans.history import customer_details, update_history

    rows, _ = _offered(spark, source_dir)
    details = customer_details(typed(spark, source_dir)).unionByName(customer_details(rows, since="arrived_at"))
    key = f"{landing_fingerprint(spark, source_dir)}-{fingerprint(spark, [sale_rows_path(source_dir)])}"
    return update_history(spark, work_dir(spark, "customer-history", key), details)


def sales_as_of_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale, staged or delivered, with the customer's details known on its date."""
    from dimforge.plans.history import DETAILS, as_of_sale
    from dimforge.plans.typed import rounded

    columns = ["sale_date", F.col("sale_customer_id").alias("customer_src_id"), F.col("sale_product_id").alias("product_src_id"),
               F.col("sale_quantity").alias("quantity"), rounded("sale_total_price").alias("total_price"), "source_row_id"]
    sales = typed(spark, source_dir).select(*columns).unionByName(_offered(spark, source_dir)[0].select(*columns))
    return as_of_sale(sales, customer_history(spark, source_dir)).select(
        "sale_date", "customer_src_id", "product_src_id", "quantity", "total_price", "source_row_id", "version", *DETAILS)


def delivery_column_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the columns of each accepted delivery differ from the staging history."""
    from dimforge.plans.landing_loads import column_drift

    result = _ingested(spark, source_dir)
    return column_drift(result.rows, result.status.where("status = 'accepted'"), staging(spark, source_dir))


def sales_wide_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one wide row per sale with the attributes of all dimensions, and return the table."""
    from dimforge.plans.wide import sales_wide

    pub = published_warehouse(spark, source_dir)
    target = new_load(work_dir(spark, "wide", pub.version))
    sales_wide(pub.tables).write.parquet(target)
    return spark.read.parquet(target)


# Profiles ------------------------------------------------------------------------------

def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans import profiles

    return profiles.source_null_profile(staging(spark, source_dir))


def source_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans import profiles

    return profiles.source_duplicate_rows(staging(spark, source_dir))


def source_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans import profiles

    return profiles.source_key_conflicts(typed(spark, source_dir))


def category_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans import profiles

    return profiles.category_spelling_variants(staging(spark, source_dir))


def date_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans import profiles

    return profiles.date_spelling_variants(staging(spark, source_dir))


def typed_numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans import profiles

    return profiles.typed_numeric_profile(typed(spark, source_dir))


# Approximate aggregates -------------------------------------------------------------------

def approx_source_cardinalities(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.operators.sketches import approx_distinct_counts

    df = staging(spark, source_dir).select(
        F.col("sale_customer_id").alias("customers"), F.col("sale_seller_id").alias("sellers"),
        F.col("sale_product_id").alias("products"), F.col("store_name").alias("stores"))
    return approx_distinct_counts(df, ["customers", "sellers", "products", "stores"])


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.operators.sketches import approx_distinct_by

    t = tables(spark, source_dir)
    fact = t["fact_sales"].where(F.col("sale_date_key").isNotNull() & F.col("customer_id").isNotNull())
    per = approx_distinct_by(fact, ["sale_date_key"], "customer_id", exact_below=100)
    dates = t["dim_date"].select(F.col("date_key").alias("sale_date_key"), "date")
    return per.join(dates, "sale_date_key").select(
        "date", F.col("rows").alias("sales"), F.col("customer_id").alias("customers"))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans.analysis import price_quantiles

    return price_quantiles(tables(spark, source_dir))


def frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans.analysis import frequent_products as run

    return run(typed(spark, source_dir))


# Clusters, pairs and models ----------------------------------------------------------------

def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans.analysis import customer_identity_clusters as run

    return run(typed(spark, source_dir))


def supplier_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans.analysis import supplier_clusters as run

    return run(tables(spark, source_dir)["dim_supplier"])


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans.analysis import product_pair_affinity as run

    return run(typed(spark, source_dir))


def pet_category_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans.learning import pet_category_prediction as run

    t = tables(spark, source_dir)
    return run(t["dim_product"], t["dim_pet_category"])


def customer_buying_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes of regular buying per customer, split where over 30 days lie between purchases."""
    from dimforge.plans.buying import buying_episodes

    t = tables(spark, source_dir)
    named = t["fact_sales"].join(t["dim_customer"].select("customer_id", "customer_src_id"), "customer_id").join(
        t["dim_date"].select(F.col("date_key").alias("sale_date_key"), "date"), "sale_date_key", "left")
    return buying_episodes(named)


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that at least one customer in a hundred buys one after another."""
    from dimforge.plans.buying import purchase_sequences as run

    return run(typed(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products to offer each customer next, best first, none of which they have bought."""
    from dimforge.plans.buying import recommend

    rows = typed(spark, source_dir).select(F.col("sale_customer_id").alias("customer"), F.col("sale_product_id").alias("product"))
    return recommend(rows).withColumnsRenamed({"customer": "customer_src_id", "product": "product_src_id"})


def weekly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from dimforge.plans.learning import weekly_revenue_forecast as run

    return run(tables(spark, source_dir))



def refresh_atomic_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show what readers see across refreshes of one warehouse root: a first refresh
    is published; a second one fails just before publishing and leaves the first
    current; a third one is published.  One row per step and table with the
    version readers resolve (first or third) and its row count."""
    import uuid

    from dimforge.plans.warehouse import read_current

    configure(spark)
    root = work_dir(spark, "publish", uuid.uuid4().hex[:12])
    rows = staging(spark, source_dir)
    first = refresh(spark, rows, root)

    def refuse(_tables) -> None:
        raise RuntimeError("publishing refused by gate")

    outcome = []
    seen = read_current(spark, root)
    outcome.append(("first_refresh", "published", seen.version == first.version, seen))
    try:
        refresh(spark, rows, root, gate=refuse)
        failed = "published"
    except RuntimeError:
        failed = "failed"
    seen = read_current(spark, root)
    outcome.append(("failed_refresh", failed, seen.version == first.version, seen))
    third = refresh(spark, rows, root)
    seen = read_current(spark, root)
    outcome.append(("second_refresh", "published", seen.version == first.version, seen))
    if seen.version != third.version:
        raise RuntimeError("readers do not see the latest published version")
    out = []
    for step, result, is_first, pub in outcome:
        counts = row_counts(pub).collect()
        out += [(step, result, "first" if is_first else "latest", r.table_name, r.rows) for r in counts]
    return spark.createDataFrame(
        out, "step string, outcome string, readers_see string, table_name string, rows bigint")


# Catalog and CSV sources -------------------------------------------------------------------

def staging_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the all-text staging table over a copy of the staged rows and scan it."""
    from dimforge.sources.staging import declare_staging_table, reload_staging

    configure(spark)
    location = work_dir(spark, "catalog", fingerprint(spark, [sale_rows_path(source_dir)]), "staging")
    reload_staging(staging(spark, source_dir), location)
    name = "dimforge_staging_" + location.rsplit("/", 2)[-2]
    return declare_staging_table(spark, name, latest_load(spark, location))


def warehouse_sql_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open the published warehouse and its typed staging rows to SQL by name, and describe
    every column of the ten views."""
    from dimforge.plans.views import describe_views, open_views

    return describe_views(spark, open_views(spark, published_warehouse(spark, source_dir)))


def warehouse_create(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the warehouse namespace and tables (if absent), load the published
    warehouse into them with insert-select, and list each table with its rows."""
    import uuid

    from dimforge.plans.catalog import create_warehouse, insert_select, truncate_cascade

    configure(spark)
    pub = published_warehouse(spark, source_dir)
    database = "dimforge_" + uuid.uuid4().hex[:8]
    names = create_warehouse(spark, database, work_dir(spark, "catalog", database))
    truncate_cascade(spark, database, ["dim_date"])
    for name in names:
        insert_select(pub.tables[name.split(".")[1]], name)
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n.split(".")[1]).alias("table_name"), "rows") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
