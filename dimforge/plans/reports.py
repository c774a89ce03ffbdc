"""Reports over the staging table and the published warehouse.

Warehouse reports aggregate the fact table by its foreign key first and only then
join the (much smaller) aggregate to a dimension, so the join moves one row per key
rather than one row per sale, and a hot key is reduced map-side before any shuffle.
Sums of money stay exact decimals; a sum over only NULLs is NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.columns import blank_to_null, null_flag, strict_decimal
from dimforge.model import TABLES

Tables = Mapping[str, DataFrame]
REVENUE = T.DecimalType(22, 2)


def _revenue(c: Column | str = "total_price") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(REVENUE)


def _units(c: str = "quantity") -> Column:
    return F.sum(F.col(c)).cast(T.LongType())


def key_to_date(c: Column | str) -> Column:
    """The calendar date of a yyyymmdd key."""
    k = F.col(c) if isinstance(c, str) else c
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
                       (k % 100).cast("int"))


def fact_measures(fact: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate facts by ``keys``: sales, units and revenue."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
    )


def _rollup_measures() -> list[Column]:
    return [F.sum("sales").cast(T.LongType()).alias("sales"),
            F.sum("units").cast(T.LongType()).alias("units"),
            F.sum("revenue").cast(REVENUE).alias("revenue")]


# Staging reports ------------------------------------------------------------------

def source_row_count(staging: DataFrame) -> DataFrame:
    """Rows in the staging table, repeated rows included (mock_data_rows)."""
    return staging.agg(F.count(F.lit(1)).alias("mock_data_rows"))


def source_cardinalities(staging: DataFrame) -> DataFrame:
    """Distinct raw customer, seller and product ids and store names; '' is a value."""
    return staging.agg(
        F.count_distinct("sale_customer_id").alias("customers"),
        F.count_distinct("sale_seller_id").alias("sellers"),
        F.count_distinct("sale_product_id").alias("products"),
        F.count_distinct("store_name").alias("stores"),
    )


def source_top_sale_dates(staging: DataFrame, k: int = 20) -> DataFrame:
    """The most frequent raw sale-date strings, ties by the string."""
    counts = staging.groupBy("sale_date").agg(F.count(F.lit(1)).alias("sales_cnt"))
    return counts.orderBy(F.col("sales_cnt").desc(), F.col("sale_date").asc_nulls_last()).limit(k)


def source_top_categories(staging: DataFrame, k: int = 10) -> DataFrame:
    """Raw product categories with the highest exact, unrounded line-total sum."""
    amount = strict_decimal(blank_to_null(F.col("sale_total_price")), "sale_total_price")
    sums = staging.groupBy("product_category").agg(F.sum(amount).alias("revenue"))
    return sums.orderBy(F.col("revenue").desc_nulls_last(),
                        F.col("product_category").asc_nulls_last()).limit(k)


# Warehouse reports ----------------------------------------------------------------

def fact_row_count(tables: Tables) -> DataFrame:
    """Rows in the fact table."""
    return tables["fact_sales"].agg(F.count(F.lit(1)).alias("fact_sales_rows"))


def table_row_counts(tables: Tables) -> DataFrame:
    """Rows per warehouse table, sorted by table name."""
    frames = [tables[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
              for t in TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out.orderBy(F.col("table_name").asc_nulls_last())


def missing_key_report(tables: Tables) -> DataFrame:
    """Fact rows missing each foreign key; NULLs on an empty fact table."""
    fact = tables["fact_sales"]

    def missing(c: str) -> Column:
        return F.sum(null_flag(c)).cast(T.LongType())

    return fact.agg(
        missing("sale_date_key").alias("missing_sale_date"),
        missing("customer_id").alias("missing_customer"),
        missing("seller_id").alias("missing_seller"),
        missing("product_id").alias("missing_product"),
        missing("store_id").alias("missing_store"),
    )


def top_categories_by_revenue(tables: Tables, k: int = 10) -> DataFrame:
    """Product categories (by the sale's product) with the highest revenue."""
    fact = tables["fact_sales"].where(F.col("product_id").isNotNull())
    per_product = fact.groupBy("product_id").agg(F.sum("total_price").alias("revenue"))
    products = tables["dim_product"].select("product_id", "category")
    joined = per_product.join(products, "product_id", "inner")
    sums = joined.groupBy("category").agg(_revenue("revenue").alias("revenue"))
    return sums.orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()).limit(k)


def revenue_by_month(tables: Tables) -> DataFrame:
    """Sales, units and revenue per calendar month of sale."""
    per_day = fact_measures(tables["fact_sales"].where(F.col("sale_date_key").isNotNull()), "sale_date_key")
    dates = tables["dim_date"].select(F.col("date_key").alias("sale_date_key"), "year", "month")
    return per_day.join(dates, "sale_date_key").groupBy("year", "month").agg(*_rollup_measures())


def revenue_by_store(tables: Tables) -> DataFrame:
    """Sales, units and revenue per store key."""
    per = fact_measures(tables["fact_sales"].where(F.col("store_id").isNotNull()), "store_id")
    stores = tables["dim_store"].select("store_id", "store_key", "name", "city", "country")
    return per.join(stores, "store_id").select(
        "store_key", "name", "city", "country", F.col("sales").cast(T.LongType()).alias("sales"),
        F.col("units").cast(T.LongType()).alias("units"), F.col("revenue").cast(REVENUE).alias("revenue"))


def seller_performance(tables: Tables) -> DataFrame:
    """Per seller: sales, revenue, distinct customers, first and last sale date."""
    fact = tables["fact_sales"].where(F.col("seller_id").isNotNull())
    per = fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("sales"),
        _revenue().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("sale_date_key").alias("_first"),
        F.max("sale_date_key").alias("_last"),
    )
    sellers = tables["dim_seller"].select("seller_id", "seller_src_id")
    return per.join(sellers, "seller_id").select(
        "seller_src_id", "sales", "revenue", "customers",
        key_to_date("_first").alias("first_sale_date"), key_to_date("_last").alias("last_sale_date"))


def revenue_by_supplier(tables: Tables) -> DataFrame:
    """Sales, units and revenue per supplier, reached through each sale's product."""
    per_product = fact_measures(tables["fact_sales"].where(F.col("product_id").isNotNull()), "product_id")
    products = tables["dim_product"].where(F.col("supplier_id").isNotNull()).select("product_id", "supplier_id")
    per_supplier = per_product.join(products, "product_id").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products"), *_rollup_measures())
    suppliers = tables["dim_supplier"].select("supplier_id", "supplier_key", "name")
    return per_supplier.join(suppliers, "supplier_id").select(
        "supplier_key", "name", "products", "sales", "units", "revenue")


def revenue_by_pet_category(tables: Tables) -> DataFrame:
    """Sales, units and revenue per pet category of the products sold."""
    per_product = fact_measures(tables["fact_sales"].where(F.col("product_id").isNotNull()), "product_id")
    products = tables["dim_product"].select("product_id", "pet_category_id")
    cats = tables["dim_pet_category"].select("pet_category_id", F.col("name").alias("pet_category"))
    joined = per_product.join(products, "product_id").join(cats, "pet_category_id", "left")
    return joined.groupBy("pet_category").agg(*_rollup_measures())


def revenue_by_customer_country(tables: Tables) -> DataFrame:
    """Buyers, sales, units and revenue per customer country."""
    per = fact_measures(tables["fact_sales"].where(F.col("customer_id").isNotNull()), "customer_id")
    customers = tables["dim_customer"].select("customer_id", "country")
    return per.join(customers, "customer_id").groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), *_rollup_measures()).select(
        "country", "customers", "sales", "units", "revenue")


def revenue_rollup_country_category(tables: Tables) -> DataFrame:
    """Revenue by country and category with country subtotals and a total."""
    fact = tables["fact_sales"].where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    # Few pairs of country and category are left to roll up; pairs of customer and product are
    # nearly as many as the sales, so grouping by those first would save nothing.
    per = (fact.select("customer_id", "product_id", "total_price")
           .join(tables["dim_product"].select("product_id", "category"), "product_id")
           .join(tables["dim_customer"].select("customer_id", "country"), "customer_id")
           .groupBy("country", "category").agg(F.count(F.lit(1)).alias("sales"), F.sum("total_price").alias("revenue")))
    rolled = per.rollup("country", "category").agg(
        F.sum("sales").cast(T.LongType()).alias("sales"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "pair").when(F.col("_g") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country", "category", "sales", "revenue")


def customer_lifetime_value(tables: Tables) -> DataFrame:
    """Per customer: purchases, units, revenue, first and last date, active days."""
    fact = tables["fact_sales"].where(F.col("customer_id").isNotNull())
    per = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), _units().alias("units"), _revenue().alias("revenue"),
        F.min("sale_date_key").alias("_first"), F.max("sale_date_key").alias("_last"),
        F.count_distinct("sale_date_key").alias("active_days"),
    )
    customers = tables["dim_customer"].select("customer_id", "customer_src_id")
    return per.join(customers, "customer_id").select(
        "customer_src_id", "sales", "units", "revenue", key_to_date("_first").alias("first_sale_date"),
        key_to_date("_last").alias("last_sale_date"), "active_days")


def _product_totals(tables: Tables) -> DataFrame:
    per = fact_measures(tables["fact_sales"].where(F.col("product_id").isNotNull()), "product_id")
    return per.join(tables["dim_product"].select("product_id", "product_src_id", "name", "category"),
                    "product_id")


def top_products_by_quantity(tables: Tables, k: int = 10) -> DataFrame:
    """Products with the most units sold."""
    per = _product_totals(tables).select(
        "product_src_id", "name", F.col("units").cast(T.LongType()).alias("units"),
        F.col("revenue").cast(REVENUE).alias("revenue"))
    return per.orderBy(F.col("units").desc_nulls_last(), F.col("product_src_id").asc_nulls_last()).limit(k)


def product_rank_within_category(tables: Tables, k: int = 3) -> DataFrame:
    """The highest-revenue products within each category."""
    per = _product_totals(tables).select("category", "product_src_id",
                                         F.col("revenue").cast(REVENUE).alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(),
                                               F.col("product_src_id").asc_nulls_last())
    # row_number() <= k is planned as a per-partition group limit before the shuffle.
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("category", "product_src_id", "revenue",
                                                   F.col("rank").cast(T.IntegerType()))


def revenue_by_pet_type(tables: Tables) -> DataFrame:
    """Buyers, sales and revenue by the type of pet the buyer keeps."""
    per = fact_measures(tables["fact_sales"].where(F.col("customer_id").isNotNull()), "customer_id")
    customers = tables["dim_customer"].select("customer_id", "pet_id")
    pets = tables["dim_pet"].select("pet_id", "pet_type")
    joined = per.join(customers, "customer_id").join(pets, "pet_id", "left")
    return joined.groupBy("pet_type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast(T.LongType()).alias("sales"),
        F.sum("revenue").cast(REVENUE).alias("revenue"))


def running_revenue_by_date(tables: Tables) -> DataFrame:
    """Daily revenue with a running total over all earlier dates."""
    per_day = tables["fact_sales"].where(F.col("sale_date_key").isNotNull()).groupBy("sale_date_key").agg(
        F.sum("total_price").alias("daily"))
    dates = tables["dim_date"].select(F.col("date_key").alias("sale_date_key"), "date")
    daily = dates.join(per_day, "sale_date_key", "left")
    # One row per calendar day: the window's single partition is bounded by the calendar.
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date", F.col("daily").cast(REVENUE).alias("daily_revenue"),
                        F.sum("daily").over(w).cast(REVENUE).alias("cumulative_revenue"))


def month_over_month_revenue(tables: Tables) -> DataFrame:
    """Monthly revenue against the calendar month before."""
    monthly = revenue_by_month(tables).select(
        "year", "month", "revenue", (F.col("year") * 12 + F.col("month") - 1).alias("_m"))
    prev = monthly.select((F.col("_m") + 1).alias("_m"), F.col("revenue").alias("previous_revenue"))
    joined = monthly.join(prev, "_m", "left")
    ratio = F.when(F.col("previous_revenue") != 0,
                   F.col("revenue").cast(T.DoubleType()) / F.col("previous_revenue").cast(T.DoubleType()) - 1)
    return joined.select("year", "month", "revenue", "previous_revenue", ratio.alias("change_ratio"))


def customer_age_band_revenue(tables: Tables) -> DataFrame:
    """Buyers, sales and revenue per ten-year age band."""
    per = fact_measures(tables["fact_sales"].where(F.col("customer_id").isNotNull()), "customer_id")
    customers = tables["dim_customer"].select(
        "customer_id", (F.floor(F.col("age") / 10) * 10).cast(T.IntegerType()).alias("band_start"))
    return per.join(customers, "customer_id").groupBy("band_start").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast(T.LongType()).alias("sales"),
        F.sum("revenue").cast(REVENUE).alias("revenue"))


def _year_month(key: str = "sale_date_key") -> list[Column]:
    return [F.floor(F.col(key) / 10000).cast(T.ShortType()).alias("year"),
            (F.floor(F.col(key) / 100) % 100).cast(T.ShortType()).alias("month")]


def repeat_customer_share(tables: Tables) -> DataFrame:
    """Per month, buyers with two or more purchases and their share."""
    fact = tables["fact_sales"].where(F.col("sale_date_key").isNotNull() & F.col("customer_id").isNotNull())
    per = fact.select(*_year_month(), "customer_id").groupBy("year", "month", "customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    out = per.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") >= 2).alias("repeat_customers"))
    return out.select("year", "month", "customers", "repeat_customers",
                      (F.col("repeat_customers") / F.col("customers")).cast(T.DoubleType()).alias("share"))


def expired_product_sales(tables: Tables) -> DataFrame:
    """Products sold after their expiry date, with count and revenue."""
    fact = tables["fact_sales"].where(F.col("sale_date_key").isNotNull() & F.col("product_id").isNotNull())
    per = fact.groupBy("product_id", "sale_date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("rev"))
    products = tables["dim_product"].where(F.col("expiry_date").isNotNull()).select(
        "product_id", "product_src_id", "expiry_date")
    joined = per.join(products, "product_id").where(key_to_date("sale_date_key") > F.col("expiry_date"))
    return joined.groupBy("product_src_id", "expiry_date").agg(
        F.sum("n").cast(T.LongType()).alias("expired_sales"),
        F.sum("rev").cast(REVENUE).alias("expired_revenue"))


def revenue_reconciliation(typed: DataFrame, tables: Tables) -> DataFrame:
    """Unrounded staged line totals against the rounded fact totals."""
    raw = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("sale_total_price").alias("priced_rows"),
        F.sum("sale_total_price").cast(T.DecimalType(38, 18)).alias("raw_total"),
    )
    fact_total = tables["fact_sales"].agg(F.sum("total_price").cast(REVENUE)).scalar()
    both = raw.withColumn("fact_total", fact_total)
    return both.select("rows", "priced_rows", "raw_total", "fact_total",
                       (F.col("fact_total").cast(T.DecimalType(38, 18)) - F.col("raw_total"))
                       .cast(T.DecimalType(38, 18)).alias("difference"))


def unit_price_deviation(tables: Tables) -> DataFrame:
    """Products sold at a price other than the product dimension's price."""
    fact = tables["fact_sales"].where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    per = fact.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    products = tables["dim_product"].where(F.col("price").isNotNull()).select(
        "product_id", "product_src_id", F.col("price").alias("list_price"))
    dev = per.join(products, "product_id").where(F.col("unit_price") != F.col("list_price"))
    return dev.groupBy("product_src_id", "list_price").agg(
        F.sum("n").cast(T.LongType()).alias("deviating_sales"),
        F.min("unit_price").alias("min_unit_price"), F.max("unit_price").alias("max_unit_price"))


def line_total_mismatch(tables: Tables) -> DataFrame:
    """Per product, facts whose total is not quantity times unit price."""
    fact = tables["fact_sales"].where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total_price").isNotNull())
    diff = (F.col("total_price") - F.col("quantity") * F.col("unit_price")).cast(T.DecimalType(24, 2))
    bad = fact.select("product_id", diff.alias("d")).where(F.col("d") != 0)
    per = bad.groupBy("product_id").agg(F.count(F.lit(1)).alias("mismatched_sales"),
                                        F.max(F.abs("d")).cast(T.DecimalType(24, 2)).alias("max_abs_difference"))
    products = tables["dim_product"].select("product_id", "product_src_id")
    return per.join(products, "product_id", "left").select(
        "product_src_id", "mismatched_sales", "max_abs_difference")


def unreferenced_suppliers(tables: Tables) -> DataFrame:
    """Suppliers no product refers to."""
    used = tables["dim_product"].where(F.col("supplier_id").isNotNull()).select("supplier_id").distinct()
    return tables["dim_supplier"].join(used, "supplier_id", "left_anti").select("supplier_key", "name", "contact")


def store_daily_sales(tables: Tables) -> DataFrame:
    """Sales, units and revenue per store and day."""
    fact = tables["fact_sales"].where(F.col("store_id").isNotNull() & F.col("sale_date_key").isNotNull())
    per = fact_measures(fact, "store_id", "sale_date_key")
    joined = (per.join(tables["dim_store"].select("store_id", "store_key"), "store_id")
              .join(tables["dim_date"].select(F.col("date_key").alias("sale_date_key"), "date"), "sale_date_key"))
    return joined.select("store_key", "date", F.col("sales").cast(T.LongType()).alias("sales"),
                         F.col("units").cast(T.LongType()).alias("units"),
                         F.col("revenue").cast(REVENUE).alias("revenue"))


def store_sales_by_weekday(tables: Tables) -> DataFrame:
    """Sales, units and revenue per store and ISO weekday (1 = Monday), for staffing."""
    fact = tables["fact_sales"].where(F.col("store_id").isNotNull() & F.col("sale_date_key").isNotNull())
    per_day = fact_measures(fact, "store_id", "sale_date_key")
    weekday = (F.weekday(key_to_date("sale_date_key")) + 1).cast(T.IntegerType())
    per = per_day.groupBy("store_id", weekday.alias("weekday")).agg(*_rollup_measures())
    return per.join(tables["dim_store"].select("store_id", "store_key"), "store_id").select(
        "store_key", "weekday", "sales", "units", "revenue")


def customer_cohort_retention(tables: Tables) -> DataFrame:
    """Monthly first-purchase cohorts and their active customers by month offset."""
    fact = tables["fact_sales"].where(F.col("sale_date_key").isNotNull() & F.col("customer_id").isNotNull())
    month_index = (F.floor(F.col("sale_date_key") / 10000) * 12 + F.floor(F.col("sale_date_key") / 100) % 100 - 1)
    active = fact.select("customer_id", month_index.cast(T.IntegerType()).alias("m")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("m").alias("c"))
    joined = active.join(cohorts, "customer_id")
    sizes = cohorts.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = joined.groupBy("c", (F.col("m") - F.col("c")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    return grid.join(sizes, "c").select(
        F.floor(F.col("c") / 12).cast(T.IntegerType()).alias("cohort_year"),
        (F.col("c") % 12 + 1).cast(T.IntegerType()).alias("cohort_month"),
        F.col("months_since").cast(T.IntegerType()), "active_customers", "cohort_size")
