"""Profiles of the raw and typed staging table: per-column NULL/blank/distinct
statistics, exact repeated rows, conflicting attributes per source id, spelling
variants of categories and dates, and numeric summaries.

Per-column statistics unpivot the table into (column, value) pairs and aggregate
twice: first per distinct value (combined map-side, so a repeated value costs one
row per partition), then per column.  That is one shuffle for all 50 columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.columns import blank_to_null, lenient_date, normalize_text
from dimforge.model import STAGING_COLUMNS
from dimforge.plans.typed import rounded

SPACE_ONLY = r"^[ \t\r\n]+$"
SHORT = 32  # characters of a digest


def source_null_profile(staging: DataFrame) -> DataFrame:
    """NULL, empty, blank-looking and distinct values and the longest one of every column."""
    spark = staging.sparkSession
    pairs = staging.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in STAGING_COLUMNS
    ])).alias("p")).select("p.column_name", "p.value")
    # Only a digest of a long text is shuffled; its length keeps it apart from short texts.
    length, blank = F.char_length("value"), F.col("value").rlike(SPACE_ONLY)
    per_value = pairs.select("column_name", length.alias("length"), blank.alias("space_only"), F.when(
        length > SHORT, F.md5(F.col("value").cast("binary"))).otherwise(F.col("value")).alias("value")).groupBy(
        "column_name", "value", "length", "space_only").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("blank_count"),
        F.sum(F.when(F.col("space_only"), F.col("n"))).alias("space_only_count"),
        F.count("value").alias("distinct_count"),
        F.max("length").alias("max_length"),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(STAGING_COLUMNS)],
                                  "column_name string, position int")
    out = names.join(per_column, "column_name", "left")
    zero = F.lit(0).cast(T.LongType())
    return out.select(
        "column_name",
        F.coalesce(F.col("null_count").cast(T.LongType()), zero).alias("null_count"),
        F.coalesce(F.col("blank_count").cast(T.LongType()), zero).alias("blank_count"),
        F.coalesce(F.col("space_only_count").cast(T.LongType()), zero).alias("space_only_count"),
        F.coalesce(F.col("distinct_count").cast(T.LongType()), zero).alias("distinct_count"),
        F.col("max_length").cast(T.IntegerType()).alias("max_length"),
    )


def _row_digest(columns: list[str]) -> Column:
    """A digest that tells rows of texts apart: each text goes in behind its length, a NULL as a dash."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
                             for c in columns]).cast("binary"), 256)


def source_duplicate_rows(staging: DataFrame) -> DataFrame:
    """Count rows and distinct rows.  Digests stand for the rows, so no task holds or shuffles whole ones."""
    groups = staging.groupBy(_row_digest(STAGING_COLUMNS).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    out = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast(T.LongType()).alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
    )
    return out.select("total_rows", "distinct_rows", "repeated_groups",
                      (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"))


CUSTOMER_FIELDS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
]
SELLER_FIELDS = ["seller_first_name", "seller_last_name", "seller_email", "seller_country",
                 "seller_postal_code"]
PRODUCT_FIELDS = [
    "product_name", "product_category", "product_price", "product_quantity", "product_weight",
    "product_color", "product_size", "product_brand", "product_material", "product_description",
    "product_rating", "product_reviews", "product_release_date", "product_expiry_date",
    "pet_category", "supplier_name", "supplier_email", "supplier_phone", "supplier_address",
    "supplier_city", "supplier_country",
]


def _conflicts(typed: DataFrame, entity: str, key: str, fields: list[str]) -> DataFrame:
    cols = [rounded(c).alias(c) if c in ("product_price", "product_weight", "product_rating")
            else F.col(c) for c in fields]
    combos = typed.where(F.col(key).isNotNull()).select(F.col(key).alias("src_id"), *cols).groupBy(
        "src_id", *fields).agg(F.count(F.lit(1)).alias("n"))
    per = combos.groupBy("src_id").agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
    return per.where(F.col("variants") > 1).select(
        F.lit(entity).alias("entity"), "src_id", "variants", F.col("rows").cast(T.LongType()))


def source_key_conflicts(typed: DataFrame) -> DataFrame:
    return (_conflicts(typed, "customer", "sale_customer_id", CUSTOMER_FIELDS)
            .unionByName(_conflicts(typed, "seller", "sale_seller_id", SELLER_FIELDS))
            .unionByName(_conflicts(typed, "product", "sale_product_id", PRODUCT_FIELDS)))


def category_spelling_variants(staging: DataFrame) -> DataFrame:
    raw = staging.where(F.col("product_category").isNotNull() & (F.col("product_category") != ""))
    per = raw.groupBy("product_category").agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("normalized", normalize_text("product_category"))
    out = per.groupBy("normalized").agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
    return out.where(F.col("spellings") >= 2).select("normalized", "spellings",
                                                     F.col("rows").cast(T.LongType()))


def date_spelling_variants(staging: DataFrame) -> DataFrame:
    per = staging.groupBy("sale_date").agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("date", lenient_date(blank_to_null(F.col("sale_date")))).where(
        F.col("date").isNotNull())
    out = per.groupBy("date").agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
    return out.where(F.col("spellings") >= 2).select("date", "spellings", F.col("rows").cast(T.LongType()))


NUMERIC_COLUMNS = [
    "customer_age", "product_quantity", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_quantity", "product_reviews", "product_price", "sale_total_price", "product_weight",
    "product_rating",
]


def typed_numeric_profile(typed: DataFrame) -> DataFrame:
    """One pass: count, exact minimum and maximum, and mean per numeric column."""
    dec = T.DecimalType(38, 18)
    aggs = []
    for c in NUMERIC_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).cast(dec).alias(f"{c}__min"),
                 F.max(c).cast(dec).alias(f"{c}__max"),
                 F.avg(F.col(c).cast(T.DoubleType())).alias(f"{c}__mean")]
    one = typed.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"),
                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
                 F.col(f"{c}__mean").alias("mean"))
        for c in NUMERIC_COLUMNS]))
    return one.select(rows.alias("r")).select("r.*")
