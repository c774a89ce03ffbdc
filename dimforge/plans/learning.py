"""Models learned from the warehouse with built-in aggregates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# How many products' worth of doubt a word starts with, by where it stands.  Descriptions are long
# and general, so a word there has to be much more consistent to count.
DOUBT = {"name": 1.0, "category": 1.0, "description": 8.0}


def _words(products: DataFrame) -> DataFrame:
    """One row per product, field and different word in it, with the field's ``doubt``."""
    def words(field: str, doubt: float) -> Column:
        found = F.regexp_extract_all(F.lower(F.coalesce(field, F.lit(""))), F.lit("([\\p{L}\\p{N}]+)"))
        return F.transform(F.array_distinct(found), lambda w: F.struct(
            F.lit(field).alias("field"), w.alias("word"), F.lit(doubt).alias("doubt")))

    return products.select("product_src_id", "pet_category", F.inline(F.concat(*[words(f, d) for f, d in DOUBT.items()])))


def telling_words(labelled: DataFrame) -> DataFrame:
    """For each field and word the category it points to, and ``telling``, how far the categories
    of the products with that word differ from those of all products (relative entropy).

    ``labelled`` has product_src_id, name, category, description and pet_category.  Counts are
    mixed with the overall shares, so a word seen once tells less than one seen often."""
    total = labelled.agg(F.count(F.lit(1)).alias("total"))
    shares = labelled.groupBy("pet_category").agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(total)).select(
        "pet_category", (F.col("n") / F.col("total")).alias("share"))
    counts = _words(labelled).groupBy("field", "word", "doubt", "pet_category").agg(F.count(F.lit(1)).alias("n"))
    seen = counts.groupBy("field", "word").agg(F.sum("n").alias("seen"))
    mixed = counts.join(seen, ["field", "word"]).join(shares, "pet_category").withColumn(
        "p", (F.col("n") + F.col("doubt") * F.col("share")) / (F.col("seen") + F.col("doubt")))
    # Categories never seen with the word keep their share of the doubt.
    doubt = F.first("doubt") / (F.first("seen") + F.first("doubt"))
    return mixed.groupBy("field", "word").agg(
        (F.sum(F.col("p") * F.ln(F.col("p") / F.col("share"))) + (1 - F.sum("share")) * doubt * F.ln(doubt)).alias("telling"),
        F.max(F.struct("p", "pet_category")).alias("best")).select(
        "field", "word", "telling", F.col("best.pet_category").alias("predicted"))


def pet_category_prediction(products: DataFrame, categories: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predict every product's pet category from the most telling word in its name, category and
    description; a product without a known word gets the most common category.

    One word, such as "kitten" or "reef", usually gives the animal away, and the others say nothing,
    so adding up all words only adds noise where few products are known.  Products whose source
    id is a multiple of ``holdout_mod`` are never learned from, so accuracy on them is an honest
    estimate."""
    named = products.join(
        categories.select("pet_category_id", F.col("name").alias("pet_category")), "pet_category_id", "left").select(
        "product_src_id", "name", "category", "description", "pet_category")
    known = named.where(F.col("pet_category").isNotNull())
    learned = known.where(F.col("product_src_id") % holdout_mod != 0)
    best = _words(named).join(telling_words(learned), ["field", "word"]).groupBy("product_src_id").agg(
        F.max(F.struct("telling", "predicted")).alias("best")).select("product_src_id", "best.predicted")
    # With nothing to learn from, any known name will do.
    common = learned.select("pet_category", F.lit(1).alias("n")).unionByName(
        categories.select(F.col("name").alias("pet_category"), F.lit(0).alias("n"))).groupBy("pet_category").agg(
        F.sum("n").alias("n")).agg(F.max(F.struct("n", "pet_category")).alias("c")).select(F.col("c.pet_category").alias("common"))
    return named.select("product_src_id", "pet_category").join(best, "product_src_id", "left").crossJoin(
        F.broadcast(common)).select("product_src_id", "pet_category", F.coalesce("predicted", "common").alias("predicted"))


def weekly_revenue_forecast(tables: Mapping[str, DataFrame], horizon: int = 4) -> DataFrame:
    """Forecast revenue per product category for the ``horizon`` weeks after the last
    week with sales, from a least-squares trend over all weeks since the first sale
    (weeks without sales count as zero).  Products without a category are one group
    with a NULL category.  Built-in regression aggregates fit every category in one
    grouped pass."""
    fact = tables["fact_sales"].where(F.col("sale_date_key").isNotNull() & F.col("product_id").isNotNull())
    day = F.make_date(F.floor(F.col("sale_date_key") / 10000).cast("int"),
                      (F.floor(F.col("sale_date_key") / 100) % 100).cast("int"),
                      (F.col("sale_date_key") % 100).cast("int"))
    per_product_week = fact.groupBy("product_id", F.date_trunc("week", day).cast("date").alias("week")).agg(
        F.sum("total_price").alias("revenue"))
    weekly = per_product_week.join(tables["dim_product"].select("product_id", "category"), "product_id") \
        .groupBy("category", "week").agg(F.sum("revenue").alias("revenue"))
    first, last = weekly.agg(F.min("week")).scalar(), weekly.agg(F.max("week")).scalar()
    # Every category gets the same calendar of weeks, generated per row, so weeks
    # without sales enter the fit as zero revenue.
    grid = weekly.select("category").distinct().select(
        "category", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    sold = weekly.select(F.col("category").alias("_c"), F.col("week").alias("_w"), "revenue")
    series = grid.join(sold, F.col("category").eqNullSafe(F.col("_c")) & (F.col("week") == F.col("_w")), "left").select(
        "category", "week", F.coalesce(F.col("revenue"), F.lit(0)).cast(T.DoubleType()).alias("y"),
        (F.datediff("week", last) / 7).cast(T.DoubleType()).alias("x"))
    fit = series.groupBy("category").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("mean"))
    out = fit.select("category", "slope", "intercept", "mean",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    value = F.coalesce(F.col("intercept") + F.col("slope") * F.col("step"), F.col("mean"))
    return out.select(
        "category", F.date_add(last, F.col("step") * 7).alias("week_start"),
        F.greatest(value, F.lit(0.0)).cast(T.DecimalType(22, 2)).alias("forecast_revenue"),
        F.lit("linear_trend").alias("method"))
