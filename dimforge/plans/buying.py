"""How customers buy: episodes of regular buying, products bought one after another, and
products to offer next."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.keys import dense_ids

LONGEST_SEQUENCE = 1000


def buying_episodes(purchases: DataFrame, gap_days: int = 30) -> DataFrame:
    """Split each customer's purchases where more than ``gap_days`` lie between two buying days.

    ``purchases`` has customer_src_id, date, quantity and total_price.  Undated purchases of a
    customer are episode 0 of their own.  Purchases are added up per day first, so a customer
    never has more rows to put in order than there are days."""
    days = purchases.groupBy("customer_src_id", "date").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    order = Window.partitionBy("customer_src_id").orderBy("date")
    before = F.lag("date").over(order)
    starts = (F.col("date").isNotNull() & (before.isNull() | (F.date_diff("date", before) > gap_days))).cast("int")
    return days.withColumn("_starts", starts).withColumn("episode", F.sum("_starts").over(order).cast("int")).groupBy(
        "customer_src_id", "episode").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("purchases").alias("purchases"),
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def purchase_sequences(purchases: DataFrame, one_in: int = 100, at_least: int = 10) -> DataFrame:
    """Products that many customers buy one after another, each on a later day than the one before.

    ``purchases`` has sale_customer_id, sale_product_id and sale_date; rows missing one are left
    out.  A sequence counts if one customer in ``one_in`` has it, and no fewer than ``at_least``."""
    bought = purchases.select("sale_customer_id", "sale_date", "sale_product_id").dropna()
    days = bought.groupBy("sale_customer_id", "sale_date").agg(
        F.array_sort(F.collect_set("sale_product_id")).alias("products"))
    baskets = days.groupBy("sale_customer_id").agg(
        F.array_sort(F.collect_list(F.struct("sale_date", "products"))).alias("days")).select(F.col("days.products").alias("sequence"))
    customers = baskets.count()
    if customers < at_least:
        return bought.select(F.array("sale_product_id").alias("products"), F.lit(0).cast("bigint").alias("customers")).limit(0)
    needed = max(-(-customers // one_in), at_least)
    # Half a customer less, so that rounding can't exclude a sequence that just counts.
    found = PrefixSpan(minSupport=(needed - 0.5) / customers, maxPatternLength=LONGEST_SEQUENCE).findFrequentSequentialPatterns(baskets)
    one_a_day = (F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1)
    return found.where(one_a_day & (F.col("freq") >= needed)).select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers"))


def fit_tastes(bought: DataFrame, rank: int = 16, seed: int = 7) -> ALSModel:
    """Tastes and products as vectors fitted to who bought what (alternating least squares)."""
    return ALS(rank=rank, implicitPrefs=True, alpha=10.0, regParam=0.1, seed=seed, userCol="customer", itemCol="product",
               ratingCol="times").fit(bought)


def offers_by_taste(bought: DataFrame, count: int, model: ALSModel | None = None) -> DataFrame:
    """The ``count`` best new products per customer (customer, rank, product) by their tastes.  Rates
    every product for every customer."""
    sizes = bought.groupBy("customer").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size")).checkpoint()
    model = model or fit_tastes(bought)
    # Whoever has bought n products gets at least n more listed than needed, so enough are new.
    lists = [model.recommendForUserSubset(sizes.where(F.col("size") == r["size"]), count + 2 ** r["size"])
             for r in sizes.select("size").distinct().collect()]
    new = reduce(DataFrame.unionByName, lists).select("customer", F.inline("recommendations")).join(
        bought, ["customer", "product"], "left_anti")
    best = Window.partitionBy("customer").orderBy(F.desc("rating"), "product")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("customer", "rank", "product")


def most_found_by_taste(model: ALSModel, bought: DataFrame, held: DataFrame, count: int, rivals: int = 1000) -> int:
    """How many of the purchases ``held`` out ``offers_by_taste`` can find at most.

    A product is surely not offered to a customer who would like ``count`` new bestsellers better.  So
    only the bestsellers are rated for every customer, not all products."""
    sold = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")).orderBy(F.desc("buyers"), "product").limit(rivals)
    traits = model.itemFactors.select(F.col("id").alias("product"), F.col("features").alias("traits"))
    best = traits.join(sold, "product").select("product", "traits").collect()
    place, vectors = {r["product"]: i for i, r in enumerate(best)}, np.array([r["traits"] for r in best], dtype="float64")

    @F.pandas_udf("boolean")
    def in_reach(taste: pd.Series, liked: pd.Series, own: pd.Series) -> pd.Series:
        tastes = np.stack(taste.to_list()).astype("float64")
        rating = np.einsum("ij,ij->i", tastes, np.stack(liked.to_list()).astype("float64"))
        # Ratings are single precision elsewhere; what is too close to tell stays in reach.
        better = tastes @ vectors.T > rating[:, None] + 1e-4 * (1 + np.abs(rating[:, None]))
        for row, products in zip(better, own):
            row[[place[p] for p in products if p in place]] = False
        return pd.Series(better.sum(axis=1) < count)

    tastes = model.userFactors.select(F.col("id").alias("customer"), F.col("features").alias("taste"))
    own = bought.groupBy("customer").agg(F.collect_list("product").alias("own"))
    return held.join(tastes, "customer").join(own, "customer").join(traits, "product").where(
        in_reach("taste", "traits", "own")).count()


def offers_by_sales(bought: DataFrame, count: int) -> DataFrame:
    """The ``count`` products with the most buyers that a customer doesn't have yet."""
    buyers = bought.groupBy("product").agg((-F.count(F.lit(1))).alias("fewer"))
    places = dense_ids(buyers, ["fewer", "product"], "place").select("place", "product")
    # Whoever has n products finds enough new ones among the first n + count.
    own = bought.join(places, "product").groupBy("customer").agg(F.collect_list("place").alias("own"))
    free = F.slice(F.array_except(F.sequence(F.lit(1).cast("bigint"), F.size("own").cast("bigint") + count), "own"), 1, count)
    return own.select("customer", F.posexplode(free).alias("at", "place")).join(places, "place").select(
        "customer", (F.col("at") + 1).alias("rank"), "product")


def recommend(purchases: DataFrame, count: int = 5) -> DataFrame:
    """Up to ``count`` products to offer each customer next, best first, none of which they have:
    customer, rank, product and ``method``.

    ``purchases`` has whole numbers customer and product; rows missing one are left out.  Offers
    follow taste only where that pays: one product of each customer is held out first, and whichever
    of taste and plain sales figures finds more of those makes the offers."""
    bought = purchases.select("customer", "product").dropna().groupBy("customer", "product").agg(
        F.count(F.lit(1)).cast("float").alias("times")).checkpoint()
    held = bought.groupBy("customer").agg(
        F.min(F.struct(F.xxhash64("customer", "product"), "product")).alias("h"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").select("customer", "h.product").checkpoint()
    learned = bought.join(held, ["customer", "product"], "left_anti")
    hits = lambda offers: offers.join(held, ["customer", "product"]).count()
    by_sales, chosen = hits(offers_by_sales(learned, count)), "sales"
    if not held.isEmpty():
        model = fit_tastes(learned)
        if most_found_by_taste(model, learned, held, count) > by_sales and hits(offers_by_taste(learned, count, model)) > by_sales:
            chosen = "taste"
    offers = offers_by_taste if chosen == "taste" else offers_by_sales
    return offers(bought, count).withColumn("method", F.lit(chosen))
