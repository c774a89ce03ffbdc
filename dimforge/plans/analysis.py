"""Analyses over typed rows and the warehouse: price quantiles, heavy-hitter
products, identity clusters and co-purchase pairs."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.columns import normalize_text
from dimforge.operators.graph import clusters

MONEY = T.DecimalType(12, 2)


def price_quantiles(tables: Mapping[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Per product category: exact sales and approximate median and 90th percentile
    of line totals.  The percentile sketch merges map-side; its rank error is at most
    n / accuracy."""
    fact = tables["fact_sales"].where(F.col("product_id").isNotNull() & F.col("total_price").isNotNull())
    joined = fact.select("product_id", "total_price").join(
        tables["dim_product"].select("product_id", "category"), "product_id")
    q = F.percentile_approx("total_price", [0.5, 0.9], accuracy)
    out = joined.groupBy("category").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
    return out.select("category", "sales", F.col("_q")[0].cast(MONEY).alias("p50"),
                      F.col("_q")[1].cast(MONEY).alias("p90"))


def frequent_products(typed: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all staged rows.  Counts are exact: the
    per-product aggregation combines map-side, so even a product on a third of all
    rows costs one row per partition in the shuffle."""
    total = typed.agg(F.count(F.lit(1))).scalar()
    counts = typed.where(F.col("sale_product_id").isNotNull()).groupBy("sale_product_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= total * F.lit(share)).select(
        F.col("sale_product_id").alias("product_src_id"), "rows")


def customer_identity_clusters(typed: DataFrame) -> DataFrame:
    """Source customer ids linked through a shared e-mail address (trimmed, lower
    case), transitively; ids in clusters of two or more."""
    rows = typed.where(F.col("sale_customer_id").isNotNull() & F.col("customer_email").isNotNull())
    members = rows.select(F.col("sale_customer_id").alias("customer_src_id"),
                          normalize_text("customer_email").alias("group")).distinct()
    comp = clusters([members], "customer_src_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes.where(F.col("cluster_size") >= 2), "component").select(
        F.col("node").cast(T.IntegerType()).alias("customer_src_id"),
        F.col("component").cast(T.IntegerType()).alias("cluster_id"),
        F.col("cluster_size").cast(T.LongType()))


def supplier_clusters(suppliers: DataFrame) -> DataFrame:
    """Supplier rows linked by equal name, e-mail or phone (trimmed, lower case)."""
    groups = [
        suppliers.select("supplier_key", F.concat(F.lit(f"{c}:"), normalize_text(c)).alias("group"))
        .where(F.col(c).isNotNull())
        for c in ("name", "email", "phone")
    ]
    comp = clusters(groups, "supplier_key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes.where(F.col("cluster_size") >= 2), "component").select(
        F.col("node").alias("supplier_key"), F.col("component").alias("cluster_key"),
        F.col("cluster_size").cast(T.LongType()))


def _threshold(baskets: DataFrame, support: DataFrame, k: int, probe: int) -> int:
    """A lower bound for the k-th largest pair count: the k-th largest count among
    the pairs of the ``probe`` best-supported products.  Those counts come from one
    bitmask per customer, so no pair rows are produced."""
    top = support.orderBy(F.col("buyers").desc(), F.col("product").asc()).limit(probe).collect()
    if len(top) < 2:
        return 1
    index = {r.product: i for i, r in enumerate(top)}
    lookup = F.create_map(*[x for p, i in index.items() for x in (F.lit(p), F.lit(1 << i))])
    masks = baskets.where(F.col("product").isin(list(index))).groupBy("customer").agg(
        F.bit_or(lookup[F.col("product")].cast(T.LongType())).alias("mask"))
    pairs = list(combinations(range(len(top)), 2))
    def both(i: int, j: int):
        bits = F.lit((1 << i) | (1 << j)).cast(T.LongType())
        return F.count_if(F.col("mask").bitwiseAND(bits) == bits).alias(f"p{i}_{j}")

    counts = masks.agg(*[both(i, j) for i, j in pairs]).first()
    values = sorted((counts[f"p{i}_{j}"] for i, j in pairs), reverse=True)
    if len(values) < k:
        return 1
    return max(1, values[k - 1])


def _pair_buyers(left: DataFrame, right: DataFrame) -> DataFrame:
    """Customers who bought both products of a pair, from (customer, product) rows."""
    a, b = left.alias("a"), right.alias("b")
    return a.join(b, (F.col("a.customer") == F.col("b.customer")) & (F.col("a.product") < F.col("b.product"))).groupBy(
        F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b")).agg(
        F.count(F.lit(1)).alias("buyers"))


def product_pair_affinity(typed: DataFrame, k: int = 20, probe: int = 12, largest: int = 1000) -> DataFrame:
    """The ``k`` product pairs bought by the most distinct customers.

    A pair's buyers never exceed either product's buyers, so once a lower bound T
    for the k-th best pair count is known, only products with at least T buyers can
    form a result pair (the pruning step of A-Priori).

    The largest baskets, up to T/2 of them and ``largest`` at most, are never turned into pairs: a
    result pair has at least T less their number of buyers among the other customers.  The few
    pairs that reach this are then looked up in the large baskets, so counts stay exact."""
    baskets = typed.where(F.col("sale_customer_id").isNotNull() & F.col("sale_product_id").isNotNull()).select(
        F.col("sale_customer_id").alias("customer"), F.col("sale_product_id").alias("product")).distinct()
    baskets = baskets.checkpoint(eager=True)
    support = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    t = _threshold(baskets, support, k, probe)
    frequent = support.where(F.col("buyers") >= t).select("product")
    kept = baskets.join(frequent, "product", "left_semi")
    large = [r.customer for r in kept.groupBy("customer").count().orderBy(F.desc("count"), "customer").limit(
        min(t // 2, largest)).collect()]
    others = kept.where(~F.col("customer").isin(large))
    pairs = _pair_buyers(others, others).where(F.col("buyers") >= t - len(large))
    bulk = kept.where(F.col("customer").isin(large))
    both = pairs.select("product_a", "product_b").join(bulk.withColumnRenamed("product", "product_a"), "product_a").join(
        bulk.withColumnRenamed("product", "product_b"), ["customer", "product_b"]).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("bulk_buyers"))
    counts = pairs.join(both, ["product_a", "product_b"], "left").select(
        "product_a", "product_b", (F.col("buyers") + F.coalesce("bulk_buyers", F.lit(0))).alias("buyers"))
    return counts.where(F.col("buyers") >= t).orderBy(
        F.col("buyers").desc(), "product_a", "product_b").limit(k)
