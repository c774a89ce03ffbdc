"""Analyses without reference SQL, checked by brute force in plain Python over the
same rows, or against their stated accuracy bounds."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dimforge import jobs
from dimforge.model import STAGING_COLUMNS
from dimforge.plans import profiles
from dimforge.plans.analysis import product_pair_affinity
from tests.brute import components


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    return str(data_dir / request.param)


def test_customer_clusters_match_union_find(spark, source):
    typed = jobs.typed(spark, source).where(
        F.col("sale_customer_id").isNotNull() & F.col("customer_email").isNotNull())
    pairs = {(r.sale_customer_id, r.customer_email.strip(" \t\r\n").lower())
             for r in typed.select("sale_customer_id", "customer_email").collect()}
    by_mail = defaultdict(list)
    for cid, mail in pairs:
        by_mail[mail].append(cid)
    edges = [(ids[0], other) for ids in by_mail.values() for other in ids[1:]]
    comp = components(edges, {c for c, _ in pairs})
    want = {(c, cl, n) for c, (cl, n) in comp.items() if n >= 2}
    got = {tuple(r) for r in jobs.customer_identity_clusters(spark, source).collect()}
    assert got == want


def test_supplier_clusters_match_union_find(spark, source):
    rows = jobs.dim_supplier(spark, source).collect()
    groups = defaultdict(list)
    for r in rows:
        for field in ("name", "email", "phone"):
            v = getattr(r, field)
            if v is not None:
                groups[(field, v.strip(" \t\r\n").lower())].append(r.supplier_key)
    edges = [(g[0], o) for g in groups.values() for o in g[1:]]
    comp = components(edges, {r.supplier_key for r in rows})
    want = {(k, cl, n) for k, (cl, n) in comp.items() if n >= 2}
    assert {tuple(r) for r in jobs.supplier_clusters(spark, source).collect()} == want


def test_pair_affinity_matches_brute_force(spark, source):
    typed = jobs.typed(spark, source).where(
        F.col("sale_customer_id").isNotNull() & F.col("sale_product_id").isNotNull())
    baskets = defaultdict(set)
    for r in typed.select("sale_customer_id", "sale_product_id").collect():
        baskets[r.sale_customer_id].add(r.sale_product_id)
    counts = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [((r.product_a, r.product_b), r.buyers) for r in jobs.product_pair_affinity(spark, source).collect()]
    assert got == want


def test_pair_affinity_counts_large_baskets_without_pairing_them(spark):
    pick = random.Random(3)
    baskets = {c: set(pick.choices(range(12), weights=range(12, 0, -1), k=4)) for c in range(60)}
    baskets |= {c: set(range(c, 300)) for c in range(3)}  # wholesale customers
    rows = [(c, p) for c, basket in baskets.items() for p in basket] + [(1, None), (None, 1), (5, 5), (5, 5)]
    baskets[5].add(5)
    counts = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    want = sorted(((*pair, n) for pair, n in counts.items()), key=lambda r: (-r[2], r))
    typed = spark.createDataFrame(rows, "sale_customer_id int, sale_product_id int")
    for k in (5, 20, 100):  # a hundred pairs reach down to those bought by wholesale customers only
        assert [tuple(r) for r in product_pair_affinity(typed, k).collect()] == want[:k]


def test_null_profile_matches_brute_force(spark, source):
    rows = jobs.staging(spark, source).collect()
    got = {r.column_name: tuple(r)[1:] for r in jobs.source_null_profile(spark, source).collect()}
    assert len(got) == 50
    for c in STAGING_COLUMNS:
        vals = [r[c] for r in rows]
        present = [v for v in vals if v is not None]
        want = (sum(v is None for v in vals), sum(v == "" for v in vals),
                sum(1 for v in present if v != "" and v.strip(" \t\r\n") == ""),
                len(set(present)), max((len(v) for v in present), default=None))
        assert got[c] == want, c


def test_duplicates_and_conflicts(spark, source):
    rows = [tuple(r) for r in jobs.staging(spark, source).collect()]
    c = Counter(rows)
    want = (len(rows), len(c), sum(1 for n in c.values() if n > 1), len(rows) - len(c))
    assert tuple(jobs.source_duplicate_rows(spark, source).first()) == want
    typed = jobs.typed(spark, source)
    seller = typed.where(F.col("sale_seller_id").isNotNull()).select("sale_seller_id", *profiles.SELLER_FIELDS)
    variants = defaultdict(set)
    counts = Counter()
    for r in seller.collect():
        variants[r[0]].add(tuple(r)[1:])
        counts[r[0]] += 1
    want = {(k, len(v), counts[k]) for k, v in variants.items() if len(v) > 1}
    got = {(r.src_id, r.variants, r.rows) for r in
           jobs.source_key_conflicts(spark, source).where(F.col("entity") == "seller").collect()}
    assert got == want


def test_approximations_stay_within_bounds(spark, source):
    exact = jobs.source_cardinalities(spark, source).first()
    approx = jobs.approx_source_cardinalities(spark, source).first()
    for field in ("customers", "sellers", "products", "stores"):
        e, a = exact[field], approx[field]
        assert (a == e) if e <= 1000 else abs(a - e) <= 0.05 * e, field
    fact = jobs.fact_sales(spark, source).where(
        F.col("sale_date_key").isNotNull() & F.col("customer_id").isNotNull())
    daily = {r.sale_date_key: (r.n, r.d) for r in fact.groupBy("sale_date_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d")).collect()}
    for r in jobs.approx_daily_distinct_customers(spark, source).collect():
        key = r.date.year * 10000 + r.date.month * 100 + r.date.day
        n, d = daily[key]
        assert r.sales == n
        assert (r.customers == d) if d <= 100 else abs(r.customers - d) <= 0.05 * d


def test_quantiles_within_rank_tolerance(spark, source):
    t = jobs.tables(spark, source)
    fact = t["fact_sales"].where(F.col("product_id").isNotNull() & F.col("total_price").isNotNull())
    values = defaultdict(list)
    for r in fact.join(t["dim_product"].select("product_id", "category"), "product_id").select(
            "category", "total_price").collect():
        values[r.category].append(r.total_price)
    for r in jobs.approx_price_quantiles(spark, source).collect():
        vals = sorted(values[r.category])
        n = len(vals)
        assert r.sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1e-9


def test_frequent_products(spark, source):
    typed = jobs.typed(spark, source)
    n = typed.count()
    counts = Counter(r[0] for r in typed.select("sale_product_id").collect() if r[0] is not None)
    got = {r.product_src_id: r.rows for r in jobs.frequent_products(spark, source).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - counts[p]) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_prediction_accuracy_on_held_out_products(spark, data_dir, folder):
    out = jobs.pet_category_prediction(spark, str(data_dir / folder)).collect()
    names = {r.name for r in jobs.dim_pet_category(spark, str(data_dir / folder)).collect()}
    assert all(r.predicted in names for r in out)
    assert len(out) == jobs.dim_product(spark, str(data_dir / folder)).count()
    held = [r for r in out if r.product_src_id % 5 == 0 and r.pet_category is not None]
    assert held and sum(r.predicted == r.pet_category for r in held) / len(held) >= 0.8
