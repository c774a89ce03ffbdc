"""How customers buy, compared with plain Python over the same small rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from dimforge.plans import buying
from dimforge.plans.anomalies import unusual_days
from dimforge.plans.buying import buying_episodes, purchase_sequences, recommend

DAY = dt.date(2023, 1, 1)


def test_episodes_split_beyond_the_gap(spark):
    at = lambda n: DAY + dt.timedelta(days=n)
    rows = [(1, at(0), 1), (1, at(30), 2), (1, at(30), None), (1, at(61), 4), (1, None, 5), (2, None, None), (3, at(9), 1), (3, at(9), 1)]
    table = spark.createDataFrame([(c, d, q, q and Decimal(q)) for c, d, q in rows],
                                  "customer_src_id int, date date, quantity int, total_price decimal(12,2)")
    got = {tuple(r)[:6] for r in buying_episodes(table).collect()}
    assert got == {(1, 1, at(0), at(30), 3, 3), (1, 2, at(61), at(61), 1, 4), (1, 0, None, None, 1, 5),
                   (2, 0, None, None, 1, None), (3, 1, at(9), at(9), 2, 2)}


def test_sequences_are_all_that_enough_customers_have(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(60), int(8 * rng.random() ** 2), DAY + dt.timedelta(days=rng.randrange(9))) for _ in range(420)]
    rows += [(None, 1, DAY), (1, None, DAY), (1, 1, None)]
    days = defaultdict(lambda: defaultdict(set))
    for customer, product, date in rows:
        if None not in (customer, product, date):
            days[customer][date].add(product)
    having = Counter()
    for own in days.values():
        found = set()
        for date in sorted(own):
            found |= {s + (p,) for s in found | {()} for p in own[date]}
        having.update(s for s in found if len(s) > 1)
    want = {s: n for s, n in having.items() if n >= 10}
    table = spark.createDataFrame(rows, "sale_customer_id int, sale_product_id int, sale_date date")
    got = purchase_sequences(table).collect()
    assert {tuple(r.products): r.customers for r in got} == want and len(got) == len(want) > 20
    assert purchase_sequences(table.limit(5)).collect() == []


def offers(spark, rows):
    out = defaultdict(dict)
    for r in recommend(spark.createDataFrame(rows, "customer int, product int")).collect():
        out[r.customer][r["rank"]] = r.product
        method = r.method
    bought = defaultdict(set)
    for customer, product in rows:
        bought[customer].add(product)
    for customer, own in out.items():
        assert sorted(own) == list(range(1, len(own) + 1)) and len(set(own.values())) == len(own)
        assert not bought[customer] & set(own.values())
    return out, method


def test_offers_follow_taste_where_there_is_any(spark):
    rng = random.Random(1)
    rows = [(c, 100 * (c % 4) + p) for c in range(200) for p in rng.sample(range(20), 9)]
    out, method = offers(spark, rows)
    assert method == "taste" and len(out) == 200
    same = [p // 100 == c % 4 for c, own in out.items() for p in own.values()]
    assert sum(same) > 0.95 * len(same)


def test_offers_follow_sales_where_taste_says_nothing(spark):
    rng = random.Random(2)
    rows = [(c, int(60 * rng.random() ** 3)) for c in range(300) for _ in range(4)] + [(300, p) for p in range(60)]
    out, method = offers(spark, rows + rows[:50])
    buyers = Counter(p for _, p in set(rows))
    assert method == "sales" and set(out) == set(range(300))  # the last one has everything
    for customer, own in out.items():
        new = sorted(set(buyers) - {p for c, p in rows if c == customer}, key=lambda p: (-buyers[p], p))
        assert [own[i] for i in range(1, 6)] == new[:5]


def test_tastes_that_cannot_win_are_not_tried_on_every_product(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(c, int(60 * rng.random() ** 3)) for c in range(300) for _ in range(4)]
    monkeypatch.setattr(buying, "offers_by_taste", None)
    assert offers(spark, rows)[1] == "sales"


def test_no_find_by_taste_is_ruled_out(spark):
    rng = random.Random(3)
    pairs = sorted({(c, c % 4 * 20 + int(20 * rng.random() ** 2)) for c in range(200) for _ in range(6)})
    rng.shuffle(pairs)
    held, bought = [spark.createDataFrame([(*p, 1.0) for p in part], "customer int, product int, times float")
                    for part in (pairs[:100], pairs[100:])]
    model = buying.fit_tastes(bought)
    found = buying.offers_by_taste(bought, 5, model).join(held, ["customer", "product"]).count()
    assert 0 < found <= buying.most_found_by_taste(model, bought, held, 5, rivals=10)
    assert found <= buying.most_found_by_taste(model, bought, held, 5) <= found + 2


def test_unusual_days(spark):
    rng = random.Random(5)
    usual = lambda n: 200 + n / 10 + (250 if n % 365 > 330 else 0) + (80 if n % 7 == 5 else 0)
    odd = set(range(40, 1000, 97))
    rows = [(DAY + dt.timedelta(days=n), int(rng.gauss(usual(n), usual(n) ** 0.5)) + (n in odd) * 150, n) for n in range(1000)]
    got = {r.n: r.unusual for r in unusual_days(spark.createDataFrame(rows, "sale_date date, sales int, n int")).collect()}
    assert sum(got[n] for n in odd) >= 0.9 * len(odd)
    assert sum(v for n, v in got.items() if n not in odd) < 10 and len(got) == 1000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_as_of_each_sale(spark, data_dir, folder):
    from dimforge import jobs

    source = str(data_dir / folder)
    history = defaultdict(list)
    for r in jobs.customer_history(spark, source).collect():
        history[r.customer_src_id].append((r.version, r.valid_from, r.email))
    sales = jobs.sales_as_of_customer(spark, source)
    rows = sales.collect()
    assert len(rows) == jobs.typed(spark, source).count() + jobs.typed_landing_rows(spark, source).count()
    for r in rows:
        if r.customer_src_id is None or r.sale_date is None:
            assert (r.version, r.email) == (None, None)
            continue
        end = dt.datetime.combine(r.sale_date, dt.time()) + dt.timedelta(days=1)
        known = [v for v in history[r.customer_src_id] if v[1] is None or v[1] < end] or [min(history[r.customer_src_id])]
        assert (r.version, r.email) == max(known)[::2]
