"""The weekly forecast on hand-built facts: a category whose weekly revenue grows by
a fixed step is extrapolated exactly; weeks without sales count as zero."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dimforge.plans.learning import weekly_revenue_forecast


def test_linear_series_is_extrapolated(spark):
    start = dt.date(2024, 1, 1)  # a Monday
    # Made-up facts: product 1 sells 100 + 10 * week in each of 26 weeks.
    facts = [(w + 1, int((start + dt.timedelta(weeks=w)).strftime("%Y%m%d")), 1, Decimal(100 + 10 * w))
             for w in range(26)]
    fact = spark.createDataFrame(facts, "sale_id long, sale_date_key int, product_id long, total_price decimal(12,2)")
    product = spark.createDataFrame([(1, "Toy")], "product_id long, category string")
    out = weekly_revenue_forecast({"fact_sales": fact, "dim_product": product}, horizon=2).orderBy("week_start").collect()
    last = start + dt.timedelta(weeks=25)
    assert [(r.category, r.week_start) for r in out] == [("Toy", last + dt.timedelta(weeks=1)),
                                                         ("Toy", last + dt.timedelta(weeks=2))]
    assert [r.forecast_revenue for r in out] == [Decimal("360.00"), Decimal("370.00")]
