"""Days with more sales than season, weekday and trend explain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AROUND = 10  # days on each side that tell what is usual
SURPRISE = 4.0  # standard deviations


def _middle(values: Column) -> Column:
    """The median of an array of numbers."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_days(series: DataFrame) -> DataFrame:
    """``series`` (one row per day: sale_date, sales) with ``unusual``, true for days with far more
    sales than the days around them.

    The median of the days around follows trend and season, the yearly peak included, and one
    odd day can't move it.  Weekdays are allowed for by their median share of it.  What
    is left varies like a count does, with a variance as large as what is expected.  The windows run
    over one row per day, so their size is bounded by the calendar."""
    around = Window.orderBy("sale_date").rowsBetween(-AROUND, AROUND)
    level = series.withColumn("_level", F.greatest(_middle(F.collect_list("sales").over(around)), F.lit(1.0)))
    weekday = F.weekday("sale_date")
    shares = level.groupBy(weekday.alias("_weekday")).agg(F.median(F.col("sales") / F.col("_level")).alias("_share"))
    expected = F.greatest(F.col("_level") * F.col("_share"), F.lit(1.0))
    return level.join(F.broadcast(shares), weekday == F.col("_weekday")).withColumn(
        "unusual", F.col("sales") - expected > SURPRISE * F.sqrt(expected)).select(*series.columns, "unusual")


def daily_sales(typed: DataFrame) -> DataFrame:
    """Sales per day from the first to the last, days without any included."""
    counts = typed.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(F.count(F.lit(1)).alias("sales"))
    days = counts.agg(F.sequence(F.min("sale_date"), F.max("sale_date")).alias("d")).select(F.explode("d").alias("sale_date"))
    return days.join(counts, "sale_date", "left").select("sale_date", F.coalesce("sales", F.lit(0)).alias("sales"))
