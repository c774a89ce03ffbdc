"""Approximate aggregates that stay mergeable and combine map-side.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each partition builds
a small sketch, sketches merge in the shuffle, and the estimate's relative standard
error is about 1.04 / sqrt(2^lg_k).  Small counts are then made exact: a second,
cheap pass counts exactly only the groups whose estimate is below a threshold, whose
distinct values are few by definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LG_K = 14  # 16,384 buckets: about 0.8% relative standard error


def approx_distinct(col: str, lg_k: int = DEFAULT_LG_K) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], exact_below: int = 1000,
                           lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row with an estimated distinct count per column; a column whose estimate
    suggests at most ``exact_below`` values is counted exactly instead."""
    est = df.agg(*[approx_distinct(c, lg_k).alias(c) for c in columns]).first()
    margin = 1.1
    small = [c for c in columns if est[c] <= exact_below * margin]
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in small]).first() if small else None
    values = tuple(int(exact[c]) if c in small else int(est[c]) for c in columns)
    schema = T.StructType([T.StructField(c, T.LongType(), False) for c in columns])
    return df.sparkSession.createDataFrame([values], schema)


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, exact_below: int = 100,
                       lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per group of ``keys``: rows (exact) and an estimate of distinct ``col``; groups
    whose estimate is small are recounted exactly, with a join restricted to them."""
    est = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                approx_distinct(col, lg_k).alias("_est"))
    small = est.where(F.col("_est") <= int(exact_below * 1.1) + 1).select(*keys)
    exact = df.join(small, list(keys), "left_semi").groupBy(*keys).agg(
        F.count_distinct(col).alias("_exact"))
    out = est.join(exact, list(keys), "left")
    return out.select(*keys, "rows", F.coalesce("_exact", "_est").cast(T.LongType()).alias(col))
