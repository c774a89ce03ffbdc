"""The published warehouse under plain SQL names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.warehouse import Published, typed_rows

TYPED_VIEW = "v_mock_data_norm"


def open_views(spark: SparkSession, published: Published) -> list[str]:
    """Register temporary views of the nine tables and of the typed rows behind their
    sales, all of one version, be it from a refresh, a merge or its upkeep; returns their names.

    Versions are never rewritten, so the views keep showing this one when another is
    published; opening them again shows the newest."""
    frames = {**published.tables, TYPED_VIEW: typed_rows(spark, published.root, published.version)}
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)


def describe_views(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, position, column_name, data_type, filled) for every column of the views;
    ``filled`` counts the rows in which the column is not NULL."""
    parts = []
    for name in names:
        view = spark.table(name)
        counts = view.agg(*[F.count(F.col(c)).alias(c) for c in view.columns])
        parts.append(counts.select(F.lit(name).alias("view_name"), F.explode(F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("filled"))
            for i, f in enumerate(view.schema.fields, 1)])).alias("c")).select("view_name", "c.*"))
    return reduce(DataFrame.unionByName, parts)
