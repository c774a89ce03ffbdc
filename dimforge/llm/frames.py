"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import work_dir

FREQUENT = 1000  # a key on at least one row in so many is frequent, so there are no more such keys


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path below the shared work folder."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back: later steps start from
    the files, whichever executors are lost, and costly columns are computed once."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_of(df: DataFrame, column: str):
    """A text column with NULL as the empty text."""
    return F.coalesce(df[column], F.lit(""))


def look_up(rows: DataFrame, values: DataFrame, key: str, uses: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``values`` (one row per ``key``), NULL where there is none.

    ``uses`` names the column telling how many of the ``total`` rows have the key.  The few frequent
    keys are broadcast, so their rows stay where they are instead of meeting in one task."""
    often = F.col(uses) * FREQUENT >= total
    frequent = F.broadcast(values.where(often).drop(uses))
    rare = rows.join(frequent.select(key), key, "left_anti").join(values.where(~often).drop(uses), key, "left")
    return rows.join(frequent, key).unionByName(rare)
