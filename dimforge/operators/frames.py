"""Small row-level DataFrame steps shared by the loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_rename(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename: ``{new_name: old_name}``."""
    return rows.select(*[F.col(old).alias(new) for new, old in mapping.items()])


def filter_not_null(rows: DataFrame, column: str) -> DataFrame:
    return rows.where(F.col(column).isNotNull())


def load_timestamp(rows: DataFrame, at: dt.datetime, name: str = "loaded_at") -> DataFrame:
    """Stamp every row with one load time."""
    return rows.withColumn(name, F.lit(at).cast(T.TimestampType()))
