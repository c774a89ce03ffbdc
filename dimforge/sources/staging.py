"""The all-text staging table and the CSV exports that fill it.

CSV options keep the difference between an unquoted empty field (NULL) and a quoted
one (``''``), read doubled quotes as one quote, allow line breaks inside quoted
fields and fail on a ragged row.  Columns bind by position; the header row is
skipped whatever it says.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dimforge.model import STAGING_COLUMNS, STAGING_SCHEMA
from dimforge.sources.files import new_load

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    # An unquoted empty field is NULL, a quoted one is ''.  The NUL sentinel keeps
    # Spark from also reading '' as NULL.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Exports that one task keeps open at a time.  By default Spark opens one, for which it first sorts
# all the wide rows by export, on disk if there are many.
OPEN_EXPORTS = ("spark.sql.maxConcurrentOutputFileWriters", "16")


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Scan a staging table stored as Parquet, keeping only the 50 staging columns."""
    return spark.read.parquet(path).select(*STAGING_COLUMNS)


def csv_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or more CSV exports by position into the 50 text columns.

    All files are one scan, so duplicates across files are kept.  With line breaks
    allowed in fields a file cannot be split, so parallelism comes from the file
    count; large exports should arrive as many files.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.schema(STAGING_SCHEMA)
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(list(paths))


def write_csv(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write staging rows as CSV that csv_scan reads back unchanged, if asked for in one folder
    per value of the column ``by``."""
    keys = [by] if by else []
    writer = df.select(*STAGING_COLUMNS, *keys).write.mode("errorifexists").partitionBy(*keys)
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    conf, (name, most) = df.sparkSession.conf, OPEN_EXPORTS
    before = conf.get(name)
    conf.set(name, most)
    try:
        writer.csv(path)
    finally:
        conf.set(name, before)


def declare_staging_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Declare the all-text staging table if absent, point it at ``location`` and return a
    scan of it."""
    cols = ", ".join(f"`{c}` STRING" for c in STAGING_COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    return spark.table(name)


def reload_staging(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest load below ``path`` and return a scan of that load alone, so
    a rerun does not double the table and scans opened earlier keep their files."""
    load = new_load(path)
    df.select(*STAGING_COLUMNS).write.parquet(load)
    return read_staging(df.sparkSession, load)


def load_csv_batch(spark: SparkSession, paths: Sequence[str], staging_path: str) -> DataFrame:
    """Replace the staging table's content with the rows of every given export."""
    return reload_staging(csv_scan(spark, paths), staging_path)


def staged_literal_rows(spark: SparkSession, rows: Sequence[Sequence[str | None]]) -> DataFrame:
    """Staging rows from Python values (for small hand-made batches)."""
    return spark.createDataFrame([tuple(r) for r in rows], STAGING_SCHEMA)

