"""Landing deliveries: CSV export files delivered as (delivery, record_no, record text).

Parsing runs in the JVM with two regular expressions, no Python per row:

* a record is well formed when it matches ``FIELD(,FIELD)*`` in full, where a
  field is any sequence of double-quoted text (a doubled quote inside stands for one
  quote; commas and line breaks are allowed) and text without commas or quotes;
* fields are the successive matches of ``,FIELD`` over ``',' + record``.

An unquoted empty field is NULL, a quoted empty field is ``''``; all other text is
kept exactly.  Quantifiers are possessive, so long quoted descriptions are matched
without backtracking or deep recursion.

A delivery's status is decided from its records and from the other deliveries of
the same file name: only the latest delivery of a file counts (latest arrival, then
highest delivery id); it is rejected whole if it holds fewer data records than it
declares, or any data record is malformed (not exactly 50 fields, or an
unterminated quote).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.model import STAGING_COLUMNS

QUOTED = r'"(?:[^"]++|"")*+"'
UNQUOTED = r'[^,"]++'
FIELD = f"(?:{QUOTED}|{UNQUOTED})*+"
RECORD = rf"\A{FIELD}(?:,{FIELD})*+\z"
NEXT_FIELD = f",({FIELD})"

FIELD_COUNT = len(STAGING_COLUMNS)

STATUSES = ("accepted", "superseded", "truncated", "malformed")


def split_fields(record: Column) -> Column:
    """The raw fields of a record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(NEXT_FIELD), 1)


def field_value(raw: Column) -> Column:
    """NULL for an unquoted empty field; unquoted text as is; quoted text unescaped."""
    # Without the quotes around each quoted stretch only doubled quotes are left.
    bare = F.regexp_replace(raw, r'"((?:[^"]++|"")*+)"', "$1")
    return (
        F.when(raw == "", F.lit(None).cast(T.StringType()))
        .when(raw.contains('"'), F.replace(bare, F.lit('""'), F.lit('"')))
        .otherwise(raw)
    )


def data_records(records: DataFrame) -> DataFrame:
    """Distinct data records (record_no above 0, record not empty), one row per
    (delivery_id, record_no), with their raw fields and a malformed flag."""
    recs = (records.where((F.col("record_no") > 0) & (F.col("record") != ""))
            .select("delivery_id", "record_no", "record")
            .dropDuplicates(["delivery_id", "record_no"]))
    fields = split_fields(F.col("record"))
    well_formed = F.col("record").rlike(RECORD)
    return recs.select(
        "delivery_id", "record_no", fields.alias("fields"),
        (~well_formed | (F.size(fields) != FIELD_COUNT)).alias("malformed"),
    )


def delivery_status(files: DataFrame, records: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per delivery: delivery_id, file_name, arrived_at, declared_records,
    data_records and status (accepted, superseded, truncated or malformed)."""
    parsed = parsed if parsed is not None else data_records(records)
    per = parsed.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("data_records"),
        F.max(F.col("malformed").cast("int")).alias("_bad"),
    )
    latest = files.groupBy("file_name").agg(
        F.max(F.struct("arrived_at", "delivery_id")).alias("_latest"))
    d = (files.join(per, "delivery_id", "left")
         .join(latest, "file_name", "left"))
    n = F.coalesce(F.col("data_records"), F.lit(0)).cast(T.LongType())
    status = (
        F.when(F.col("_latest.delivery_id") != F.col("delivery_id"), "superseded")
        .when(F.col("declared_records").isNotNull() & (n < F.col("declared_records")), "truncated")
        .when(F.coalesce(F.col("_bad"), F.lit(0)) == 1, "malformed")
        .otherwise("accepted")
    )
    return d.select("delivery_id", "file_name", "sender", "arrived_at", "declared_records",
                    n.alias("data_records"), status.alias("status"))


def staging_rows(parsed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Parsed records of the given deliveries bound by position to the 50 staging
    columns, with delivery_id, file_name and record_no."""
    rows = parsed.join(deliveries.select("delivery_id", "file_name"), "delivery_id")
    values = [field_value(F.get(F.col("fields"), i)).alias(c) for i, c in enumerate(STAGING_COLUMNS)]
    return rows.select("delivery_id", "file_name", "record_no", *values)
