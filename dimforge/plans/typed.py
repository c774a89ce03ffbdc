"""Typing of staging rows.

``''`` becomes NULL in every column; integers, exact decimals and month/day/year
dates are parsed strictly.  ``type_strict`` fails the query on the first value that
does not parse (the whole load stops); ``type_lenient`` returns NULL instead and
``typing_failures`` reports which values fail, so bad records can be set apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.columns import (
    blank_to_null, lenient_date, lenient_decimal, lenient_integer, rescale,
    strict_date, strict_decimal, strict_integer,
)
from dimforge.model import (
    DATE_COLUMNS, DECIMAL_COLUMNS, DECIMAL_TARGETS, INTEGER_COLUMNS, STAGING_COLUMNS, typed_name,
)


def _typed_column(c: str, strict: bool) -> Column:
    raw = blank_to_null(F.col(c))
    if c in INTEGER_COLUMNS:
        value = strict_integer(raw, c) if strict else lenient_integer(raw)
    elif c in DECIMAL_COLUMNS:
        value = strict_decimal(raw, c) if strict else lenient_decimal(raw)
    elif c in DATE_COLUMNS:
        value = strict_date(raw, c) if strict else lenient_date(raw)
    else:
        value = raw
    return value.alias(typed_name(c))


def type_strict(staging: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows, one per staging row; any untypable value fails the query."""
    return staging.select(*keep, *[_typed_column(c, True) for c in STAGING_COLUMNS])


def type_lenient(staging: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows where an untypable value becomes NULL instead of failing."""
    return staging.select(*keep, *[_typed_column(c, False) for c in STAGING_COLUMNS])


def value_fails(c: str, check_overflow: bool = True) -> Column:
    """True when the raw value of staging column ``c`` is present but does not type,
    or (for decimals) would overflow its warehouse column after rounding."""
    raw = blank_to_null(F.col(c))
    if c in INTEGER_COLUMNS:
        bad = lenient_integer(raw).isNull()
    elif c in DECIMAL_COLUMNS:
        parsed = lenient_decimal(raw)
        bad = parsed.isNull()
        if check_overflow:
            bad = bad | parsed.try_cast(DECIMAL_TARGETS[c]).isNull()
    elif c in DATE_COLUMNS:
        bad = lenient_date(raw).isNull()
    else:
        return F.lit(False)
    return raw.isNotNull() & bad


CHECKED_COLUMNS = [c for c in STAGING_COLUMNS
                   if c in INTEGER_COLUMNS or c in DECIMAL_COLUMNS or c in DATE_COLUMNS]


def typing_failures(staging: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per staging row with at least one failing value: ``keys``,
    first_column (first failing column in staging order), raw_value and
    failed_columns."""
    flags = [value_fails(c).alias(f"_bad_{c}") for c in CHECKED_COLUMNS]
    flagged = staging.select(*keys, *CHECKED_COLUMNS, *flags)
    count = sum((F.col(f"_bad_{c}").cast(T.IntegerType()) for c in CHECKED_COLUMNS), F.lit(0))
    first_col = F.coalesce(*[F.when(F.col(f"_bad_{c}"), F.lit(c)) for c in CHECKED_COLUMNS])
    first_raw = F.coalesce(*[F.when(F.col(f"_bad_{c}"), F.col(c)) for c in CHECKED_COLUMNS])
    return (
        flagged.select(*keys, first_col.alias("first_column"), first_raw.alias("raw_value"),
                       count.cast(T.IntegerType()).alias("failed_columns"))
        .where(F.col("failed_columns") > 0)
    )


def rounded(c: str) -> Column:
    """A typed decimal staging column rounded to its warehouse column type."""
    return rescale(F.col(c), DECIMAL_TARGETS[c])
