"""Column functions shared by the loads and reports.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# month/day/four-digit year, month and day with or without a leading zero.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_PATTERN = "M/d/yyyy"

# Plain digits only: casts alone would also take tabs, line breaks and other scripts' digits.
INTEGER_SHAPE = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_SHAPE = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Characters stripped by normalize_text: spaces, tabs and line breaks.
EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Exactly ``''`` becomes NULL; white space and every other value stay."""
    return F.nullif(_col(c), F.lit(""))


def null_flag(c: Column | str) -> Column:
    """1 when the value is NULL, else 0."""
    return F.when(_col(c).isNull(), 1).otherwise(0)


def lenient_integer(c: Column | str) -> Column:
    """Decimal digits with optional sign and surrounding space, in 32 bits; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast(T.IntegerType()))


def lenient_decimal(c: Column | str, dtype: T.DecimalType = T.DecimalType(38, 18)) -> Column:
    """A signed plain or exponent number, exact; NULL for NaN, infinity or junk."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast(dtype))


def lenient_date(c: Column | str) -> Column:
    """``M/D/YYYY`` on a real calendar day; NULL for any other shape."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, DATE_PATTERN))


def _strict(raw: Column, parsed: Column, label: str, dtype: T.DataType) -> Column:
    message = F.concat(F.lit(f"cannot type {label}: '"), raw, F.lit("'"))
    # In this order the text of a good value is parsed once.
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(message).cast(dtype)))


def strict_integer(c: Column | str, label: str = "integer") -> Column:
    """As lenient_integer, but a non-NULL value that does not parse fails the query."""
    c = _col(c)
    return _strict(c, lenient_integer(c), label, T.IntegerType())


def strict_decimal(c: Column | str, label: str = "decimal") -> Column:
    c = _col(c)
    return _strict(c, lenient_decimal(c), label, T.DecimalType(38, 18))


def strict_date(c: Column | str, label: str = "date") -> Column:
    c = _col(c)
    return _strict(c, lenient_date(c), label, T.DateType())


def rescale(c: Column | str, dtype: T.DecimalType) -> Column:
    """Round half away from zero to a fixed scale; overflow fails under ANSI mode."""
    return _col(c).cast(dtype)


def date_key(c: Column | str) -> Column:
    """yyyymmdd as an integer, by arithmetic on the calendar parts."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast(T.IntegerType())


def year_of_date_key(c: Column | str) -> Column:
    return F.floor(_col(c) / 10000).cast(T.IntegerType())


def date_parts(c: Column | str) -> list[Column]:
    """year, month, day and quarter as smallint columns."""
    c = _col(c)
    return [
        F.year(c).cast(T.ShortType()).alias("year"),
        F.month(c).cast(T.ShortType()).alias("month"),
        F.dayofmonth(c).cast(T.ShortType()).alias("day"),
        F.quarter(c).cast(T.ShortType()).alias("quarter"),
    ]


def coalesce_concat(*cols: Column | str, sep: str = "|") -> Column:
    """Join fields with a separator; a NULL keeps its slot as ``''``; no escaping."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit("")) for c in cols])


def hash_key(*cols: Column | str) -> Column:
    """32-digit lower-case hex MD5 of the UTF-8 text of coalesce_concat."""
    return F.md5(coalesce_concat(*cols))


def normalize_text(c: Column | str) -> Column:
    """Strip spaces, tabs and line breaks at both ends, then lower-case."""
    return F.lower(F.regexp_replace(_col(c), EDGE_SPACE, ""))


def sort_nulls_last(cols: list[str | Column]) -> list[Column]:
    """Ascending sort orders with NULLs last, for tie-breaking and numbering."""
    return [_col(c).asc_nulls_last() for c in cols]
