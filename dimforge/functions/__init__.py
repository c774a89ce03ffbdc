"""Column expressions: cleaning, strict typing, rounding, calendar keys and hash keys."""

from dimforge.functions.columns import (
    blank_to_null,
    coalesce_concat,
    date_key,
    date_parts,
    hash_key,
    lenient_date,
    lenient_decimal,
    lenient_integer,
    normalize_text,
    null_flag,
    rescale,
    sort_nulls_last,
    strict_date,
    strict_decimal,
    strict_integer,
    year_of_date_key,
)
