"""Column expressions shared by the operators: all built-in, all JVM-side."""

from layercake.functions.codes import decode_codes, prefer_source, standardize_values
from layercake.functions.dates import (
    as_of_date,
    invalid_int_date,
    load_stamp,
    month_start,
    null_future_dates,
    parse_int_date,
)
from layercake.functions.measures import breaks_amount_rule, repaired_measures, to_int
from layercake.functions.text import (
    category_id,
    char_length,
    code_key,
    is_untrimmed,
    match_key,
    product_number,
    remove_chars,
    strip_prefix,
    trim_spaces,
)

__all__ = [
    "as_of_date", "breaks_amount_rule", "category_id", "char_length", "code_key",
    "decode_codes", "invalid_int_date", "is_untrimmed", "load_stamp", "match_key",
    "month_start", "null_future_dates", "parse_int_date", "prefer_source",
    "product_number", "remove_chars", "repaired_measures", "standardize_values",
    "strip_prefix", "to_int", "trim_spaces",
]
