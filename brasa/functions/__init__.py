"""Column functions: text cleaning, parsing, documents and masks, keys, calendars and ratios.

Every function maps Columns to a Column made only of Spark's built-in expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from brasa.functions.calendar import date_parts, date_span, day_spine, month_expand
from brasa.functions.documents import (
    digits_only,
    mask_email,
    mask_email_hidden,
    mask_middle,
    tax_id_format,
    tax_id_valid,
)
from brasa.functions.keys import date_key, row_hash, surrogate_key
from brasa.functions.parse import (
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_int,
    parse_signed_count,
    parse_time,
    parse_timestamp,
    safe_cast,
)
from brasa.functions.ratios import round_half_up, safe_ratio
from brasa.functions.text import clean_text, null_tokens, replace_literal, slugify, state_code

__all__ = [
    "clean_text",
    "date_key",
    "date_parts",
    "date_span",
    "day_spine",
    "digits_only",
    "mask_email",
    "mask_email_hidden",
    "mask_middle",
    "month_expand",
    "null_tokens",
    "parse_boolean",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "parse_signed_count",
    "parse_time",
    "parse_timestamp",
    "replace_literal",
    "round_half_up",
    "row_hash",
    "safe_cast",
    "safe_ratio",
    "slugify",
    "state_code",
    "surrogate_key",
    "tax_id_format",
    "tax_id_valid",
]
