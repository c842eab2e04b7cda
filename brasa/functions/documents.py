"""Tax ids, digit-only documents and masks for personal data."""

from __future__ import annotations

from pyspark.sql import Column

from brasa.functions._util import expr, lit, sql

# Tax-id lengths: personal (CPF) and company (CNPJ).
PERSONAL_TAX_ID_DIGITS = 11
COMPANY_TAX_ID_DIGITS = 14


def digits_only_sql(x: str, null_as_empty: bool = False) -> str:
    out = f"regexp_replace({x}, '[^0-9]', '')"
    return f"coalesce({out}, '')" if null_as_empty else out


def digits_only(c: str, null_as_empty: bool = False) -> Column:
    """Keep only digits (leading zeros stay).  NULL stays NULL unless `null_as_empty`."""
    return expr(digits_only_sql(sql(c), null_as_empty))


def tax_id_valid(c: str, length: int) -> Column:
    """True when the digit string is present and has exactly `length` digits; no check digits."""
    x = sql(c)
    return expr(f"coalesce({x} IS NOT NULL AND length({x}) = {int(length)}, false)")


def tax_id_format(c: str) -> Column:
    """11 digits as ###.###.###-##, 14 digits as ##.###.###/####-##, anything else NULL."""
    x = sql(c)
    return expr(
        f"CASE WHEN {x} RLIKE {lit(r'^\d{11}$')} "
        f"THEN regexp_replace({x}, {lit(r'^(\d{3})(\d{3})(\d{3})(\d{2})$')}, '$1.$2.$3-$4') "
        f"WHEN {x} RLIKE {lit(r'^\d{14}$')} "
        f"THEN regexp_replace({x}, {lit(r'^(\d{2})(\d{3})(\d{3})(\d{4})(\d{2})$')}, '$1.$2.$3/$4-$5') END"
    )


def mask_middle(c: str, head: int = 3, tail: int = 2, stars: int = 5) -> Column:
    """Head characters, a run of stars, tail characters.  NULL stays NULL.

    A value no longer than head + tail would be revealed whole, so it becomes the stars alone.
    """
    x, star_text = sql(c), lit("*" * stars)
    return expr(
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) WHEN length({x}) <= {head + tail} THEN {star_text} "
        f"ELSE concat(substring({x}, 1, {head}), {star_text}, right({x}, {tail})) END"
    )


def mask_email(c: str, keep: int = 2, stars: str = "***") -> Column:
    """First `keep` characters of the user, the stars, '@' and the domain; NULL without an '@'.

    The domain is the text between the first '@' and any further '@'.
    """
    x = sql(c)
    return expr(
        f"CASE WHEN instr({x}, '@') > 0 THEN concat(substring(split_part({x}, '@', 1), 1, {keep}), "
        f"{lit(stars + '@')}, split_part({x}, '@', 2)) END"
    )


def mask_email_hidden_sql(x: str, keep: int = 2, stars: str = "****") -> str:
    at = f"instr({x}, '@')"
    user = f"CASE WHEN {at} > 0 THEN substring({x}, 1, {at} - 1) ELSE {x} END"
    domain = f"CASE WHEN {at} > 0 THEN substring({x}, {at} + 1) ELSE '' END"
    shown = f"CASE WHEN length({user}) <= {keep} THEN '' ELSE substring({user}, 1, {keep}) END"
    return f"CASE WHEN {x} IS NOT NULL THEN concat({shown}, {lit(stars + '@')}, {domain}) END"


def mask_email_hidden(c: str, keep: int = 2, stars: str = "****") -> Column:
    """Reader-facing mask: `keep` characters + stars + '@domain'; a user part of `keep` characters or
    fewer shows only the stars, so nothing is revealed whole.  NULL stays NULL."""
    return expr(mask_email_hidden_sql(sql(c), keep, stars))
