"""Text normalisation: placeholder tokens, whitespace, slugs and state codes."""

from __future__ import annotations

from pyspark.sql import Column

from brasa.functions._util import expr, lit, lit_list, sql

# Placeholder tokens that the people-data systems use for "no value" (compared after trim and lower).
PEOPLE_NULL_TOKENS = ["", "null", "none", "nan", "na", "n/a", "--", "???"]

# Accented letters folded by slugs, and their plain counterparts, position by position.
SLUG_ACCENTED = "áàãâäéèêëíìîïóòõôöúùûüç"
SLUG_PLAIN = "aaaaaeeeeiiiiooooouuuuc"

# Slug values that mean "no value" in the marketing systems; finance also treats 'null' so.
SLUG_NULL_TOKENS_MARKETING = ["n/a", "na", "--", "???"]
SLUG_NULL_TOKENS_FINANCE = ["n/a", "na", "--", "???", "null"]


def null_tokens_sql(x: str, tokens: list[str] | None = None) -> str:
    trimmed = f"trim({x})"
    return f"CASE WHEN lower({trimmed}) IN ({lit_list(tokens or PEOPLE_NULL_TOKENS)}) THEN CAST(NULL AS STRING) ELSE {trimmed} END"


def clean_text_sql(x: str, lower: bool = False) -> str:
    out = f"regexp_replace({null_tokens_sql(x)}, {lit(r'\s+')}, ' ')"
    return f"lower({out})" if lower else out


def slugify_sql(x: str) -> str:
    return f"replace(translate(trim(lower({x})), {lit(SLUG_ACCENTED)}, {lit(SLUG_PLAIN)}), ' ', '_')"


def state_code_sql(x: str) -> str:
    return f"upper(regexp_replace({clean_text_sql(x)}, '[^A-Za-z]', ''))"


def null_tokens(c: str, tokens: list[str] | None = None) -> Column:
    """Trim a text value and turn placeholder tokens (any case) into NULL."""
    return expr(null_tokens_sql(sql(c), tokens))


def clean_text(c: str, lower: bool = False) -> Column:
    """Null tokens, then collapse every whitespace run to one space; optionally lower-case. Accents stay."""
    return expr(clean_text_sql(sql(c), lower))


def slugify(c: str) -> Column:
    """Lower, trim, fold accented vowels and cedilla, and turn each space into '_'.

    Placeholder detection is separate because marketing drops such rows while finance nulls the value.
    """
    return expr(slugify_sql(sql(c)))


def replace_literal(c: str, old: str, new: str = "") -> Column:
    """Replace every occurrence of a fixed substring (no regex)."""
    return expr(f"replace({sql(c)}, {lit(old)}, {lit(new)})")


def state_code(c: str) -> Column:
    """Typed text with only ASCII letters kept, upper-cased ('s.p.' becomes 'SP')."""
    return expr(state_code_sql(sql(c)))
