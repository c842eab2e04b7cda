"""Parsers from source text to typed values.  A value that does not parse becomes NULL, never an error.

Each date or time layout is guarded by a regular expression for the whole text, so a layout matches
only when the text has exactly that shape ('2022-5-1' does not match 'yyyy-MM-dd'); Spark's strict
parser then rejects impossible dates such as 31/02/2022.
"""

from __future__ import annotations

from pyspark.sql import Column

from brasa.functions._util import expr, lit, lit_list, sql

# Date layouts, each with the shape of text it accepts, tried in this order.
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
    "dd-MM-yyyy": r"^\d{2}-\d{2}-\d{4}$",
    "dd/MM/yyyy": r"^\d{2}/\d{2}/\d{4}$",
    "yyyy/MM/dd": r"^\d{4}/\d{2}/\d{2}$",
}
# Marketing and finance read three layouts; the people systems also write yyyy/MM/dd.
COMMERCE_DATE_FORMATS = ["yyyy-MM-dd", "dd-MM-yyyy", "dd/MM/yyyy"]
PEOPLE_DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "yyyy/MM/dd"]

# Timestamp layouts, each with the shape of text it accepts, tried in this order.  A bare date fails.
TIMESTAMP_LAYOUTS = {
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    "dd/MM/yyyy HH:mm:ss": r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd'T'HH:mm:ss": r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd HH:mm:ss.SSS": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$",
}

# Time layouts: a time of day alone or after a date.
TIME_LAYOUTS = {
    "HH:mm:ss": r"^\d{2}:\d{2}:\d{2}$",
    "HH:mm": r"^\d{2}:\d{2}$",
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd HH:mm": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$",
}

# Boolean spellings accepted after trim and lower-case.
TRUE_TOKENS = ["true", "t", "1", "sim", "s", "yes", "y"]
FALSE_TOKENS = ["false", "f", "0", "nao", "n", "no"]


def parse_date_sql(x: str, formats: list[str] | None = None) -> str:
    tries = [
        f"CASE WHEN {x} RLIKE {lit(DATE_LAYOUTS[fmt])} THEN try_to_date({x}, {lit(fmt)}) END"
        for fmt in (formats or COMMERCE_DATE_FORMATS)
    ]
    return f"coalesce({', '.join(tries)})"


def parse_timestamp_sql(x: str) -> str:
    t = f"trim({x})"
    tries = [f"CASE WHEN {t} RLIKE {lit(rx)} THEN try_to_timestamp({t}, {lit(fmt)}) END" for fmt, rx in TIMESTAMP_LAYOUTS.items()]
    return f"coalesce({', '.join(tries)})"


def parse_time_sql(x: str) -> str:
    t = f"trim({x})"
    tries = [f"CASE WHEN {t} RLIKE {lit(rx)} THEN try_to_timestamp({t}, {lit(fmt)}) END" for fmt, rx in TIME_LAYOUTS.items()]
    return f"date_format(coalesce({', '.join(tries)}), 'HH:mm:ss')"


def parse_int_sql(x: str, type_name: str = "int") -> str:
    return f"try_cast(regexp_replace({x}, '[^0-9-]', '') AS {type_name})"


def parse_signed_count_sql(x: str) -> str:
    return f"CASE WHEN {x} RLIKE '^-?[0-9]+$' THEN try_cast({x} AS BIGINT) END"


def parse_decimal_sql(x: str, precision: int = 18, scale: int = 2) -> str:
    return f"try_cast(replace(regexp_replace({x}, '[^0-9,.-]', ''), ',', '.') AS DECIMAL({precision},{scale}))"


def parse_boolean_sql(x: str) -> str:
    v = f"lower(trim({x}))"
    return f"CASE WHEN {v} IN ({lit_list(TRUE_TOKENS)}) THEN true WHEN {v} IN ({lit_list(FALSE_TOKENS)}) THEN false END"


def parse_date(c: str, formats: list[str] | None = None) -> Column:
    """First layout that matches the whole text and gives a real date, else NULL."""
    return expr(parse_date_sql(sql(c), formats))


def parse_timestamp(c: str) -> Column:
    """Trimmed text in the first matching timestamp layout, else NULL (session time zone)."""
    return expr(parse_timestamp_sql(sql(c)))


def parse_time(c: str) -> Column:
    """A time of day as 'HH:mm:ss' text, alone or after a yyyy-MM-dd date; NULL otherwise."""
    return expr(parse_time_sql(sql(c)))


def parse_int(c: str, type_name: str = "int") -> Column:
    """Keep digits and '-', then read as an integer: '1.200 un' is 1200 and '12.5' is 125."""
    return expr(parse_int_sql(sql(c), type_name))


def parse_signed_count(c: str) -> Column:
    """A count written as an optional '-' followed by digits, as a bigint; anything else is NULL."""
    return expr(parse_signed_count_sql(sql(c)))


def parse_decimal(c: str, precision: int = 18, scale: int = 2) -> Column:
    """Keep digits and '-,.', turn ',' into '.', read as a decimal rounded half up.

    'R$ 12,50' is 12.50 and '1.005' is 1.01; '1.234,56' and words are NULL.
    """
    return expr(parse_decimal_sql(sql(c), precision, scale))


def parse_boolean(c: str) -> Column:
    """true/t/1/sim/s/yes/y are true, false/f/0/nao/n/no are false, anything else is NULL."""
    return expr(parse_boolean_sql(sql(c)))


def safe_cast(c: str, type_name: str) -> Column:
    """Cast without cleaning; a value that does not convert is NULL."""
    return expr(f"try_cast({sql(c)} AS {type_name})")
