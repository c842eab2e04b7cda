"""Row hashes, hashed surrogate keys and integer date keys."""

from __future__ import annotations

from pyspark.sql import Column

from brasa.functions._util import expr, lit, sql

KEY_SEPARATOR = "||"


def row_hash(*cols: str) -> Column:
    """Lower-case hex SHA-256 of the columns as text, NULL as '', joined by '||'.

    NULL and '' hash alike on purpose: the hash identifies the landed content, not its nullness.
    """
    parts = ", ".join(f"coalesce(CAST({sql(c)} AS STRING), '')" for c in cols)
    return expr(f"sha2(concat_ws({lit(KEY_SEPARATOR)}, {parts}), 256)")


def surrogate_key(prefix: str, c: str) -> Column:
    """Lower-case hex SHA-256 of prefix + '||' + id as decimal text; NULL id gives NULL."""
    x = sql(c)
    return expr(f"CASE WHEN {x} IS NOT NULL THEN sha2(concat({lit(prefix + KEY_SEPARATOR)}, CAST({x} AS STRING)), 256) END")


def date_key(c: str) -> Column:
    """A date as the integer yyyyMMdd; NULL stays NULL."""
    x = sql(c)
    return expr(f"CAST(year({x}) * 10000 + month({x}) * 100 + day({x}) AS INT)")
