"""Helpers for building column expressions as Spark SQL text.

Every column function takes a column name or a Spark SQL expression (as text) and returns a Column
made with one `F.expr` call: composing the expression as text and handing it to Spark once is much
cheaper for the Python driver than assembling it call by call, and Spark plans it identically.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def sql(c: str) -> str:
    """SQL text for a column name (quoted) or an SQL expression (kept as is)."""
    if not isinstance(c, str):
        raise TypeError("column functions take a column name or a Spark SQL expression as text")
    return f"`{c}`" if _IDENTIFIER.match(c) else f"({c})"


def lit(value: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lit_list(values: list[str]) -> str:
    return ", ".join(lit(v) for v in values)


def expr(text: str) -> Column:
    return F.expr(text)
