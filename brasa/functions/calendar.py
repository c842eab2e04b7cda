"""Calendars: date parts, day spines, month expansion and inclusive spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.functions._util import expr, sql


def date_parts(d: str, weekday: str = "full") -> dict[str, Column]:
    """Year, month, day, quarter, yyyy-MM, English month name and weekday name ('Monday' or 'Mon')."""
    x = sql(d)
    return {
        "ano": expr(f"year({x})"),
        "mes": expr(f"month({x})"),
        "dia": expr(f"day({x})"),
        "ano_mes": expr(f"date_format({x}, 'yyyy-MM')"),
        "trimestre": expr(f"quarter({x})"),
        "nome_mes": expr(f"date_format({x}, 'MMMM')"),
        "dia_semana": expr(f"date_format({x}, '{'EEEE' if weekday == 'full' else 'E'}')"),
    }


def day_spine(bounds: DataFrame, start: str, end: str, name: str = "data") -> DataFrame:
    """One row per day from `start` to `end` (both included) for each row of `bounds`.

    `bounds` is normally the one-row result of a min/max aggregate, so the plan keeps the bounds on
    the executors instead of bringing them to the driver.  Missing or inverted bounds give no rows.
    """
    s, e = sql(start), sql(end)
    days = expr(f"CASE WHEN {s} IS NOT NULL AND {e} IS NOT NULL AND {s} <= {e} THEN sequence({s}, {e}, INTERVAL 1 DAY) END")
    return bounds.select(F.explode(days).alias(name))


def month_expand(start: str, end: str) -> Column:
    """Array of first days of every month from start's month to end's month; empty when start > end."""
    s, e = f"trunc({sql(start)}, 'MM')", f"trunc({sql(end)}, 'MM')"
    return expr(f"CASE WHEN {s} <= {e} THEN sequence({s}, {e}, INTERVAL 1 MONTH) ELSE CAST(array() AS ARRAY<DATE>) END")


def date_span(start: str, end: str) -> Column:
    """Inclusive number of days from start to end (end − start + 1); NULL if either is NULL."""
    return expr(f"CAST(datediff({sql(end)}, {sql(start)}) + 1 AS INT)")
