"""Safe ratios and exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column

from brasa.functions._util import expr, sql


def safe_ratio(num: str, den: str, scale: float = 1.0, zero_value: float | None = None) -> Column:
    """num / den × scale as a double; `zero_value` (NULL by default) unless den is positive."""
    n, d = f"CAST({sql(num)} AS DOUBLE)", f"CAST({sql(den)} AS DOUBLE)"
    otherwise = "NULL" if zero_value is None else repr(float(zero_value))
    return expr(f"CASE WHEN {d} > 0 THEN {n} / {d} * {float(scale)!r} ELSE {otherwise} END")


def round_half_up(num: str, den: str, places: int) -> Column:
    """num / den rounded half away from zero at `places` decimals, from the exact decimal quotient.

    Rounding the exact quotient, not its binary approximation, makes 1.005 round to 1.01.  NULL when
    den is 0 or NULL.
    """
    n, d = f"CAST({sql(num)} AS DECIMAL(20,0))", f"CAST({sql(den)} AS DECIMAL(20,0))"
    return expr(f"CAST(CASE WHEN {d} != 0 THEN round({n} / {d}, {int(places)}) END AS DOUBLE)")
