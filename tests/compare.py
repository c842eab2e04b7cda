"""Comparing a Spark result with rows from another engine, as multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows: list[tuple], other_rows: list[tuple], columns: list[str]) -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs other {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y), f"row {i} column {c}: spark {x!r} vs other {y!r}\nspark {a}\nother {b}"
