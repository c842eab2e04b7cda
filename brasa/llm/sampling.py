"""Deterministic samples of bounded size for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 40


def bounded_sample(df: DataFrame, key: str | Column, rows: int) -> DataFrame:
    """About `rows` rows of `df` (all, if it has fewer), chosen by a hash of `key`.

    The choice depends only on the keys, so repeated runs and recomputed partitions agree.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(_STEPS)) < int(_STEPS * rows / total))
