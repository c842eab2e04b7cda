"""Joins, aggregates and windows shared by the domain tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str], order: list[str], value: str, alias: str | None = None) -> DataFrame:
    """Per key, `value` of the row that is first in `order` (ties broken by every order column).

    A min over a struct is a plain aggregate, so it combines map-side: a key with a huge number of
    rows is reduced before the shuffle instead of being sorted inside one task.
    """
    ordered = F.struct(*[F.col(c) for c in order], F.col(value).alias("__v"))
    return df.groupBy(*keys).agg(F.min(ordered)["__v"].alias(alias or value))


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, parent_key: str, allow_null: bool = False) -> DataFrame:
    """Child rows whose key is not a parent key; NULL keys count unless allowed."""
    keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    missing = child.join(keys, child[fk] == keys["__pk"], "left_anti")
    return missing.filter(F.col(fk).isNotNull()) if allow_null else missing


def align_metrics(frames: list[DataFrame], keys: list[str], measures: list[str]) -> DataFrame:
    """Align several aggregates on shared keys: union by name, then sum per key.

    Unlike a chain of full outer joins this gives exactly one row per key, NULL keys included, and
    needs one shuffle instead of one per join.  A measure absent from a frame counts as NULL there.
    """
    parts = []
    for f in frames:
        cols = [F.col(k) for k in keys] + [
            (F.col(m) if m in f.columns else F.lit(None).cast("bigint")).alias(m) for m in measures
        ]
        parts.append(f.select(*cols))
    unioned = reduce(lambda a, b: a.unionByName(b), parts)
    return unioned.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def share_of_total(value: str, partition: list[str]) -> Column:
    """The partition's total of `value`, for a row's share of it."""
    return F.sum(value).over(Window.partitionBy(*partition))


def duplicate_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their count."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)
