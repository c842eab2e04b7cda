"""Keeping or removing rows by key, and keeping tables of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.operators.staging import materialize

#: Key lists of at most this many 64-bit keys are sent to the executors; longer ones are joined by shuffle.
BROADCAST_KEYS = 1_000_000
#: Rows in a partition of a kept table of keys: some megabytes.
PARTITION_ROWS = 250_000


def keep_keys(df: DataFrame) -> tuple[DataFrame, int]:
    """A table of a few numbers a row, kept in the shared folder, and how many rows it has.

    It is read in partitions of about PARTITION_ROWS, so that the many shuffles of an iterative search write
    files by the rows that are left, not by the partitions that the first shuffle had.
    """
    kept = materialize(df)
    rows = kept.coalesce(df.sparkSession.sparkContext.defaultParallelism).count()
    return kept.coalesce(rows // PARTITION_ROWS + 1), rows


def with_keys(df: DataFrame, keys: DataFrame, key: str, keep: bool = True) -> DataFrame:
    """The rows of `df` whose key is (or, with keep=False, is not) in the one-column table `keys`."""
    keys, rows = keep_keys(keys.toDF(key).distinct())
    return df.join(F.broadcast(keys) if rows <= BROADCAST_KEYS else keys, key, "left_semi" if keep else "left_anti")
