"""Vector columns: the rows whose vectors can be computed with, and their values as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is neither null nor empty and holds no null or non-finite entry.

    Vectors of a different length than most can't be compared with the others and go as well.
    """
    column = f"`{vector}`"
    rows = df.where(f"size({column}) > 0 and forall({column}, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))")
    common = rows.groupBy(F.size(F.col(column)).alias("entries")).count().orderBy(F.desc("count"), F.desc("entries")).first()
    return rows.where(F.size(F.col(column)) == common["entries"]) if common else rows


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, whose lists have one length, as a two-dimensional array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
