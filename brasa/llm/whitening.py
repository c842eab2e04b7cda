"""Whitening of embeddings from the distinct vectors among them.

Entries are put on a fixed grid, so copies and near copies become equal vectors.  Each distinct vector is
kept once, with the number of its rows; a fit weighs it by one or by that number.  Its covariance is a
weighted matrix product of centred blocks, one small matrix a task.  Each distinct vector is whitened once
and joined back to its rows, so a vector that a third of all rows share costs no more than any other.

Sums over the grid are exact integers: a row's centred vector is (n * x - sums) / n, without the rounding
that subtracting a mean of large numbers would bring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.vectors import matrix, whole_vectors
from brasa.operators.staging import materialize

#: Grid values are kept within this distance from the offset.
GRID_LIMIT = 1 << 31


@dataclass(frozen=True)
class Whitening:
    """Total weight and sums of the fitted vectors, and their main axes: unit vectors in rows, variances falling."""

    weight: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.weight * x - self.sums) / self.weight

    def project(self, x: np.ndarray) -> np.ndarray:
        """Coordinates on the axes, scaled to a variance of one; 0 on axes without variance."""
        scale = np.sqrt(self.variances)
        return self.centred(x) @ self.axes.T * np.divide(1, scale, out=np.zeros_like(scale), where=scale > 0)

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """The exact squared distance of each n * x from the sums."""
        away = self.weight * x - self.sums
        largest = int(np.abs(away).max(initial=0))
        if largest * largest * away.shape[1] >= 1 << 63:
            away = away.astype(object)
        return [Decimal(int(d)) for d in (away * away).sum(axis=1)]


def on_grid(vector: str, steps: int, offset: int) -> str:
    """SQL for a vector's entries as whole steps of 1 / `steps`, rounded down, plus `offset`."""
    return f"transform(`{vector}`, c -> {offset} + cast(greatest(least(floor(double(c) * {steps}), {GRID_LIMIT}), -{GRID_LIMIT}) as long))"


def _summed(df: DataFrame, columns: list[str], block: Callable[..., np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the matrices that `block` makes of Arrow batches, added by task and then by matrix row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = block(*(batch.column(c) for c in columns))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], names=["i", "entries"])

    def merge(parts: pa.Table) -> pa.Table:
        total = matrix(parts.column("entries").combine_chunks()).sum(axis=0)
        return pa.table({"i": parts.column("i").slice(0, 1), "entries": pa.array([total.tolist()])})

    schema = f"i int, entries array<{kind}>"
    rows = df.select(columns).mapInArrow(add, schema).groupBy("i").applyInArrow(merge, schema)
    return np.array([r["entries"] for r in rows.orderBy("i").collect()])


def covariance(df: DataFrame, values: Callable[[pa.Array], np.ndarray], column: str, weight: str, total: int) -> np.ndarray:
    """The weighted covariance of the vectors that `values` makes of a column, centred by it."""

    def block(vectors: pa.Array, weights: pa.Array) -> np.ndarray:
        centred = values(vectors)
        return (centred * weights.to_numpy()[:, None]).T @ centred

    return _summed(df, [column, weight], block, "double") / total


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit to the vectors `x` with their weights `weight`; None without any."""

    def sums(vectors: pa.Array, weights: pa.Array) -> np.ndarray:
        weight = weights.to_numpy()[:, None]
        return np.hstack([weight, weight * matrix(vectors)]).sum(axis=0, keepdims=True)

    totals = _summed(distinct, ["x", "weight"], sums, "long")
    if not len(totals):
        return None
    weight, total = int(totals[0, 0]), totals[0, 1:]
    centre = Whitening(weight, total, *[np.empty(0)] * 2, 0.0)
    values, vectors = np.linalg.eigh(covariance(distinct, lambda x: centre.centred(matrix(x)), "x", "weight", weight))
    kept = np.argsort(values)[::-1][:components]
    # Rounding leaves tiny variances on axes that have none.
    variances = np.where(values[kept] > values.max() * len(values) * 1e-14, values[kept], 0.0)
    return Whitening(weight, total, vectors[:, kept].T, variances, float(values.sum()))


def whiten(df: DataFrame, key: str, vector: str, components: int = 16, steps: int = 64, offset: int = 1_000_000, weigh_copies: bool = False) -> DataFrame:
    """Each row's vector on the main axes of all, scaled to unit variance and free of correlation.

    Returns `key`, `n` (weight of the fit), `deviation` (exact squared distance of n * x from the sums),
    `whitened` (up to `components` coordinates, largest variance first), `explained` (each axis's share of
    the variance) and `identity_error` (largest entry by which the whitened vectors' covariance differs from
    the identity).  Entries become whole steps of 1 / `steps`, rounded down, plus `offset`; equal vectors are
    fitted once, or as often as they occur with `weigh_copies`.

    Rows without a whole vector are left out (see `whole_vectors`).  Repeated rows all return.  Axes without
    any variance have coordinate and share 0 and don't count as errors.  An empty table gives an empty one.
    """
    rows = whole_vectors(df, vector).select(F.col(f"`{key}`").alias("key"), F.expr(on_grid(vector, steps, offset)).alias("x"))
    counted = rows.groupBy("x").agg(F.count("*").alias("copies"))
    distinct = materialize(counted.select("x", (F.col("copies") if weigh_copies else F.lit(1).cast("long")).alias("weight")))
    model = fit_whitening(distinct, components)
    result = "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"
    if model is None:
        placed, error, explained = distinct.mapInArrow(lambda batches: iter(()), result), 0.0, []
    else:

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = matrix(batch.column("x"))
                    columns = [batch.column("x"), batch.column("weight"), pa.array(model.deviations(x), pa.decimal128(38, 0)), pa.array(model.project(x).tolist(), pa.list_(pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["x", "weight", "deviation", "whitened"])

        placed = materialize(distinct.mapInArrow(place, result))
        means = _summed(placed, ["whitened", "weight"], lambda w, n: (matrix(w) * n.to_numpy()[:, None]).sum(axis=0, keepdims=True), "double")[0] / model.weight
        spread = covariance(placed, lambda w: matrix(w) - means, "whitened", "weight", model.weight)
        error = float(np.abs(spread - np.diag((model.variances > 0).astype(float))).max())
        explained = (model.variances / (model.total_variance or 1.0)).tolist()
    return rows.join(placed, "x").select(
        F.col("key").alias(key),
        F.lit(model.weight if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
