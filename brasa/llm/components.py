"""Connected components of a graph given as pairs.

A node may have any number of neighbours: minima are combined before they are shuffled, and joins have
one row per node on one side, so Spark can split the other side of a join at a node with very many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.selection import keep_keys
from brasa.operators.staging import materialize

#: Once at most this many links are left (16 MB), one task follows them to their ends.
FEW_LINKS = 1_000_000


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Each pair of different ids once, the larger (`u`) before the smaller (`v`)."""
    return pairs.where(f"`{a}` <> `{b}`").select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()


def _moved(ids: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """`ids` with the ids in `column` replaced where `moves` (`id`, `component`) has them."""
    target = moves.toDF(column, "__target")
    return ids.join(target, column, "left").withColumn(column, F.coalesce("__target", column)).drop("__target")


def _followed(moves: DataFrame) -> DataFrame:
    """Moves from each id to where its moves end; every pass doubles their reach."""
    while True:
        further = moves.toDF("component", "next")
        passed = materialize(moves.join(further, "component", "left").select("id", F.coalesce("next", "component").alias("component"), F.col("next").isNotNull().alias("moved")))
        moves = passed.drop("moved")
        if passed.where("moved").isEmpty():
            return moves


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Moves from each id to the smallest one that the links (`u`, `v`) of all batches connect it with."""
    links = [np.stack([batch.column("u").to_numpy(), batch.column("v").to_numpy()]) for batch in batches]
    ids, ends = np.unique(np.concatenate([np.empty((2, 0), np.int64), *links], axis=1), return_inverse=True)
    u, v = ends.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[u] != root[v]).any():
        np.minimum.at(root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v]))
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(ids))
    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["id", "component"])


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from each id that has a smaller one in reach: `id`, `component`.

    Each round moves every id to its smallest neighbour, on to that one's and so on, and the links with it,
    until no link joins different ids.  A round at least halves the ids that still have links, however long a
    chain they form.  The last FEW_LINKS links are followed in one task.  Each round is kept in the shared folder.
    """
    edges, left = keep_keys(_ordered(links, a, b))
    found = None
    while found is None or left:
        if left <= FEW_LINKS:
            moves = keep_keys(edges.coalesce(1).mapInArrow(_joined, "id long, component long"))[0]
        else:
            moves = _followed(edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component")))
        if found is None:
            found = moves
        else:
            found = materialize(_moved(found, "component", moves).select("id", "component").unionByName(moves.join(found, "id", "left_anti")))
        if left <= FEW_LINKS:
            break
        edges, left = keep_keys(_ordered(_moved(_moved(edges, "u", moves), "v", moves), "u", "v"))
    return found
