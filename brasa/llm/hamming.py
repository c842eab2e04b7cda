"""Exact nearest neighbours of binary codes with incremental multi-index hashing.

A 64-bit code is cut into four segments, each with an index of its own.  If two codes differ in at
most 4r+s bits, then one of the first s segments differs in at most r bits or another in fewer.  So a
search looks up ever more distant segment values and stops once the kth distance found is covered.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, BITS = 4, 16
_masks: dict[int, np.ndarray] = {}


def sign_code(vector: str) -> Column:
    """A 64-bit code of an array column: bit i is set where element i is positive.

    Missing elements give unset bits, those after the 64th are ignored, and a null array has no code.
    """
    return F.expr(f"aggregate(transform(slice(`{vector}`, 1, 64), (x, i) -> if(x > 0, shiftleft(1L, i), 0L)), 0L, (a, b) -> a | b)")


def _masks_of(radius: int) -> np.ndarray:
    """All segment values with `radius` bits set."""
    if radius not in _masks:
        _masks[radius] = np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)], np.int64)
    return _masks[radius]


class SegmentIndex:
    """Codes by the value of each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = [(codes >> np.uint64(BITS * s)).astype(np.int64) & ((1 << BITS) - 1) for s in range(SEGMENTS)]
        self.orders = [np.argsort(p, kind="stable") for p in self.parts]
        self.firsts = [np.searchsorted(p[o], np.arange((1 << BITS) + 1)) for p, o in zip(self.parts, self.orders, strict=True)]

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries and distances of at least the k nearest codes, with all ties of the kth."""
        seen = np.zeros(len(self.codes), bool)
        found, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius in range(BITS + 1):
            masks = _masks_of(radius)
            for segment in range(SEGMENTS):
                values = (int(query) >> (BITS * segment) & ((1 << BITS) - 1)) ^ masks
                low, count = self.firsts[segment][values], self.firsts[segment][values + 1] - self.firsts[segment][values]
                low, count = low[count > 0], count[count > 0]
                entries = self.orders[segment][np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
                entries = entries[~seen[entries]]
                seen[entries] = True
                found = np.concatenate([found, entries])
                distances = np.concatenate([distances, np.bitwise_count(self.codes[entries] ^ query).astype(np.int64)])
                if len(found) >= k and np.partition(distances, k - 1)[k - 1] <= SEGMENTS * radius + segment:
                    return found, distances
        return found, distances


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, key: str = "id", code: str = "code", shard_rows: int = 100_000, block_rows: int = 4096) -> DataFrame:
    """The k nearest other rows of every query by Hamming distance: `query_id`, `rank`, `neighbor_id`, `distance`.

    Both inputs have a key and a 64-bit `code`; rows without a code are ignored.  Ties go to the
    smaller key, and a row is never its own neighbour.  Of rows with the same code only the k + 1
    smallest keys can appear in any result, so no more are searched.  Blocks of queries meet shards
    of codes, each pair in one task of bounded size; the shards' results are merged per query.
    """
    same = Window.partitionBy("code").orderBy("id")
    entries = codes.select(F.col(key).alias("id"), F.col(code).alias("code")).where("code is not null").distinct()
    entries = entries.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place")
    wanted = queries.select(F.col(key).alias("id"), F.col(code).alias("code")).where("code is not null").distinct()
    shards = 1 + codes.count() // shard_rows
    blocks = 1 + queries.count() // block_rows
    left = wanted.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    right = entries.withColumn("shard", F.pmod(F.xxhash64("code"), F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(shard):
            ids = shard["id"].to_numpy()
            index = SegmentIndex(shard["code"].to_numpy(np.int64).view(np.uint64))
            for query, value in zip(asked["id"], asked["code"].to_numpy(np.int64).view(np.uint64), strict=True):
                found, distances = index.nearest(value, k + 1)
                other = ids[found] != query
                best = np.lexsort([ids[found][other], distances[other]])[:k]
                rows.append(pd.DataFrame({"query_id": query, "neighbor_id": ids[found][other][best], "distance": distances[other][best]}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "neighbor_id": [], "distance": []}).astype("int64")

    near = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(search, "query_id long, neighbor_id long, distance int")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbor_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "neighbor_id", "distance")
