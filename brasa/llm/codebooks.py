"""Product quantisation: vectors as short codes of codebook entries, one for each part of the vector.

Codebooks are fitted by Lloyd's rounds on members that stay in place.  The parts of all vectors are dealt
to partitions by position, nearest entry and a salt, in blocks, so an entry that very many parts are nearest
to is spread over many tasks.  In a round, each task sums the members that lie in its partition, one small
row for each entry it holds; only these sums reach the driver.  When the entries have moved, each task finds
the members that are now nearest to another entry, and only those go through the next shuffle.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from brasa.llm.vectors import matrix, whole_vectors
from brasa.operators.staging import materialize

#: Steps are kept within this limit, so that squared distances are exact in 64 bits.
STEP_LIMIT = 1 << 26
#: Vectors that are compared with a codebook at once; each such slice has a salt of its own.
SLICE_VECTORS = 4096
_BLOCKS = "position int, entry int, salt int, moved boolean, members binary"


def _steps(vectors: np.ndarray, steps: int) -> np.ndarray:
    """Entries as whole steps of 1 / `steps`, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * steps), -STEP_LIMIT, STEP_LIMIT).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (the first of equally near ones) and its exact squared distance."""
    distance = np.zeros((len(parts), len(entries)), np.int64)
    for own, others in zip(parts.T, entries.T, strict=True):
        away = own[:, None] - others[None, :]
        distance += away * away
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(parts)), best]


def _blocks(position: int, entry: np.ndarray, salt: int, moved: np.ndarray, parts: np.ndarray) -> list[tuple]:
    """The parts in one block for each entry, apart for those that moved."""
    group = entry * 2 + moved
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
    packed = parts[order].astype("<i4")
    return [(position, int(group[order[a]]) // 2, salt, bool(group[order[a]] % 2), packed[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True)]


def _batch(blocks: list[tuple]) -> pa.RecordBatch:
    kinds = {"position": pa.int32(), "entry": pa.int32(), "salt": pa.int32(), "moved": pa.bool_(), "members": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*blocks, strict=True), kinds.values(), strict=True)], names=list(kinds))


def _dealt(vectors: DataFrame, codebooks: np.ndarray, steps: int) -> DataFrame:
    """The parts of all vectors in blocks by position and nearest entry."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() << 12
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_VECTORS):
                rows = _steps(matrix(batch.column("vector").slice(start, SLICE_VECTORS)), steps)
                parts = rows.reshape(len(rows), len(codebooks), -1).swapaxes(0, 1)
                salt += 1
                yield _batch([b for p, own in enumerate(parts) for b in _blocks(p, nearest(own, codebooks[p])[0], salt, np.ones(len(own), bool), own)])

    return vectors.select("vector").mapInArrow(deal, _BLOCKS)


def _reassigned(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The members with the entries they are nearest to now; `moved` tells who has changed entry."""

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_position = defaultdict(list)
            for row in batch.to_pylist():
                by_position[row["position"]].append(row)
            blocks = []
            for position, rows in by_position.items():
                parts = np.frombuffer(b"".join(r["members"] for r in rows), "<i4").reshape(-1, codebooks.shape[2]).astype(np.int64)
                before = np.repeat([r["entry"] for r in rows], [len(r["members"]) // 4 // codebooks.shape[2] for r in rows])
                for start in range(0, len(parts), SLICE_VECTORS):
                    own = parts[start : start + SLICE_VECTORS]
                    entry = nearest(own, codebooks[position])[0]
                    blocks += _blocks(position, entry, rows[0]["salt"], entry != before[start : start + SLICE_VECTORS], own)
            if blocks:
                yield _batch(blocks)

    return members.mapInArrow(reassign, _BLOCKS)


def _migrated(blocks: DataFrame) -> DataFrame:
    """Members that changed entry go to the partition of their new one."""
    partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.where("moved").repartition(partitions, "position", "entry", "salt")


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by its members' mean, rounded down; entries without members stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            for position, entry, block in zip(*(batch.column(c).to_pylist() for c in ("position", "entry", "members")), strict=True):
                parts = np.frombuffer(block, "<i4").reshape(-1, codebooks.shape[2])
                sums[position, entry, :-1] += parts.sum(axis=0, dtype=np.int64)
                sums[position, entry, -1] += len(parts)
        held = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(held[0], pa.int32()), pa.array(held[1], pa.int32()), pa.array(sums[held].tolist(), pa.list_(pa.int64()))], names=["position", "entry", "sums"])

    parts = members.mapInArrow(add, "position int, entry int, sums array<long>")
    totals = parts.groupBy("position", "entry").agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(codebooks.shape[2] + 1)))
    codebooks = codebooks.copy()
    for position, entry, *sums, count in totals.collect():
        codebooks[position, entry] = [s // count for s in sums]
    return codebooks


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int, steps: int) -> np.ndarray:
    """Codebooks by part, entry and position within the part, from the columns `key` and `vector`.

    They start as the vectors with the smallest keys and go through `rounds` of Lloyd's algorithm.
    """
    first = _steps(np.array([r["vector"] for r in vectors.orderBy("key", "vector").limit(entries).collect()], float), steps)
    if not len(first):
        return np.empty((parts, 0, 0), np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} entries can't be cut into {parts} equal parts")
    codebooks = first.reshape(len(first), parts, -1).transpose(1, 0, 2)
    members = None
    for _ in range(rounds):
        if members is None:
            members = materialize(_migrated(_dealt(vectors, codebooks, steps)))
        else:
            blocks = materialize(_reassigned(members, codebooks))
            members = blocks.where("not moved").unionByName(_migrated(blocks))
        codebooks = _updated(members, codebooks)
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all steps in decimal, by part, entry and position within the part."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(df: DataFrame, key: str, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2, steps: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors, and the codebooks they refer to.

    A vector's entries become whole steps of 1 / `steps`, rounded down, and are cut into `parts` equal parts.
    `code` (binary) holds a byte for each part: its nearest entry of that part's codebook.  `error` is the sum
    of squared distances in steps.  All other columns stay as they are; columns named like a result give way.
    At most 256 entries.

    Rows without a whole vector are left out (see `whole_vectors`); repeated rows all return.  Fewer vectors
    than `entries` give fewer entries; an empty table gives an empty one.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = whole_vectors(df, vector)
    codebooks = fit_codebooks(rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector")), parts, entries, rounds, steps)
    kept = [c for c in rows.columns if c not in ("code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_VECTORS):
                part = batch.slice(start, SLICE_VECTORS)
                own = _steps(matrix(part.column(vector)), steps).reshape(part.num_rows, parts, -1)
                found = [nearest(own[:, p], codebooks[p]) for p in range(parts)]
                codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
                error = np.sum([f[1] for f in found], axis=0)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(map(bytes, codes), pa.binary()), pa.array(error)], names=[*kept, "code", "error"])

    schema = StructType([*(rows.schema[c] for c in kept), StructField("code", BinaryType()), StructField("error", LongType())])
    return rows.select(kept).mapInArrow(encode, schema), codebooks
