"""Removing long passages that occur more than once in a corpus, byte for byte.

A string of `length` bytes is named by the smallest hash among the shorter grams inside it.  Strings
that start next to each other mostly share that name, so a document falls into few runs of starts.
Equal strings have equal names: runs whose name occurs once hold nothing repeated, and runs with
equal text are repeated as a whole.  Only where passages begin or end do single strings have to be
compared, by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasa.llm.arrays import mix, powers, slices, utf8
from brasa.operators.staging import materialize

GRAM = 128
#: Bytes hashed at once; longer texts are taken in overlapping parts.
PART_BYTES = 2_000_000
#: Position lists are sent to every executor up to this many entries, and joined by shuffle beyond.
BROADCAST_ENTRIES = 3_000_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    count = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


class _Hashes:
    """Hashes of any span of some bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def _runs(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of starts in one text: name, hash of all their bytes, first and last start, and whether the
    named gram occurs again within the run, so that some of its strings may be equal to each other.
    """
    for low in range(0, len(text) - length + 1, PART_BYTES):
        data = text[low : low + PART_BYTES + length - 1]
        hashes = _Hashes(data)
        at = np.arange(len(data) - GRAM + 1)
        grams, width = hashes.of(at, at + GRAM), length - GRAM + 1
        name = _sliding_min(grams, width)
        first = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
        last = np.append(first[1:], len(name)) - 1
        span = last - first + width
        begin = np.cumsum(span) - span
        named = grams[np.repeat(first - begin, span) + np.arange(span.sum())] == np.repeat(name[first], span)
        again = np.add.reduceat(named, begin, dtype=np.int64) > 1
        yield name[first], hashes.of(first, last + length), first + low, last + low, again


def _with_lists(docs: DataFrame, lists: DataFrame, entries: int, how: str) -> DataFrame:
    """Join each document with its own lists of positions."""
    return docs.join(F.broadcast(lists) if entries <= BROADCAST_ENTRIES else lists, "id", how)


def _repeated_starts(source: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Starts of repeated strings within the given runs, as 64-bit masks: `id`, `block`, `mask`."""
    lists = runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")).select("id", F.col("runs.first").alias("firsts"), F.col("runs.last").alias("lasts"))

    def hash_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = utf8(part.column("text"))
            for row, (key, firsts, lasts) in enumerate(zip(part.column("id").to_pylist(), part.column("firsts"), part.column("lasts"), strict=True)):
                first, last = firsts.values.to_numpy(), lasts.values.to_numpy()
                text = data[offsets[row] : offsets[row + 1]]
                for low in range(0, len(text) - length + 1, PART_BYTES):
                    a, b = np.maximum(first, low), np.minimum(last, low + PART_BYTES - 1) + 1
                    a, b = a[a < b], b[a < b]
                    if not len(a):
                        continue
                    starts = np.repeat(b - np.cumsum(b - a), b - a) + np.arange((b - a).sum())
                    hashed = _Hashes(text[low : low + PART_BYTES + length - 1]).of(starts - low, starts - low + length)
                    for i in range(0, len(starts), 100_000):
                        n = len(starts[i : i + 100_000])
                        yield pa.RecordBatch.from_arrays([pa.array(hashed[i : i + n].view(np.int64)), pa.array(np.full(n, key, np.int64)), pa.array(starts[i : i + n])], names=["hash", "id", "start"])

    hashed = _with_lists(source, lists, runs.count(), "inner").mapInArrow(hash_starts, "hash long, id long, start long")
    repeated = hashed.withColumn("n", F.count("*").over(Window.partitionBy("hash"))).where("n > 1")
    return repeated.groupBy("id", F.expr("start div 64").alias("block")).agg(F.expr("bit_or(shiftleft(1L, cast(start % 64 as int)))").alias("mask"))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Each document without the bytes covered by a string of `length` bytes that also starts elsewhere.

    Elsewhere is any other place of the corpus, the same document included; overlaps count, and all
    strings are judged on the texts as given.  Returns `key`, `n_bytes`, `n_removed`, `n_spans`
    (maximal removed runs), `kept_sha256` and `kept` (the remaining bytes, which may split a
    character).  A null text is empty.  Keys are distinct 64-bit integers; `length` is over 128.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = utf8(part.column("text"))
            found = [(np.full(len(r[0]), i), *r) for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)) for r in _runs(data[a:b], length)]
            if found:
                row, name, whole, first, last, again = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(whole.view(np.int64)), part.column("id").take(pa.array(row)), pa.array(first), pa.array(last), pa.array(again)], names=["name", "whole", "id", "first", "last", "again"])

    named = source.mapInArrow(find_runs, "name long, whole long, id long, first long, last long, again boolean")
    same = Window.partitionBy("name", "whole")
    counted = named.withColumn("named", F.count("*").over(Window.partitionBy("name"))).where("named > 1 or again")
    runs = materialize(counted.withColumn("copies", F.count("*").over(same)).withColumn("copy", F.row_number().over(same.orderBy("id", "first"))).drop("name", "whole"))
    # One copy of a run that is repeated as a whole still has to meet the strings of other runs.
    masks = _repeated_starts(source, runs.where("copy = 1 and (named > copies or again)"), length)
    whole = runs.where("copies > 1").select("id", "first", "last", F.lit(None).cast("long").alias("block"), F.lit(None).cast("long").alias("mask"))
    parts = materialize(whole.unionByName(masks, allowMissingColumns=True))
    lists = parts.groupBy("id").agg(*[F.collect_list(c).alias(c) for c in ("first", "last")], F.collect_list(F.when(F.col("mask").isNotNull(), F.struct("block", "mask"))).alias("masks"))
    lists = lists.select("id", "first", "last", F.col("masks.block").alias("block"), F.col("masks.mask").alias("mask"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = utf8(part.column("text"))
            rows = []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                first, last, block, mask = (np.array(part.column(c)[i].as_py() or [], np.int64) for c in ("first", "last", "block", "mask"))
                bit, entry = np.nonzero((mask.view(np.uint64)[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1))
                single = block[entry] * 64 + bit
                change = np.zeros(b - a + 1, np.int64)
                np.add.at(change, np.concatenate([first, single]), 1)
                np.add.at(change, np.concatenate([last, single]) + length, -1)
                covered = np.cumsum(change[:-1]) > 0
                kept = data[a:b][~covered].tobytes()
                spans = int(np.count_nonzero(covered & ~np.concatenate([[False], covered[:-1]])))
                rows.append((int(b - a), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=[key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return _with_lists(source, lists, parts.count(), "left").mapInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
