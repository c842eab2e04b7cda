"""Packing documents into sequences of bounded length, after de la Vega and Lueker's linear grouping.

Long pieces are put into groups of equal size and rounded up to the longest of their group, which
leaves few distinct sizes; the best combinations of those sizes are planned first, real pieces then
take the planned places, and short pieces go where they fit best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.arrays import slices
from brasa.llm.tokens import shared_tokenizer
from brasa.operators.staging import materialize


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's token ids and one `end_id`, cut into pieces of at most `capacity` tokens.

    Returns `key`, `piece` (from 0), `start`, `length`, `ids_crc32` and, if asked, the `ids`
    themselves (little-endian unsigned 32-bit).  A null text counts as empty: a piece of `end_id` only.
    """
    load = shared_tokenizer(docs, tokenizer)
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load().encode
        for part in slices(batches, "text"):
            rows, pieces = [], []
            for row, ids in enumerate(encode(part.column("text").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    chunk = ids[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append((piece, at // 4, len(chunk) // 4, zlib.crc32(chunk), *([chunk] if with_ids else [])))
            columns = [pa.array(c) for c in zip(*pieces, strict=True)]
            columns[0] = columns[0].cast(pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(rows)), *columns], names=[key, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])

    schema = f"`{key}` {source.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return source.mapInArrow(cut, schema + (", ids binary" if with_ids else ""))


def plan_sizes(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> Iterator[tuple[int, list[int]]]:
    """Combinations of sizes that fill sequences well, each with how often to use it.

    Every combination starts with the largest size left and fills the rest of the sequence as far as
    the other sizes can; it is repeated until one of its sizes is used up.
    """
    left = counts.copy()
    while (open_ := np.flatnonzero(left)).size:
        have = sizes[open_]
        largest = int(have[-1])
        room = capacity - largest
        best, choice = np.zeros(room + 1, np.int64), np.zeros(room + 1, np.int64)
        for space in range(int(have[0]), room + 1):
            fits = have[: np.searchsorted(have, space, "right")]
            filled = fits + best[space - fits]
            at = len(filled) - 1 - int(filled[::-1].argmax())
            best[space], choice[space] = filled[at], fits[at]
        chosen = [largest]
        while room >= have[0]:
            size = int(choice[room])
            if chosen.count(size) >= left[np.searchsorted(sizes, size)]:
                spare = [s for s in have[have <= room].tolist() if chosen.count(s) < left[np.searchsorted(sizes, s)]]
                if not spare:
                    break
                size = spare[-1]
            chosen.append(size)
            room -= size
        used, often = np.unique(chosen, return_counts=True)
        at = np.searchsorted(sizes, used)
        times = int((left[at] // often).min())
        left[at] -= times * often
        yield times, chosen


def pack_lengths(lengths: np.ndarray, capacity: int, groups: int = 128, small: float = 1 / 3) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and place in it for pieces of the given lengths (1 to `capacity`)."""
    order = np.argsort(lengths, kind="stable")
    first = np.searchsorted(lengths[order], np.arange(capacity + 2))
    left = np.diff(first).tolist()
    mask = sum(1 << n for n, count in enumerate(left) if count)
    sequence, place = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    fill: list[int] = []

    def put(length: int, into: int) -> None:
        nonlocal mask
        left[length] -= 1
        if not left[length]:
            mask &= ~(1 << length)
        item = order[first[length] + left[length]]
        sequence[item], place[item] = into, fill[into]
        fill[into] += length

    large = lengths[order][first[int(capacity * small) + 1] :]
    if len(large):
        tops = large[np.minimum(np.arange(1, groups + 1) * len(large) // groups, len(large)).clip(1) - 1]
        rounded = tops[np.searchsorted(tops, large)]
        for times, chosen in plan_sizes(*np.unique(rounded, return_counts=True), capacity):
            for _ in range(times):
                fill.append(0)
                for k, size in enumerate(chosen):
                    most = capacity - fill[-1] if k == len(chosen) - 1 else min(size, capacity - fill[-1])
                    found = (mask & ((2 << most) - 1)).bit_length() - 1
                    if found > 0:
                        put(found, len(fill) - 1)
                if not fill[-1]:
                    fill.pop()
    gaps: dict[int, list[int]] = {}
    for number, used in enumerate(fill):
        gaps.setdefault(capacity - used, []).append(number)
    free = sum(1 << gap for gap in gaps)
    while mask:
        length = mask.bit_length() - 1
        fitting = free >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            into = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
                free &= ~(1 << gap)
        else:
            gap, into = capacity, len(fill)
            fill.append(0)
        put(length, into)
        gaps.setdefault(gap - length, []).append(into)
        free |= 1 << (gap - length)
    return sequence, place


def pack_pieces(pieces: DataFrame, capacity: int, shard_rows: int = 50_000) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of 1 to `capacity`.

    Pieces are dealt by hash into shards of about `shard_rows`, each packed by one task, so no task
    grows with the corpus; a shard wastes at most its last few sequences.  Sequences have no gaps.
    """
    pieces = materialize(pieces)
    shards = max(1, round(pieces.count() / shard_rows))
    names = pieces.columns
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64(*[f"`{c}`" for c in names]), F.lit(shards)))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values([c for c in names if c != "ids"], kind="stable")
        sequence, place = pack_lengths(shard["length"].to_numpy(), capacity)
        return shard[names].assign(sequence_id=sequence + (shard["_shard"].to_numpy() << 32), offset=place)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy("_shard").applyInPandas(pack, f"{schema}, sequence_id long, offset long")
