"""Finding passages of benchmark items in documents, also when some of their words were edited.

Texts are sequences of words.  Edits cut an item into unedited stretches, one more than there are
edits, so the longest stretch has a known least length whatever words were edited.  Every run of that
many words of an item is looked up at all positions of the documents: no occurrence within the allowed
edits is missed (recall 1).  Proposals are verified by their exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.arrays import lower_ascii, slices, span_hashes, utf8, words

#: Longest run looked up; a longer stretch holds such runs too.
MAX_RUN = 8
FILTER_BITS = 20
ITEM_BLOCK = 50_000
PROPOSAL_BLOCK = 500_000


def _word_codes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the words of each row, without case, and the rows' offsets in them."""
    data, offsets = utf8(text)
    starts, ends, first = words(data, offsets)
    return (span_hashes(lower_ascii(data), starts, ends) >> np.uint64(32)).astype(np.uint32), first


def _runs(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, position and row of each run of `size` words that lies in one row."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(np.arange(len(codes)) + size <= first[1:][row])
    signature = np.zeros(len(at), np.uint32)
    for step in range(size):
        signature = (signature + codes[at + step]) * np.uint32(0x9E3779B1)
        signature ^= signature >> np.uint32(15)
    return signature, at, row[at]


def _index(items: list[tuple[int, str]], max_edits: float, min_words: int) -> dict:
    """Hash tables from runs of words to (item, position in the item), with a bit filter for each."""
    codes, first = _word_codes(pa.array([text for _, text in items], pa.string()))
    length = np.diff(first)
    edits = np.where(length < min_words, 0, (max_edits * length).astype(np.int64))
    run = np.minimum(length // (edits + 1), MAX_RUN)
    tables = []
    for size in np.unique(run[run > 0]).tolist():
        signature, at, item = _runs(codes, first, size)
        served = np.flatnonzero(run[item] == size)
        order = served[np.argsort(signature[served], kind="stable")]
        present = np.zeros(1 << FILTER_BITS, bool)
        present[signature[order] & np.uint32((1 << FILTER_BITS) - 1)] = True
        tables.append((size, signature[order], item[order], at[order] - first[item[order]], present))
    return {"ids": np.array([i for i, _ in items], np.int64), "codes": codes, "first": first, "edits": edits, "tables": tables}


def _proposals(codes: np.ndarray, first: np.ndarray, index: dict) -> Iterator[np.ndarray]:
    """Blocks of distinct (item, row, position in `codes` where the item would start) that share a run."""
    for size, keys, item, position, present in index["tables"]:
        signature, at, row = _runs(codes, first, size)
        known = np.flatnonzero(present[signature & np.uint32((1 << FILTER_BITS) - 1)])
        low, high = np.searchsorted(keys, signature[known], "left"), np.searchsorted(keys, signature[known], "right")
        known, low, count = known[high > low], low[high > low], (high - low)[high > low]
        ends = np.cumsum(count)
        a = 0
        while a < len(known):
            b = max(a + 1, int(np.searchsorted(ends, ends[a] - count[a] + PROPOSAL_BLOCK, "right")))
            some = count[a:b]
            entry = np.repeat(low[a:b] - np.cumsum(some) + some, some) + np.arange(some.sum())
            where = np.repeat(known[a:b], some)
            yield np.unique(np.stack([item[entry], row[where], at[where] - position[entry]], axis=1), axis=0)
            a = b


def _distances(patterns: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Fewest word edits that turn each pattern into some part of its window, which has as many words
    more than the pattern as the band of shifts is wide."""
    shifts = np.arange(windows.shape[1] - patterns.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(windows), len(shifts)), np.int32)
    for done in range(patterns.shape[1]):
        new = row + (windows[:, done : done + len(shifts)] != patterns[:, done : done + 1])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(new - shifts, axis=1) + shifts
    return row.min(axis=1)


def _matches(codes: np.ndarray, first: np.ndarray, index: dict) -> np.ndarray:
    """(row, item, word position, edits) of verified proposals, the best one for each row and item."""
    found = [np.empty((0, 4), np.int64)]
    for proposals in _proposals(codes, first, index):
        length = np.diff(index["first"])[proposals[:, 0]]
        for size in np.unique(length):
            same = proposals[length == size]
            slack = int(index["edits"][same[0, 0]])
            for a in range(0, len(same), 4096):
                item, row, start = same[a : a + 4096].T
                at = start[:, None] + np.arange(-slack, size + slack)
                inside = (at >= first[row][:, None]) & (at < first[row + 1][:, None])
                windows = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)].astype(np.int64), -1)
                edits = _distances(index["codes"][index["first"][item][:, None] + np.arange(size)], windows)
                found.append(np.stack([row, item, np.maximum(start - first[row], 0), edits], axis=1)[edits <= slack])
    every = np.concatenate(found)
    every = every[np.lexsort([every[:, 2], every[:, 3], every[:, 1], every[:, 0]])]
    return every[np.unique(every[:, :2], axis=0, return_index=True)[1]]


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", max_edits: float = 0.2, min_words: int = 8) -> DataFrame:
    """Documents that hold a benchmark item: `doc_id`, `item_id`, `word` (where), `edits`.

    An item counts as held if at most `max_edits` of its words were inserted, deleted or replaced; one
    of fewer than `min_words` words must occur unedited.  Null and blank texts are ignored.  An item
    that occurs more than once in a document gives one row, its closest occurrence.  Benchmarks are
    searched in blocks of ITEM_BLOCK items, which bounds what each task holds.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    schema = f"doc_id {source.schema['key'].dataType.simpleString()}, item_id long, word long, edits int"
    blocks = -(-items.count() // ITEM_BLOCK)
    found = None
    for block in range(max(blocks, 1)):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(max(blocks, 1))) == block).orderBy("id", "text")
        shared = docs.sparkSession.sparkContext.broadcast(_index([tuple(r) for r in part.collect()], max_edits, min_words))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for part in slices(batches, "text"):
                codes, first = _word_codes(part.column("text"))
                if len(codes) and len(index["codes"]):
                    row, item, word, edits = _matches(codes, first, index).T
                    yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(row)), pa.array(index["ids"][item]), pa.array(word), pa.array(edits, pa.int32())], names=["doc_id", "item_id", "word", "edits"])

        leaks = source.mapInArrow(search, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found
