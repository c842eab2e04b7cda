"""Byte-level BPE: texts to token ids and back, from the merges of a tokenizer file.

A text is cut into words by the tokenizer's own rule.  In a word, the pair of neighbouring tokens whose merge
comes first in the tokenizer's list is merged, the leftmost one of equals, until no pair can be merged.  A
segment tree over the pairs holds the smallest (merge, place) of every stretch, so its root names the next
merge, and a merge changes three leaves and the nodes above them.  A word of n bytes takes n log n steps
however long it is.  Each distinct word is merged once while a worker remembers it.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from brasa.llm.arrays import slices

#: White space is given by name: the `\\s` of Python's modules holds four control characters more.
_SPACE = r"\p{White_Space}"
_WORDS = regex.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|{_SPACE}+(?![^{_SPACE}])|{_SPACE}+")
#: Where a long text may be cut: white space after something else always starts a word.
_CUT = regex.compile(rf"(?<=[^{_SPACE}])(?={_SPACE})")
_CUT_CHARS = 1_000_000
#: Code points that Python's tables don't know yet.  Which of them are letters depends on a library's age.
_UNKNOWN = np.array([unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])
#: Words of at most this many bytes are merged together.
_SHORT = 64
_MEMO_WORDS, _MEMO_CHARS = 500_000, 8_000_000
#: Vocabularies write a byte as a printable character: these stand for themselves, the others follow at 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
_loaded: dict[int, Merges] = {}


class Merges:
    """A tokenizer file's vocabulary and merges.

    Only byte-level BPE files without normalisation, added spaces and other extras are understood; others
    raise a ValueError.
    """

    def __init__(self, content: str):
        settings = json.loads(content)
        model, cutting = settings["model"], settings["pre_tokenizer"] or {}
        extras = [settings["normalizer"], settings["post_processor"], model.get("dropout"), model.get("continuing_subword_prefix"), model.get("end_of_word_suffix"), model.get("ignore_merges"), cutting.get("add_prefix_space")]
        added = settings["added_tokens"]
        if cutting.get("type") != "ByteLevel" or not cutting.get("use_regex", True) or any(extras) or any(t[f] for t in added for f in ("single_word", "lstrip", "rstrip")):
            raise ValueError("not a plain byte-level BPE tokenizer")
        vocabulary = model["vocab"]
        self.token = {i: bytes(_BYTES[c] for c in t) for t, i in vocabulary.items()} | {t["id"]: t["content"].encode() for t in added}
        self.added = {t["content"]: t["id"] for t in added}
        self.split_added = regex.compile("|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True))) if added else None
        self.first = [vocabulary[c] for c, _ in sorted(_BYTES.items(), key=lambda x: x[1])]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.made = [vocabulary[a + b] for a, b in pairs]
        self.rank = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in reversed([*enumerate(pairs)])}
        order = sorted(self.rank, key=lambda pair: (pair[0] << 32) + pair[1])
        #: The same merges for arrays: pairs in order with their ranks, and those of single bytes as a table.
        self.pairs = np.array([(a << 32) + b for a, b in order] + [np.iinfo(np.int64).max])
        self.ranks = np.array([self.rank[pair] for pair in order] + [len(pairs)], np.int32)
        self.makes = np.array(self.made, np.int32)
        self.singles = np.array(self.first, np.int32)
        self.of_bytes = self._ranks(np.repeat(self.singles, 256), np.tile(self.singles, 256)).reshape(256, 256)
        self.special = {t: np.array([i], "<i4").tobytes() for t, i in self.added.items()}
        self.memo, self.chars = dict(self.special), 0

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge of each pair of tokens; the number of merges where there is none."""
        pair = (a.astype(np.int64) << 32) + b
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], np.int32(len(self.made)))

    def merged_together(self, words: list[bytes], width: int) -> list[bytes]:
        """The token ids of short words, as bytes: a segment tree of `width` leaves each, one merge of each at a time."""
        n, none = width, np.int32(len(self.made) * width)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(w.ljust(n, b"\0") for w in words), np.uint8).reshape(-1, n)
        places = np.arange(n)
        # One column more than places: what follows the last token and precedes the first.
        tokens = np.full((len(words), n + 1), -1, np.int32)
        tokens[:, :n] = np.where(places < sizes[:, None], self.singles[data], -1)
        after, before = np.tile(np.arange(1, n + 2), (len(words), 1)), np.tile(np.arange(-1, n), (len(words), 1))
        before[:, 0] = n
        tree = np.full((len(words), 2 * n), none, np.int32)
        tree[:, n:-1] = np.where(places[1:] < sizes[:, None], self.of_bytes[data[:, :-1], data[:, 1:]] * n + places[:-1], none)
        np.minimum(tree, none, out=tree)
        for level in (n >> k for k in range(1, n.bit_length())):
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        row = np.flatnonzero(tree[:, 1] < none)
        while len(row):
            merge, i = np.divmod(tree[row, 1], n)
            gone, left = after[row, i], before[row, i]
            right = after[row, gone]
            made = self.makes[merge]
            tokens[row, i], tokens[row, gone] = made, -1
            after[row, i], before[row, right] = right, i
            before[row, i] = left
            for place, rank in ((gone, len(self.made)), (i, self._ranks(made, tokens[row, right])), (np.where(left < n, left, gone), self._ranks(tokens[row, left], made))):
                node = n + place
                tree[row, node] = np.minimum(rank * n + place, none)
                for _ in range(n.bit_length() - 1):
                    node >>= 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] < none]
        kept = tokens >= 0
        flat, ends = tokens[kept].astype("<i4").tobytes(), (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def merged(self, word: bytes) -> list[int]:
        """The token ids of one word of any length."""
        tokens = [self.first[b] for b in word]
        n, rank, made = len(tokens), self.rank.get, self.made
        none = len(made) * n
        # A leaf for each token: the merge of it and the next one, times n, plus its place.
        tree = [none] * n + [none if (r := rank(pair)) is None else r * n + i for i, pair in enumerate(zip(tokens, tokens[1:]))] + [none]
        for node in range(n - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        while n > 1 and (best := tree[1]) < none:
            merge, i = divmod(best, n)
            gone, left = after[i], before[i]
            right = after[gone]
            tokens[i], tokens[gone], after[i] = made[merge], -1, right
            changes = [(gone, None), (i, rank((tokens[i], tokens[right])) if right < n else None)]
            if right < n:
                before[right] = i
            if left >= 0:
                changes.append((left, rank((tokens[left], tokens[i]))))
            for place, r in changes:
                node, value = n + place, none if r is None else r * n + place
                while node and tree[node] != value:
                    tree[node] = value
                    other = tree[node ^ 1]
                    value = value if value < other else other
                    node >>= 1
        return [t for t in tokens if t >= 0]

    def _words(self, text: str) -> list[str]:
        if text.isascii() or not _UNKNOWN[np.frombuffer(text.encode("utf-32-le"), "<u4")].any():
            return _WORDS.findall(text)
        from tokenizers.pre_tokenizers import ByteLevel

        return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]

    def _stretches(self, text: str) -> Iterator[str]:
        """The text in parts of bounded length that can be encoded alone; added tokens are parts of their own."""
        start = 0
        for special in [*(self.split_added.finditer(text) if self.split_added else ()), None]:
            end = special.start() if special else len(text)
            while start < end:
                cut = _CUT.search(text, start + _CUT_CHARS, end) if end - start > _CUT_CHARS else None
                yield text[start : (start := cut.start() if cut else end)]
            if special:
                yield special.group()
                start = special.end()

    def _learn(self, words: set[str]) -> None:
        """Merge the words that aren't known yet."""
        if len(self.memo) > _MEMO_WORDS or self.chars > _MEMO_CHARS:
            self.memo, self.chars = dict(self.special), 0
        by_width = defaultdict(list)
        for word in words.difference(self.memo):
            data = word.encode()
            by_width[max(8, 1 << (len(data) - 1).bit_length())].append((word, data))
        for width, new in by_width.items():
            names, data = zip(*new, strict=True)
            ids = self.merged_together(data, width) if width <= _SHORT else [np.array(self.merged(d), "<i4").tobytes() for d in data]
            self.memo.update(zip(names, ids, strict=True))
            self.chars += sum(map(len, names))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; the text of an added token stands for that token."""
        found: list[list[bytes]] = [[] for _ in texts]
        held, size = [], 0

        def flush() -> None:
            words = [[part] if part in self.added else self._words(part) for _, part in held]
            self._learn(set().union(*words))
            for (i, _), own in zip(held, words, strict=True):
                found[i].append(b"".join(map(self.memo.__getitem__, own)))

        for i, text in enumerate(texts):
            for part in self._stretches(text):
                held.append((i, part))
                size += len(part)
                if size >= _CUT_CHARS:
                    flush()
                    held, size = [], 0
        flush()
        return [np.frombuffer(b"".join(f), "<i4") for f in found]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.token.__getitem__, ids)).decode("utf-8", "replace")


def _shared(df: DataFrame, tokenizer: str):
    """Read a tokenizer file on the driver and share it with the tasks; call the result in a task."""
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    Merges(content)
    shared = df.sparkSession.sparkContext.broadcast(content)

    def load() -> Merges:
        key = hash(shared.value)
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = Merges(shared.value)
        return _loaded[key]

    return load


def _kept(df: DataFrame, result: str) -> tuple[DataFrame, list[str]]:
    kept = [c for c in df.columns if c != result]
    return df.select([F.col(f"`{c}`") for c in kept]), kept


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`df` with the token ids of a text column, as the tokenizer library gives them without extra tokens.

    Nothing is cut or padded.  Null and empty texts have no ids.  A column named `ids` is replaced.
    """
    rows, kept = _kept(df, ids)
    load = _shared(df, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = load().encode([t or "" for t in part.column(text).to_pylist()])
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], names=[*kept, ids])

    return rows.mapInArrow(encode, StructType([*rows.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """`df` with the text of a column of token ids, added tokens included; null ids give a null text."""
    rows, kept = _kept(df, text)
    load = _shared(df, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [load().decode(i.values.to_pylist()) if i.is_valid else None for i in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, text])

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField(text, StringType())]))
