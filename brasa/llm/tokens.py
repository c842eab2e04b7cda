"""Token ids and counts of a byte-level BPE tokenizer, merging each distinct word once.

Texts are cut into the tokenizer's own pre-tokens.  A pre-token that is a vocabulary entry proven to
encode alone as one token needs no merging at all; any other is merged once per worker and looked up
afterwards.  Texts with characters outside a plain Latin set, or with anything like a special token,
go through the tokenizer library whole, so results always equal the library's.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.arrays import slices

_PLAIN = re.compile(r"[\t\n\r\x20-\x7eÀ-ÿ]*")
_LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"
#: How the two kinds of tokenizer cut plain text: words with their leading space, or words alone.
_SPACED = re.compile(rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")
_UNSPACED = re.compile(rf"[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\s0-9{_LETTERS}]+")
#: Byte-level BPE writes bytes as printable characters: these stand for themselves, others follow at 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
_CHAR_BYTES = {c: b for b, c in _BYTE_CHARS.items()}
_MEMO_WORDS, _MEMO_CHARS = 400_000, 8_000_000
_loaded: dict[int, WordTokenizer] = {}


class WordTokenizer:
    """A tokenizer file's content with a bounded memory of merged words."""

    def __init__(self, content: str, whole: dict[str, int] | None = None):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(content)
        self.model = self.library.model
        settings = json.loads(content)
        spaced = not settings["model"].get("end_of_word_suffix")
        self.lower = not spaced
        self.split = (_SPACED if spaced else _UNSPACED).findall
        self.specials = [t["content"] for t in settings["added_tokens"]]
        self.whole = {w: np.uint32(i).tobytes() for w, i in (whole or {}).items()}
        self.memo, self.chars = dict(self.whole), 0

    def merged(self, word: str) -> bytes:
        """The ids of one pre-token, as little-endian unsigned 32-bit numbers."""
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_CHARS))
        return np.array([t.id for t in tokens], "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        if len(self.memo) > _MEMO_WORDS or self.chars > _MEMO_CHARS:
            self.memo, self.chars = dict(self.whole), 0
        for text in texts:
            if not _PLAIN.fullmatch(text) or any(s in text for s in self.specials):
                yield np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                continue
            words = self.split(text.lower() if self.lower else text)
            for word in set(words).difference(self.memo):
                self.memo[word] = self.merged(word)
                self.chars += len(word)
            yield b"".join(map(self.memo.__getitem__, words))


def whole_tokens(content: str) -> dict[str, int]:
    """Vocabulary strings proven to encode alone as a single token, with its id."""
    import os

    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    library = Tokenizer.from_str(content)
    specials = {t["content"] for t in json.loads(content)["added_tokens"]}
    suffix = json.loads(content)["model"].get("end_of_word_suffix") or ""
    strings = []
    for entry in library.get_vocab():
        if entry not in specials and entry.endswith(suffix):
            raw = bytes(_CHAR_BYTES[c] for c in entry.removesuffix(suffix) if c in _CHAR_BYTES)
            text = raw.decode("utf-8", "ignore")
            if text and text.encode() == raw and _PLAIN.fullmatch(text):
                strings.append(text)
    encoded = library.encode_batch_fast(strings, add_special_tokens=False)
    return {s: e.ids[0] for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1}


def shared_tokenizer(df: DataFrame, path: str):
    """Read a tokenizer file on the driver and share it with the tasks; call the result in a task."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    shared = df.sparkSession.sparkContext.broadcast((content, whole_tokens(content)))

    def load() -> WordTokenizer:
        content, whole = shared.value
        key = hash(content)
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = WordTokenizer(content, whole)
        return _loaded[key]

    return load


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: `key`, `n_bytes` (UTF-8), `n_tokens` and whether they exceed `limit`; null is empty.

    No begin, end or other extra token is added; special strings in a text count as the library has it.
    """
    load = shared_tokenizer(docs, tokenizer)
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load().encode
        for part in slices(batches, "text"):
            texts = part.column("text").to_pylist()
            tokens = np.fromiter((len(ids) // 4 for ids in encode(texts)), np.int64, len(texts))
            sizes = np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)], names=[key, "n_bytes", "n_tokens", "over_limit"])

    return source.mapInArrow(count, f"`{key}` {source.schema['key'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")
