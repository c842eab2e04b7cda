"""Document quality with a linear SVM over n-gram indicators scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.arrays import lower_ascii, mix, row_sums, slices, span_hashes, utf8, words
from brasa.llm.sampling import bounded_sample

BUCKETS = 1 << 18
#: Bytes by kind: lower case or non-ASCII, upper case, digit, each common mark of its own, other marks.
_KINDS = np.full(256, 1 << 10, np.uint16)
_KINDS[[*range(97, 123), *range(128, 256)]] = 1
_KINDS[65:91] = 2
_KINDS[48:58] = 4
for _i, _marks in enumerate((b",", b".", b"!?", b"|", b"#$%&*", b"-'\"", b"<>{}[]()/\\=")):
    _KINDS[list(_marks)] = 8 << _i


def _features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each row, and the rows' offsets in them.

    N-grams are taken over words (1 and 2) and over word shapes (1 and 3): which kinds of characters
    a word holds, and whether it repeats the word before it.
    """
    data, offsets = utf8(text)
    starts, ends, first = words(data, offsets)
    rows = len(offsets) - 1
    if not len(starts):
        return np.empty(0, np.int64), np.zeros(rows + 1, np.int64)
    row = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(first))
    word = span_hashes(lower_ascii(data), starts, ends)
    kinds = np.where((data == 32) | ((data >= 9) & (data <= 13)), 0, _KINDS[data]).astype(np.uint16)
    shape = np.bitwise_or.reduceat(kinds, starts).astype(np.uint64)
    again = np.concatenate([[False], (word[1:] == word[:-1]) & (row[1:] == row[:-1])])
    shape |= again.astype(np.uint64) << np.uint64(11)

    def grams(units: np.ndarray, n: int, salt: int) -> np.ndarray:
        if len(units) < n:
            return np.empty(0, np.uint64)
        code = np.full(len(units) - n + 1, salt, np.uint64)
        for k in range(n):
            code = mix(code * np.uint64(31) + units[k : len(units) - n + 1 + k])
        inside = row[n - 1 :] == row[: len(row) - n + 1]
        return (row[: len(code)][inside] << np.uint64(18)) | (code[inside] & np.uint64(BUCKETS - 1))

    found = np.unique(np.concatenate([grams(word, 1, 1), grams(word, 2, 2), grams(shape, 1, 3), grams(shape, 3, 4)]))
    return (found & np.uint64(BUCKETS - 1)).astype(np.int64), np.searchsorted(found, np.arange(rows + 1, dtype=np.uint64) << np.uint64(18))


def _hinge_descent(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, epochs: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for a linear hinge-loss model; each row counts with unit length."""
    weights, bias = np.zeros(len(ratios)), 0.0
    alpha = np.zeros(len(rows))
    values = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in rows]
    limit = np.where(signs > 0, cost * len(signs) / max(2 * (signs > 0).sum(), 1), cost * len(signs) / max(2 * (signs < 0).sum(), 1))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights, bias


def fit_quality(examples: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", max_examples: int = 8_000, cost: float = 1.0, epochs: int = 20) -> dict:
    """Learn from about `max_examples` rows labelled 0 or 1; rows without a label teach nothing.

    Each n-gram's indicator is scaled by the logarithm of its smoothed share among rows of label 1
    over that among rows of label 0.  A logistic curve fitted to the margins turns them into scores.
    With fewer than two classes the model scores every text with the one class it saw (0.5 if none).
    """
    known = examples.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, at = _features(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("key").cast(pa.string()), part.column("label"), pa.array([found[a:b].astype(np.int32).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())], names=["key", "label", "found"])

    sample = bounded_sample(known, "key", max_examples).mapInArrow(extract, "key string, label int, found binary").toPandas().sort_values("key")
    rows = [np.frombuffer(x, np.int32) for x in sample["found"]]
    signs = np.where(sample["label"].to_numpy() == 1, 1.0, -1.0)
    if len(set(signs)) < 2:
        return {"weights": np.zeros(BUCKETS, np.float32), "ratios": np.ones(BUCKETS, np.float32), "bias": 0.0, "slope": 0.0, "shift": float(signs[0]) * 5 if len(signs) else 0.0}
    good, poor = (np.bincount(np.concatenate([r for r, s in zip(rows, signs, strict=True) if s == sign]), minlength=BUCKETS) + 1.0 for sign in (1, -1))
    ratios = np.log((good / (2 + (signs > 0).sum())) / (poor / (2 + (signs < 0).sum())))
    weights, bias = _hinge_descent(rows, signs, ratios, cost, epochs)
    return {"weights": weights.astype(np.float32), "ratios": ratios.astype(np.float32), "bias": float(bias), "slope": 3.0, "shift": 0.0}


def score_quality(docs: DataFrame, model: dict, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text from 0 to 1 (higher: label 1 is likelier): `key`, `score`, `predicted`.

    Null and empty texts have no n-grams and get the model's bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        scaled, squares = m["weights"] * m["ratios"], m["ratios"] ** 2
        for part in slices(batches, "text"):
            found, at = _features(part.column("text"))
            length = np.sqrt(np.maximum(row_sums(squares[found], at), 1e-18))
            margin = row_sums(scaled[found], at) / length + m["bias"]
            value = 1 / (1 + np.exp(-np.clip(m["slope"] * margin + m["shift"], -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(value), pa.array((value >= 0.5).astype(np.int32))], names=[key, "score", "predicted"])

    return source.mapInArrow(score, f"`{key}` {source.schema['key'].dataType.simpleString()}, score double, predicted int")
