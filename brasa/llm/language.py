"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.arrays import row_sums, slices, utf8
from brasa.llm.sampling import bounded_sample

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
SPACE = 32
_fold: list[np.ndarray] = []


def _folded(points: np.ndarray) -> np.ndarray:
    """Code points with letters in lower case and everything else as a space."""
    if not _fold:
        _fold.append(np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else SPACE for i in range(1 << 16)], np.uint32))
    high = points >= 1 << 16
    out = _fold[0][np.where(high, SPACE, points)]
    if high.any():
        rare, at = np.unique(points[high], return_inverse=True)
        out[high] = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else SPACE for i in rare], np.uint32)[at]
    return out


def _grams(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams (a column per order), the rows' offsets in them, the letters per row.

    Bucket BUCKETS stands for no n-gram: one that would reach into the next row, or only spaces.
    """
    data, offsets = utf8(text)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    folded = _folded(points)
    left = np.repeat(chars[1:], np.diff(chars)) - np.arange(len(points))
    grams = np.full((len(points), len(ORDERS)), BUCKETS, np.int32)
    code, blank = np.zeros(len(points), np.uint32), np.ones(len(points), bool)
    for n in range(1, max(ORDERS) + 1):
        code = code[: len(points) - n + 1] * np.uint32(0x01000193) + folded[n - 1 :]
        blank = blank[: len(points) - n + 1] & (folded[n - 1 :] == SPACE)
        if n in ORDERS:
            hashed = ((code * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B)) >> np.uint32(16)
            grams[: len(code), ORDERS.index(n)] = np.where((left[: len(code)] >= n) & ~blank, hashed, BUCKETS)
    return grams, chars, row_sums(folded != SPACE, chars)


def fit_language(examples: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_examples: int = 20_000) -> dict:
    """Learn n-gram log-probabilities per language from about `max_examples` labelled rows.

    Rows without text or language teach nothing.  The result holds the languages and a matrix with a
    row per bucket; its size depends on the number of languages only.
    """
    known = examples.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            grams, chars, _ = _grams(part.column("text"))
            names = np.array(part.column("lang").to_pylist(), object)
            for name in set(names):
                rows = np.repeat(names == name, np.diff(chars))
                totals[name] = totals.get(name, 0) + np.bincount(grams[rows].ravel(), minlength=BUCKETS + 1)[:BUCKETS]
        for name, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(found), pa.string()), "bucket": found, "n": total[found]})

    counted = bounded_sample(known, "key", max_examples).select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS, len(langs)))
    counts[table["bucket"].to_numpy(np.int64), np.searchsorted(langs, table["lang"].to_numpy(str)) if langs else []] = table["n"]
    smooth = counts + 0.1
    weights = np.vstack([np.log(smooth / smooth.sum(axis=0)), np.zeros((1, len(langs)))]) if langs else np.zeros((BUCKETS + 1, 0))
    return {"langs": langs, "weights": weights.astype(np.float32)}


def identify_language(docs: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each row's `keep` columns (all columns, if not given) with `lang_pred` and `score`.

    A null text, one without any letter, or a model without languages gives `und` with score 0.
    The score is the posterior probability of the predicted language under equal priors; ties go to
    the first language in alphabetical order.  Existing columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias("_scored_text"))
    fields = [f for f in source.schema.fields if f.name != "_scored_text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["lang_pred string", "score double"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, weights = shared.value["langs"], shared.value["weights"]
        names = np.array([*langs, UNDETERMINED], object)
        for part in slices(batches, "_scored_text"):
            grams, chars, letters = _grams(part.column("_scored_text"))
            best, sure = np.full(part.num_rows, len(langs)), np.zeros(part.num_rows)
            if langs:
                logs = sum(row_sums(weights[grams[:, k]], chars) for k in range(len(ORDERS)))
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                known = letters > 0
                best[known], sure[known] = logs.argmax(axis=1)[known], (1 / odds.sum(axis=1))[known]
            columns = part.columns[: len(fields)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names[best], pa.string()), pa.array(sure)], names=[*(f.name for f in fields), "lang_pred", "score"])

    return source.mapInArrow(score, schema)
