"""Whitening and vector codes against direct computations, on invented vectors."""

import hashlib
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from brasa.llm import codebooks, whitening
from brasa.llm.codebooks import codebooks_digest, compress_vectors
from brasa.llm.whitening import whiten

SCHEMA = "id long, v array<float>, code string, label int"
#: Rows without a whole vector: they are left out everywhere.
BROKEN = [None, [], [1.0, None, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0], [float("-inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]


def vectors(seed, n, copies=40):
    rng = np.random.default_rng(seed)
    values = (rng.normal(size=(n, 4)) * [3, 2, 1, 0.5]).astype(np.float32)
    values[:copies] = values[0]
    return values


def table(spark, values):
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(values)] + [(1000 + i, v, None, None) for i, v in enumerate(BROKEN)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_direct_computation(spark, weigh_copies):
    values = vectors(1, 300)
    x = np.floor(values.astype(float) * 64).astype(np.int64) + 1_000_000
    fitted = x if weigh_copies else np.unique(x, axis=0)
    centre = fitted.mean(axis=0)
    variances, axes = np.linalg.eigh((fitted - centre).T @ (fitted - centre) / len(fitted))
    expected = ((x - centre) @ axes / np.sqrt(variances))[:, ::-1][:, :3]
    found = {r["id"]: r for r in whiten(table(spark, values), "id", "v", components=3, weigh_copies=weigh_copies).collect()}
    assert sorted(found) == list(range(300))
    whitened = np.array([found[i]["whitened"] for i in range(300)])
    assert np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max() < 1e-8
    away = (len(fitted) * x - fitted.sum(axis=0)).astype(object)
    assert [found[i]["deviation"] for i in range(300)] == [Decimal(int(d)) for d in (away * away).sum(axis=1)]
    assert found[0]["n"] == len(fitted) and found[0]["identity_error"] < 1e-9
    assert np.allclose(found[0]["explained"], variances[::-1][:3] / variances.sum())


def test_whitening_without_variance_and_of_large_entries(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "id long, v array<double>"), "id", "v").collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in same] == [(1, 0, [0.0, 0.0], [0.0, 0.0], 0.0)] * 2
    large = whiten(spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 1.0])], "id long, v array<double>"), "id", "v").collect()
    assert {r["deviation"] for r in large} == {Decimal((2 * whitening.GRID_LIMIT) ** 2 + 64**2)}


@pytest.mark.parametrize("slice_vectors", [7, 4096])
def test_codes_equal_direct_computation(spark, monkeypatch, slice_vectors):
    monkeypatch.setattr(codebooks, "SLICE_VECTORS", slice_vectors)
    values = vectors(2, 400, copies=150)
    parts = np.floor(values.astype(float) * 256).astype(np.int64).reshape(-1, 2, 2)
    entries = parts[:8].copy()
    for final in (False, False, False, True):
        distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=3)
        best = distance.argmin(axis=1)
        for p in range(2):
            for e in range(8):
                members = parts[best[:, p] == e, p]
                if len(members) and not final:
                    entries[e, p] = members.sum(axis=0) // len(members)
    coded, books = compress_vectors(table(spark, values), "id", "v", parts=2, entries=8, rounds=3)
    assert coded.columns == ["id", "v", "label", "code", "error"]
    assert (books == entries.transpose(1, 0, 2)).all()
    assert {r["id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == {i: (bytes(b.tolist()), int(d.min(axis=0).sum())) for i, (b, d) in enumerate(zip(best, distance, strict=True))}
    assert codebooks_digest(books) == hashlib.sha256(",".join(str(n) for p in range(2) for e in range(8) for n in entries[e, p]).encode()).hexdigest()


def test_few_repeated_and_no_vectors(spark):
    rows = spark.createDataFrame([(3, [1.0, 2.0]), (3, [1.0, 2.0]), (4, [5.0, 2.0])], "id long, v array<double>")
    coded, books = compress_vectors(rows, "id", "v", parts=2)
    assert books.shape == (2, 3, 1) and Counter(r["error"] for r in coded.collect()) == {0: 3}
    with pytest.raises(ValueError):
        compress_vectors(rows, "id", "v", parts=3)
    for empty in (rows.limit(0), table(spark, [])):
        assert whiten(empty.where("id < 1000"), "id", "v").collect() == compress_vectors(empty.where("id < 1000"), "id", "v")[0].collect() == []
