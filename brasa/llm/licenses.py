"""Finding licence notices in documents with a trained paragraph classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.arrays import mix, row_sums, slices, span_hashes, utf8

BUCKETS = 1 << 16
UNKNOWN = "unknown"
#: Share of a notice's words that its templates don't foresee.
OTHER_WORDS = 0.1
#: Words of a notice lean on each other; evidence counts less than if they didn't.
SHARPNESS = 0.25
#: Steps in which chances are counted to find the threshold.
STEPS = 100_000
#: A hard-wrapped notice is read from up to NOTICE_LINES lines of at most WRAPPED_BYTES each.
NOTICE_LINES = 6
WRAPPED_BYTES = 200
#: Usual notices of each licence family.  They teach the classifier and confirm what it predicts.
TEMPLATES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation."],
    "apache": ["Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["Released under the BSD 3-Clause License.", "Licensed under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0": ["Licensed under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL version 2 or later.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3.", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.", "SPDX-License-Identifier: MIT"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved. No part of this publication may be reproduced without prior written permission."],
}
_WORD = re.compile(r"[a-z0-9]+")
#: For each template, the places of each of its words as bits, and its number of words.
_PLACES = {family: [({w: sum(1 << i for i, v in enumerate(t) if v == w) for w in t}, len(t)) for t in (_WORD.findall(text.lower()) for text in texts)] for family, texts in TEMPLATES.items()}
_KEPT = np.zeros(256, np.uint8)
_KEPT[48:58], _KEPT[97:123], _KEPT[128:] = range(48, 58), range(97, 123), range(128, 256)
_KEPT[65:91] = range(97, 123)
_TELLING = re.compile(rb"licen[cs]e|copyright|rights reserved|spdx", re.I)


def _features(data: np.ndarray, cuts: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of each span between cuts, and the spans' offsets in them.
    A pair ends with its word; none crosses `breaks` (the cuts, if not given)."""
    plain = _KEPT[data]
    inside = plain > 0
    before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(starts, cuts)
    word = span_hashes(plain, starts, ends)
    pair = np.concatenate([[np.uint64(0)], mix(word[:-1] * np.uint64(31) + word[1:])]) if len(word) else word
    heads = first[:-1] if breaks is None else np.searchsorted(starts, breaks[:-1])
    pair[heads[heads < len(word)]] = 0
    both = np.stack([word, pair], axis=1).ravel() & np.uint64(BUCKETS - 1)
    return both.astype(np.int64), 2 * first


_TEMPLATE_WORDS = np.zeros(BUCKETS, bool)
_TEMPLATE_WORDS[_features(*utf8(pa.array([text for texts in TEMPLATES.values() for text in texts])))[0][::2]] = True


def _common_words(words: list[str], places: dict[str, int], size: int) -> int:
    """How many words of a template the text holds, in their order (longest common subsequence)."""
    every = left = (1 << size) - 1
    for word in words:
        if hit := left & places.get(word, 0):
            left = ((left + hit) | (left - hit)) & every
    return size - left.bit_count()


def _template_share(paragraph: str, family: str) -> float:
    """The largest share of a template's words that the paragraph holds, in their order."""
    words = _WORD.findall(paragraph.lower())
    return max(_common_words(words, *template) / template[1] for template in _PLACES[family])


def _from_template(line: str) -> bool:
    """Whether the line is a piece of a template, as in a wrapped notice."""
    words = _WORD.findall(line.lower())
    return any(_common_words(words, *template) >= max(4, 0.6 * len(words)) for texts in _PLACES.values() for template in texts)


def _ordinary(data: np.ndarray, cuts: np.ndarray, found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which spans between cuts have words and nothing of a licence: no telling word, no piece of a template."""
    words, first = found[::2], at // 2
    ordinary = np.diff(first) > 0
    for match in _TELLING.finditer(data.tobytes()):
        line = np.searchsorted(cuts, [match.start(), match.end() - 1], "right") - 1
        ordinary[line[line[0] == line]] = False
    # Only lines that mostly hold words of the templates can be pieces of one.
    known = row_sums(_TEMPLATE_WORDS[words], first)
    for line in np.flatnonzero(ordinary & (known >= np.maximum(4, 0.6 * np.diff(first)))):
        ordinary[line] = not _from_template(data[cuts[line] : cuts[line + 1]].tobytes().decode("utf-8", "replace"))
    return ordinary


def _lines(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a text column, the offsets of its rows, and those of its lines."""
    data, offsets = utf8(text)
    return data, offsets, np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))


def fit_licenses(corpus: DataFrame, text: str = "text") -> dict:
    """Learn how much likelier each word and word pair is in a licence family's templates than in ordinary
    lines, counted over all texts of the corpus.

    The threshold for a licence is calibrated on all ordinary lines, too: at most one in a thousand of them
    may pass as one.  The result's size doesn't depend on the corpus; `lines` is how many it was learnt from.
    """
    source = corpus.select(F.col(text).alias("text")).where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in slices(batches, "text"):
            data, _, cuts = _lines(part.column("text"))
            found, at = _features(data, cuts)
            total += np.bincount(found[np.repeat(_ordinary(data, cuts, found, at), np.diff(at))], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = source.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    usual = np.full(BUCKETS, 0.5)
    usual[counted["bucket"].to_numpy(np.int64)] += counted["n"].to_numpy(np.int64)
    usual /= usual.sum()
    held = np.zeros((BUCKETS, len(TEMPLATES) + 1))
    sizes = []
    for label, texts in enumerate(TEMPLATES.values()):
        found, at = _features(*utf8(pa.array(texts)))
        held[found, label] = 1
        sizes += np.diff(at).tolist()
    weights = SHARPNESS * np.log(OTHER_WORDS + (1 - OTHER_WORDS) * held / (np.mean(sizes) * usual[:, None]))
    weights[:, -1] = 0
    model = {"weights": weights.astype(np.float32), "bias": np.zeros(len(TEMPLATES) + 1, np.float32), "threshold": 0.5}
    shared = corpus.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STEPS + 1, np.int64)
        for part in slices(batches, "text"):
            data, _, cuts = _lines(part.column("text"))
            found, at = _features(data, cuts)
            sums = row_sums(shared.value["weights"][found], at)[ordinary := _ordinary(data, cuts, found, at)]
            chance = _chances(sums, np.diff(at)[ordinary], shared.value)[:, :-1].max(axis=1)
            total += np.bincount(np.ceil(chance * STEPS).astype(np.int64).clip(0, STEPS), minlength=STEPS + 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["step", "n"])

    rated = source.mapInArrow(rate, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toPandas()
    lines = np.zeros(STEPS + 1, np.int64)
    lines[rated["step"].to_numpy(np.int64)] = rated["n"].to_numpy(np.int64)
    above = lines.sum() - np.cumsum(lines)
    return model | {"lines": int(lines.sum()), "threshold": max(0.5, int(np.argmax(1000 * above <= lines.sum())) / STEPS)}


def _chances(sums: np.ndarray, count: np.ndarray, model: dict) -> np.ndarray:
    """Class probabilities from the summed weights of texts with `count` features."""
    logits = sums / np.sqrt(np.maximum(count, 1))[:, None] + model["bias"]
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _candidates(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, model: dict) -> Iterator[tuple[int, int, int, float]]:
    """(first line, number of lines, family, score) of single lines and of consecutive short lines of
    one text that, joined, are predicted to be a licence; fewest lines first."""
    found, at = _features(data, cuts, offsets)
    weights = model["weights"]
    total = np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(row_sums(weights[found], at), axis=0)])
    start = np.flatnonzero(np.diff(at))
    # A line's first pair begins in the line before, so it does not count where a notice starts.
    lead = np.zeros((len(cuts) - 1, weights.shape[1]), np.float32)
    lead[start] = weights[found[at[start] + 1]] - weights[0]
    short = (np.diff(at) > 0) & (np.diff(cuts) <= WRAPPED_BYTES)
    joins = short[:-1] & short[1:] & ~np.isin(cuts[1:-1], offsets)
    for size in range(1, NOTICE_LINES + 1):
        if size > 1:
            start = start[start + size < len(cuts)]
            start = start[joins[start + size - 2]]
        chance = _chances(total[start + size] - total[start] - lead[start], at[start + size] - at[start], model)[:, :-1]
        for i in np.flatnonzero(chance.max(axis=1) > model["threshold"]):
            yield int(start[i]), size, int(chance[i].argmax()), float(chance[i].max())


def _notices(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, model: dict, confirm: float, doubt: float) -> list[tuple[int, str, float, float, str]]:
    """(line, family, score, template share, notice) of the notices, in order and without overlap.

    Lines that hold a whole template come first, then what holds the most of one, alone or joined.
    """
    families = [*TEMPLATES]
    taken = np.zeros(len(cuts) - 1, bool)
    notices, others = [], []
    for line, size, label, score in _candidates(data, offsets, cuts, model):
        if taken[line : line + size].any():
            continue
        notice = data[cuts[line] : cuts[line + size]].tobytes().decode("utf-8", "replace").strip()
        share = _template_share(notice, families[label])
        if size == 1 and share == 1:
            taken[line] = True
            notices.append((line, families[label], score, share, notice))
        elif share >= doubt:
            others.append((-share, size, line, label, score, notice))
    for share, size, line, label, score, notice in sorted(others):
        if not taken[line : line + size].any():
            taken[line : line + size] = True
            notices.append((line, families[label] if -share >= confirm else UNKNOWN, score, -share, notice))
    return sorted(notices)


def scan_licenses(docs: DataFrame, model: dict, key: str = "doc_id", text: str = "text", confirm: float = 0.6, doubt: float = 0.3) -> DataFrame:
    """Licence notices of all documents, a row per notice: `doc_id`, `paragraph` (its first line, from
    0), `family`, `score`, `template_share` and `notice`.

    A notice is a line, or several that were wrapped.  One predicted to be a licence whose text shares
    less than `confirm` of the words of every template of that family is reported as `unknown`, or not
    at all if it shares less than `doubt`.  Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches, "text"):
            data, offsets, cuts = _lines(part.column("text"))
            if len(cuts) < 2:
                continue
            rows = []
            for line, *notice in _notices(data, offsets, cuts, model, confirm, doubt):
                row = int(np.searchsorted(offsets, cuts[line], "right")) - 1
                rows.append((row, line - int(np.searchsorted(cuts, offsets[row])), *notice))
            if rows:
                row, *columns = zip(*rows, strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(row)), *arrays], names=["doc_id", "paragraph", "family", "score", "template_share", "notice"])

    return source.mapInArrow(scan, f"doc_id {source.schema['key'].dataType.simpleString()}, paragraph int, family string, score double, template_share double, notice string")
