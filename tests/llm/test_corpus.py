"""Corpus operators against brute force, exact round trips and held-out accuracy, on invented texts."""

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brasa.llm import components, jaccard
from brasa.llm.boilerplate import drop_site_boilerplate
from brasa.llm.decontaminate import find_leaks
from brasa.llm.hamming import nearest_codes, sign_code
from brasa.llm.jaccard import Tiles, near_duplicates, shingle_sets
from brasa.llm.language import fit_language, identify_language
from brasa.llm.licenses import fit_licenses, scan_licenses
from brasa.llm.packing import pack_lengths, pack_pieces, token_pieces
from brasa.llm.passages import remove_repeated_passages
from brasa.llm.quality import fit_quality, score_quality
from brasa.llm.queries import unrepeated_documents
from brasa.llm.tokens import count_tokens

DOCS = "doc_id long, text string, lang string, source string"
WORDS = {"xx": ["zor", "kraz", "vuk", "trozk", "zukt", "kvor"], "yy": ["lia", "amelo", "oila", "nemia", "eolu", "ialo"]}
ODD = [None, "", " \n\t ", "a", "A a a", "é", "€uro ’quoted’ ½ <|endoftext|>", "\x1f x́", "1 2 3 !!", "word " * 3000]


def prose(rng, n, lang="xx"):
    """Made-up text of n words."""
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n))


def table(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "xx", source) for i, t in enumerate(texts)], DOCS)


def near_copies(rng):
    texts = []
    for n in (3, 12, 60, 200):
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        for edits in (0, 0, 1, 2, 4, 8, 16):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return texts + ODD + ODD


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    texts = near_copies(random.Random(size))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in root:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r[0]: (r[1], r[2]) for r in near_duplicates(table(spark, texts), size=size, percent=percent).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("many", [0, 40])
def test_groups_searched_whole_are_connected_by_few_links(spark, monkeypatch, many):
    # Each text is similar to its neighbours only: no head of a group reaches more than a few others.
    monkeypatch.setattr(jaccard, "STAR_ROUNDS", 0)
    monkeypatch.setattr(jaccard, "TILE_ROWS", 16)
    monkeypatch.setattr(jaccard, "MANY_PAIRS", many)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i : i + 100]) for i in range(0, 240, 3)] + [" ".join(words[300:400])]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(table(spark, texts)).collect()}
    assert found == {i: 0 for i in range(80)} | {80: 80}
    tile = {"id": np.arange(81) + 7, "size": np.full(81, 96), "component": np.arange(81), "side": np.ones(81, int)}
    bits = [jaccard.bitmap(s).tobytes() for s in shingle_sets(pa.array(texts), 5)]
    pairs, more = jaccard._open_pairs(tile, bits, 80, every=False)
    assert more == (many == 0) and (len(pairs) == 79 if more else len(pairs) > 79)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_different_short_texts_share_few_keys(size, percent):
    rng = random.Random(21)
    texts = sorted({" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randint(1, 12))) for _ in range(4000)})
    sets = shingle_sets(pa.array(texts), size)
    keys, owner = Tiles(percent, 20).keys(sets)
    _, group, held = np.unique(keys, return_inverse=True, return_counts=True)
    assert len(set(owner.tolist())) == len(texts)
    assert held[group].max() < 60 and (held * (held - 1) // 2).sum() < 10 * len(texts)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(2)
    shared = prose(rng, 80)
    texts = [prose(rng, 30) + shared + prose(rng, 20), shared[50:] + prose(rng, 40), prose(rng, 90), "ab" * 700, shared, *ODD]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    found = {r["doc_id"]: r for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, d in enumerate(data):
        covered = bytearray(len(d))
        for k in range(len(d) - 399):
            if seen[d[k : k + 400]] > 1:
                covered[k : k + 400] = b"\1" * 400
        kept = bytes(c for c, gone in zip(d, covered, strict=True) if not gone)
        spans = len(re.findall(b"\1+", bytes(covered)))
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"], found[i]["kept_sha256"]) == (len(d), sum(covered), spans, hashlib.sha256(kept).hexdigest())


def test_unrepeated_documents_hold_the_remaining_text(spark, scratch):
    rng = random.Random(23)
    shared, other = prose(rng, 80), prose(rng, 80)
    # The last byte of "é" and "©" is the same, so it goes with the shared passage.
    table(spark, ["Before. " + shared, "Café" + shared + " After.", "©" + shared, other, None]).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r["text"] for r in unrepeated_documents(spark, scratch).collect()}
    assert found == {0: "Before. ", 1: "Caf\ufffd After.", 2: "\ufffd", 3: other, 4: ""}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(spark, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*ODD, "It's  HERE,\n\n we'll see_it 'sure'  ", "Straße ÀÉ×÷ 12345", prose(random.Random(3), 3000)]
    library = Tokenizer.from_file(path)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    counts = count_tokens(table(spark, texts), path, 1024).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in counts] == [(len((t or "").encode()), len(i), len(i) > 1024) for t, i in zip(texts, ids, strict=True)]
    packed = pack_pieces(token_pieces(table(spark, texts), path, 2048, with_ids=True), 2048).orderBy("doc_id", "piece").collect()
    for doc, expected in enumerate(ids):
        pieces = [r for r in packed if r["doc_id"] == doc]
        assert b"".join(bytes(r["ids"]) for r in pieces) == np.array([*expected, 0], "<u4").tobytes()
        assert all(zlib.crc32(bytes(r["ids"])) == r["ids_crc32"] for r in pieces)


def test_packing_leaves_no_gaps_and_wastes_little():
    lengths = np.random.default_rng(1).lognormal(6.3, 0.9, 20_000).astype(int).clip(1, 2048)
    sequence, place = pack_lengths(lengths, 2048)
    order = np.lexsort([place, sequence])
    first = np.concatenate([[True], np.diff(sequence[order]) > 0])
    assert (place[order][first] == 0).all()
    assert (place[order][1:] == (place + lengths)[order][:-1])[~first[1:]].all()
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.005 * lengths.sum() / 2048 + 1
    assert len(pack_lengths(np.empty(0, np.int64), 2048)[0]) == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 20, lang), lang, "s") for i, lang in enumerate(["xx", "yy"] * 40)]
    model = fit_language(spark.createDataFrame(rows[:40], DOCS))
    found = identify_language(spark.createDataFrame(rows[40:], DOCS), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in found)
    odd = {r["doc_id"]: r["lang_pred"] for r in identify_language(table(spark, ODD), model).collect()}
    assert [odd[i] for i in (0, 1, 2, 8)] == ["und"] * 4 and odd[3] != "und"
    empty = fit_language(spark.createDataFrame([], DOCS))
    assert {r["lang_pred"] for r in identify_language(table(spark, ODD), empty).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 40) if i % 3 else prose(rng, 40).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(150)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(labelled.where("doc_id < 90"))
    right = score_quality(labelled.where("doc_id >= 90"), model).join(labelled, "doc_id").where("predicted = quality").count()
    assert right == 60
    assert all(0 <= r["score"] <= 1 for r in score_quality(table(spark, ODD), model).collect())


def test_leaks_are_found_with_edits_and_clean_texts_left(spark):
    rng = random.Random(6)
    items = [" ".join(f"q{rng.randrange(5000)}" for _ in range(n)) for n in (9, 15, 30, 60)]
    edited = [" ".join(w for k, w in enumerate(i.split()) if k != 4) for i in items]
    texts = [f"{prose(rng, 25)} {t.upper()} {prose(rng, 25)}" for t in items + edited] + [prose(rng, 200)] + ODD
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {(i, i, 0) for i in range(4)} | {(i + 4, i, 1) for i in range(4)}


def test_leaks_are_found_wherever_the_allowed_edits_are(spark):
    rng = random.Random(16)
    items = [[f"q{rng.randrange(5000)}" for _ in range(n)] for n in (8, 10, 15, 16, 20, 25, 40) for _ in range(20)]
    texts, expected = [], set()
    for item, words in enumerate(items):
        edits = len(words) // 5
        spread = {(k + 1) * len(words) // (edits + 1) for k in range(edits)}
        for places in (spread, set(rng.sample(range(1, len(words) - 1), edits))):
            for edit in ("new", "new {}", ""):
                expected.add((len(texts), item, edits))
                texts.append(" ".join([prose(rng, 9), *(edit.format(w) if k in places else w for k, w in enumerate(words)), prose(rng, 9)]))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in find_leaks(table(spark, texts), benchmark).collect()} == expected


def test_short_benchmark_items_must_occur_unedited(spark):
    benchmark = spark.createDataFrame([(0, "seven times six is forty two"), (1, "Paris"), (2, " ")], "item_id long, text string")
    docs = table(spark, ["so seven times SIX is forty two indeed", "seven times six is forty three", "in paris", "times six", *ODD])
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in find_leaks(docs, benchmark).collect()} == {(0, 0, 0), (2, 1, 0)}


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(300, 64)).round(2)
    vectors[50:90] = vectors[50]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)], "id long, v array<double>").select("id", sign_code("v").alias("code"))
    found = nearest_codes(rows, rows.where("id % 10 = 0"), k=5, shard_rows=100, block_rows=10).collect()
    bits = vectors > 0
    for query in range(0, 300, 10):
        distance = (bits != bits[query]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(300), distance]) if i != query][:5]
        assert [(r["neighbor_id"], r["distance"]) for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])] == [(i, distance[i]) for i in best]


def test_licence_notices(spark):
    rng = random.Random(8)
    notices = {"mit": "Released under the MIT License.", "gpl": "This work is licensed under the GNU General Public License, version 3.", "apache": "Licensed under the Apache License, Version 2.0"}
    texts = [prose(rng, 30) + "\n" + n + "\n" + prose(rng, 9) for n in notices.values()] + [prose(rng, 60) for _ in range(30)] + ODD
    docs = table(spark, texts)
    found = [(r["doc_id"], r["paragraph"], r["family"]) for r in scan_licenses(docs, fit_licenses(docs)).orderBy("doc_id").collect()]
    assert found == [(i, 1, family) for i, family in enumerate(notices)]


def test_licences_are_learnt_from_all_texts(spark):
    rng = random.Random(20)
    texts = [f"{prose(rng, 8)}\n\n{prose(rng, 5)}\nReleased under the MIT License." for _ in range(1500)]
    assert fit_licenses(table(spark, texts + ODD[:3]))["lines"] == 3000


@pytest.mark.parametrize("width", [50, 72])
def test_hard_wrapped_licence_notices(spark, width):
    notices = {
        "mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use it.',
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    }
    wrapped = ["\n".join(f" * {line}" for line in textwrap.wrap(n, width)) for n in notices.values()]
    docs = table(spark, [f"{prose(rng, 30)}\n\n{n}\n\n{prose(rng, 9)}" for rng in [random.Random(18)] for n in wrapped] + [prose(rng, 60) for rng in [random.Random(19)] for _ in range(30)])
    found = [(r["doc_id"], r["paragraph"], r["family"]) for r in scan_licenses(docs, fit_licenses(docs)).where("family <> 'unknown'").orderBy("doc_id").collect()]
    assert found == [(i, 2, family) for i, family in enumerate(notices)]


def test_variants_of_a_text_are_searched_in_few_groups(spark, monkeypatch):
    rng = random.Random(31)
    base = prose(rng, 300).split()
    texts = [" ".join(w if rng.random() > 0.08 else f"{w}{i}" for w in base) for i in range(40)]
    rows = []
    search = jaccard._join_groups
    monkeypatch.setattr(jaccard, "_join_groups", lambda members, *rest: rows.append(members.count()) or search(members, *rest))
    assert near_duplicates(table(spark, texts), size=2, percent=50).select("component_id").distinct().count() == 1
    # At most once with itself and with each text before it.
    assert rows[0] <= len(texts) * (len(texts) + 1) / 2


def test_site_boilerplate(spark):
    rows = [(i, f"menu\nown line {i}\n\n footer ", "xx", "a") for i in range(20)] + [(99, "copied\npage", "xx", "a")] * 9 + [(100, "menu\nother", "xx", "b"), (101, None, "xx", None)]
    found = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in drop_site_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[3] == ("own line 3\n", 2)
    assert found[99] == ("copied\npage", 0) and found[100] == ("menu\nother", 0) and found[101] == (None, 0)


def test_lines_on_a_few_per_cent_of_a_large_site_are_boilerplate(spark):
    rows = [(i, f"own line {i}" + "\nsection footer" * (i % 33 == 0) + "\na common phrase" * (i % 150 == 1), "xx", "a") for i in range(1000)]
    found = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in drop_site_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: (text.replace("\nsection footer", ""), text.count("section footer")) for i, text, *_ in rows}


def test_empty_and_extra_columns(spark):
    docs = table(spark, ODD).withColumns({c: F.lit(1) for c in ("id", "key", "size", "component", "lines", "score", "hash")})
    for rows in (docs, docs.limit(0)):
        n = rows.count()
        assert near_duplicates(rows).count() == remove_repeated_passages(rows).count() == drop_site_boilerplate(rows).count() == n
        assert find_leaks(rows, spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("few", [0, 100, 1_000_000])
def test_components_of_stars_chains_and_random_graphs(spark, monkeypatch, few):
    # In rounds to the end, in rounds until 100 links are left, in one task.
    monkeypatch.setattr(components, "FEW_LINKS", few)
    rng = random.Random(9)
    chain = list(range(1000, 1060))
    rng.shuffle(chain)
    pairs = [(0, i) for i in range(1, 200)] + list(zip(chain, chain[1:])) + [(i, i + 1) for i in range(3000, 3300)] + [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)]
    root = {i: i for pair in pairs for i in pair}
    while any(root[a] != root[b] for a, b in pairs):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len(dict(found))
    assert dict(found) == {i: r for i, r in root.items() if i != r}
