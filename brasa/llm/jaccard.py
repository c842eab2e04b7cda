"""Exact similarity join of documents on the Jaccard similarity of their word n-grams.

Similar sets have similar sizes, so documents meet in tiles of neighbouring size bands.  In a tile,
sets that are similar enough differ in at most D shingles.  Shingles are dealt by hash into more than
D buckets, so such sets agree on a whole bucket; a hash of each bucket's content is what documents are
joined on.  Buckets with one shingle or none say little and are left out where enough others remain;
empty ones, which unrelated documents share, are the last resort.
Candidates are verified: bit counts of hashed bitmaps bound the overlap from above, and what passes
goes through an exact intersection of the sorted shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasa.llm.arrays import lower_ascii, mix, slices, span_hashes, utf8, words
from brasa.llm.components import connected_components
from brasa.llm.selection import BROADCAST_KEYS, keep_keys, with_keys
from brasa.operators.staging import materialize

#: Rounds in which each document tries the head of one of its groups, before groups are searched whole.
STAR_ROUNDS = 2
#: Documents on either side of a tile when a group is searched whole.
TILE_ROWS = 512
#: Open pairs for each document of a tile from which on only the closest are tried first.
MANY_PAIRS = 4


def shingle_sets(text: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `size` words (of all its words, if fewer)."""
    data, offsets = utf8(text)
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets)
    word = span_hashes(data, starts, ends)
    code = np.zeros(len(word), np.uint64)
    for k in range(min(size, len(word))):
        code[: len(word) - k] = mix(code[: len(word) - k] * np.uint64(31) + word[k:] + np.uint64(k))
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(code[a : b - size + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for value in word[a:b]:
                short = mix(np.full(1, short) * np.uint64(31) + value)[0]
            sets.append(np.array([short], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


class Tiles:
    """Size bands for a similarity of `percent`, and how many buckets each tile deals shingles into."""

    def __init__(self, percent: int, largest: int):
        self.lows = [1]
        while self.lows[-1] <= largest:
            self.lows.append(self.lows[-1] * 100 // percent + 1)
        highs = [low - 1 for low in self.lows[1:]]
        self.differ = [(100 - percent) * (high + high * 100 // percent) // (100 + percent) for high in highs]
        self.spare = [2 + d // 8 for d in self.differ]

    def keys(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Bucket hashes of all sets in both of their tiles, and the set each belongs to."""
        sizes = np.array([len(s) for s in sets])
        band = np.searchsorted(self.lows, sizes, "right") - 1
        shingles = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), sizes)
        keys, owners = [], []
        for back in (0, 1):
            tile = band - back
            used = tile >= 0
            spare = np.array(self.spare)[tile]
            buckets = np.array(self.differ)[tile] + 1 + spare
            inside = used[owner]
            of, content = owner[inside], shingles[inside]
            bucket = (content >> np.uint64(32)) * buckets[of].astype(np.uint64) >> np.uint64(32)
            if not len(of):
                continue
            edge = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (bucket[1:] != bucket[:-1])]))
            held = np.diff(np.append(edge, len(of)))
            who = of[edge]
            named = mix((tile[who].astype(np.uint64) << np.uint64(40)) + bucket[edge])
            # Similar sets agree on more than `spare` buckets.  Where all of those hold one shingle at most, both
            # sets have more than `spare` such buckets and add them; where all are empty, both add their empty ones.
            singles_too = buckets - np.bincount(who[held > 1], minlength=len(sets)) > spare
            empty_too = buckets - np.bincount(who, minlength=len(sets)) > spare
            chosen = (held > 1) | singles_too[who]
            keys.append(mix(np.add.reduceat(mix(content), edge) ^ named)[chosen])
            owners.append(who[chosen])
            for one in np.flatnonzero(empty_too & used):
                empty = np.setdiff1d(np.arange(buckets[one], dtype=np.uint64), bucket[of == one])
                keys.append(mix(mix((np.uint64(tile[one]) << np.uint64(40)) + empty)))
                owners.append(np.full(len(empty), one))
        return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.empty(0, np.uint64), np.empty(0, np.int64))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each shingle's hash, in two to eight times as many bits (the fewer, the more shingles)."""
    bits = np.zeros(1 << max(6, max(min(8 * len(shingles), 2047), 2 * len(shingles)).bit_length()), bool)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """A bitmap brought to fewer words: the same that a smaller bitmap would have had."""
    return np.bitwise_or.reduce(bits.reshape(-1, words), axis=0)


def _may_link(total: np.ndarray, differing: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of `total` shingles can be similar enough if that many bits of theirs differ."""
    return 100 * (total - differing) >= percent * (total + differing)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union."""
    total = len(a) + len(b)
    maps = [bitmap(a), bitmap(b)]
    words = min(map(len, maps))
    if not _may_link(total, int(np.bitwise_count(folded(maps[0], words) ^ folded(maps[1], words)).sum()), percent):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (total - both)


def _open_pairs(tile: dict[str, np.ndarray], bits: list[bytes], percent: int, every: bool) -> tuple[np.ndarray, bool]:
    """Pairs between a tile's sides that bit counts can't rule out and nothing connects yet, as rows of two ids.

    Of very many pairs, only the closest that would connect all documents are given, unless `every` is set; the
    second value tells whether any were left out.
    """
    maps = [np.frombuffer(b, np.uint64) for b in bits]
    words = min(map(len, maps))
    maps = np.stack([folded(m, words) for m in maps])
    component = np.unique(tile["component"], return_inverse=True)[1]
    ids, sizes, side = tile["id"], tile["size"].astype(np.int64), tile["side"]
    left, right = np.flatnonzero(side <= 1), np.flatnonzero(side >= 1)
    step = max(1, 2_000_000 // max(1, len(right) * words))
    found = [np.empty((0, 3), np.int64)]
    for a in range(0, len(left), step):
        rows = left[a : a + step]
        differing = np.bitwise_count(maps[rows][:, None, :] ^ maps[right][None, :, :]).sum(axis=2, dtype=np.int64)
        i, j = np.nonzero((component[rows][:, None] != component[right][None, :]) & _may_link(sizes[rows][:, None] + sizes[right][None, :], differing, percent))
        found.append(np.stack([differing[i, j], rows[i], right[j]], axis=1))
    pairs = np.concatenate(found)
    many = not every and len(pairs) > MANY_PAIRS * len(bits)
    if many:
        kept = []
        for k, (_, x, y) in enumerate(pairs := pairs[np.argsort(pairs[:, 0], kind="stable")]):
            if component[x] != component[y]:
                component[component == component[y]] = component[x]
                kept.append(k)
        pairs = pairs[kept]
    return np.unique(np.sort(ids[pairs[:, 1:]], axis=1), axis=0), many


def _group_pairs(open_: DataFrame, texts: DataFrame, size: int, percent: int, every: bool) -> DataFrame:
    """Pairs (`a`, `b`) of documents that share a `key`, may be similar and aren't connected yet.

    Groups are dealt into blocks of about TILE_ROWS; each pair of blocks that may hold open pairs is a tile of its
    own.  `more` tells that a tile has further pairs.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([bitmap(s).tobytes() for s in shingle_sets(part.column("text"), size)], pa.binary())], names=["id", "bits"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            names = ("id", "size", "component", "side", "key", "i", "j")
            columns = {c: rows.column(c).to_numpy() for c in names}
            new = np.any([np.diff(columns[c]) != 0 for c in ("key", "i", "j")], axis=0)
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), rows.num_rows]
            tiles = [_open_pairs({c: columns[c][a:b] for c in names[:4]}, rows.column("bits").slice(a, b - a).to_pylist(), percent, every) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            pairs = np.concatenate([np.column_stack([p, np.full(len(p), key), np.full(len(p), more)]) for (p, more), key in zip(tiles, columns["key"][cuts[:-1]], strict=True)])
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(pairs[:, 2]), pa.array(pairs[:, 3] > 0)], names=["a", "b", "key", "more"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            rows = pa.Table.from_batches(held)
            last = [rows.column(c).to_numpy() for c in ("key", "i", "j")]
            done = int(np.flatnonzero(np.any([c != c[-1] for c in last], axis=0))[-1]) + 1 if any((c != c[-1]).any() for c in last) else 0
            if done:
                yield from found(rows.slice(0, done))
            held = rows.slice(done).to_batches()
        if held:
            yield from found(pa.Table.from_batches(held))

    # Pairs inside a group's largest component are connected, so its blocks only meet those of the rest.
    parts = open_.groupBy("key", "component").agg(F.count("*").alias("n"))
    plan = parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("top"), F.max("n").alias("most"), F.sum("n").alias("all"))
    blocks = plan.select("key", "top", F.expr(f"(all - most + {TILE_ROWS - 1}) div {TILE_ROWS}").alias("rest"), F.expr(f"(most + {TILE_ROWS - 1}) div {TILE_ROWS}").alias("large")).where("rest > 0")
    placed = open_.join(blocks, "key").withColumn("block", F.expr("if(component = top, rest + pmod(xxhash64(id), large), pmod(xxhash64(id), rest))"))
    tiled = placed.withColumn("other", F.explode(F.expr("sequence(0L, if(component = top, rest, rest + large) - 1)")))
    tiled = tiled.select("key", "id", "size", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), F.expr("case when block < other then 0 when block = other then 1 else 2 end").alias("side"))
    signed = tiled.join(with_keys(texts, open_.select("id"), "id").mapInArrow(sign, "id long, bits binary"), "id")
    return signed.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(search, "a long, b long, key long, more boolean")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose texts are similar.  Only texts in a pair are shuffled."""
    pairs, rows = keep_keys(pairs)
    if not rows:
        return pairs
    left = with_keys(texts, pairs.select("a"), "id").toDF("a", "text_a")
    right = texts.toDF("b", "text_b").join(F.broadcast(pairs) if rows <= BROADCAST_KEYS else pairs, "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_b"):
            column = part.column("text_a").dictionary_encode()
            sets = shingle_sets(column.dictionary, size)
            ok = [_similar(sets[i], b, percent) for i, b in zip(column.indices.to_pylist(), shingle_sets(part.column("text_b"), size), strict=True)]
            yield part.select(["a", "b"]).filter(pa.array(ok))

    return keep_keys(right.join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"))[0]


def _still_open(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of groups that the links don't connect as a whole, with the component of each."""
    labelled = members.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    divided = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return keep_keys(labelled.join(divided, "key", "left_semi"))[0]


def _join_groups(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect all similar documents which share a key.

    In each of the first rounds every document tries the group head it shares most keys with (three at least),
    unless they are connected already.  Groups that are connected as a whole are done.  The others are searched
    for open pairs: where there are very many, the closest first, until those connect nothing more.
    """
    links = members.sparkSession.createDataFrame([], "a long, b long")
    open_ = members.withColumn("component", F.col("id"))
    for round_ in range(STAR_ROUNDS):
        order = F.xxhash64("id", F.lit(round_)) if round_ else F.col("id")
        heads = open_.groupBy("key").agg(F.min(F.struct(order.alias("order"), "id", "component")).alias("head"))
        tried = open_.join(heads, "key").where("head.component <> component").groupBy("id", F.col("head.id").alias("head")).agg(F.sum("keys").alias("n")).where("n > 2")
        pairs = tried.groupBy("id").agg(F.max_by("head", F.struct("n", "head")).alias("a")).select("a", F.col("id").alias("b"))
        found = _verified(pairs, texts, size, percent)
        if not round_ or not found.isEmpty():
            links = links.unionByName(found)
            open_ = _still_open(members, links)
            if open_.isEmpty():
                return links
    every = False
    while True:
        pairs = keep_keys(_group_pairs(open_, texts, size, percent, every))[0]
        found = _verified(pairs.select("a", "b").distinct(), texts, size, percent)
        links = links.unionByName(found)
        # All open pairs of the other groups have been tried.
        unfinished, left = keep_keys(pairs.where("more").select("key").distinct())
        if not left:
            return links
        open_ = with_keys(open_, unfinished, "key")
        every = found.isEmpty()
        if not every:
            open_ = _still_open(open_.drop("component"), links)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by similar word n-grams: `key`, `n_shingles`, `component_id`.

    Words are runs without ASCII white space, in lower case as to A-Z.  Two documents are linked when
    100 * shared shingles >= `percent` * all their shingles; `component_id` is the smallest key
    reachable by links.  A document of fewer words than `size` has one shingle, all its words; null
    and empty texts have none and stay alone.  Keys are 64-bit integers.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), size)
            digests = np.array([np.bitwise_xor.reduce(mix(s + np.uint64(1))) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests)], names=["id", "size", "digest"])

    sizes = materialize(source.mapInArrow(measure, "id long, size long, digest long"))
    largest = sizes.agg(F.max("size")).first()[0] or 0

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, seen = Tiles(percent, largest), set()
        for part in slices(batches, "text"):
            sets, ids = shingle_sets(part.column("text"), size), part.column("id").to_numpy()
            new = []
            for i, shingles in enumerate(sets):
                name = hash(shingles.tobytes())
                if len(shingles) and name not in seen:
                    seen.add(name)
                    new.append(i)
            if new:
                keys, owner = tiles.keys([sets[i] for i in new])
                chosen = np.array(new)[owner]
                counts = np.array([len(s) for s in sets])
                for a in range(0, len(keys), 100_000):
                    b = a + 100_000
                    yield pa.RecordBatch.from_arrays([pa.array((keys[a:b] >> np.uint64(16)).view(np.int64)), pa.array(ids[chosen[a:b]]), pa.array(counts[chosen[a:b]].astype(np.int32))], names=["key", "id", "size"])

    # Keys have 48 bits, which take less room in a shuffle; keys that are equal by chance only add candidates.
    group = Window.partitionBy("key")
    dealt = source.mapInArrow(deal, "key long, id long, size int")
    spread = dealt.withColumn("low", F.min("id").over(group)).withColumn("high", F.max("id").over(group))
    # Similar documents agree on many buckets, whose groups mostly begin with the same document.  Those are one group,
    # so a document comes once with each of the firsts that it shares a bucket with, not once with each bucket.
    shared = spread.where("low < high").groupBy(F.col("low").alias("key"), "id", "size").agg(F.count("*").alias("keys"))
    # Of documents with equal sets, the first stands for all.
    firsts = sizes.where("size > 0").groupBy("size", "digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = sizes.join(firsts, ["size", "digest"]).where("id <> first").select("id", "first").distinct()
    members = keep_keys(shared.join(copies, "id", "left").groupBy("key", F.coalesce("first", "id").alias("id"), "size").agg(F.sum("keys").alias("keys")))[0]
    texts = materialize(with_keys(source, members.select("id"), "id"))
    components = connected_components(_join_groups(members, texts, size, percent)).toDF("first", "component")
    placed = sizes.join(firsts, ["size", "digest"], "left").withColumn("first", F.coalesce("first", "id")).join(components, "first", "left")
    return placed.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
