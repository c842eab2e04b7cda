"""Token ids against the tokenizer library and exact round trips, on invented texts."""

import os
import random

import numpy as np
import pytest

from brasa.llm import bpe
from brasa.llm.bpe import Merges, decode_ids, encode_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(1)
    alphabets = ["etaoin  \n", "aàéüß ' \t", "абв где 12", "東京 。语言　", "🙂👩‍👩‍👧 x́", "<|endoftext|> '", "\x1c\x85\xa0  a1!", "\U0003d000՘ a"]
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for letters in alphabets for _ in range(40)]
    return [*made, None, "", " ", "It's  HERE, we'll 'see'\n\n", "a<|endoftext|>b <|endoftext|>", "a" * 5000, "word " * 3000]


def test_ids_and_decoded_texts_equal_the_library(spark, path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id long, text string, ids string")
    encoded = encode_texts(rows, path)
    found = {r["doc_id"]: r for r in decode_ids(encoded, path).collect()}
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert decode_ids(encode_texts(rows.limit(0), path), path).collect() == []


def test_long_texts_are_cut_between_words_only(path, monkeypatch):
    merges = Merges(open(path, encoding="utf-8").read())
    whole = [i.tolist() for i in merges.encode([t or "" for t in texts()])]
    monkeypatch.setattr(bpe, "_CUT_CHARS", 5)
    monkeypatch.setattr(bpe, "_MEMO_WORDS", 3)
    assert [merges.encode([t or ""])[0].tolist() for t in texts()] == whole


def test_words_merged_together_equal_words_merged_alone(path):
    merges, rng = Merges(open(path, encoding="utf-8").read()), random.Random(3)
    words = ["".join(rng.choice("etaoin sé") for _ in range(rng.randint(1, 30))).encode() for _ in range(2000)]
    assert [np.frombuffer(i, "<i4").tolist() for i in merges.merged_together(words, 64)] == [merges.merged(w) for w in words]


def test_broken_bytes_decode_like_the_library(path):
    from tokenizers import Tokenizer

    merges, library = Merges(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    rng = random.Random(2)
    for _ in range(300):
        ids = [rng.randrange(256) for _ in range(6)]
        assert merges.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        Merges(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
