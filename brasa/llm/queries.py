"""Corpus jobs over a folder of tables: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.boilerplate import drop_site_boilerplate
from brasa.llm.bpe import decode_ids, encode_texts
from brasa.llm.codebooks import codebooks_digest, compress_vectors
from brasa.llm.decontaminate import find_leaks
from brasa.llm.hamming import nearest_codes, sign_code
from brasa.llm.jaccard import near_duplicates
from brasa.llm.language import fit_language, identify_language
from brasa.llm.licenses import fit_licenses, scan_licenses
from brasa.llm.packing import pack_pieces, token_pieces
from brasa.llm.passages import remove_repeated_passages
from brasa.llm.quality import fit_quality, score_quality
from brasa.llm.tokens import count_tokens
from brasa.llm.whitening import whiten
from brasa.operators.staging import materialize
from brasa.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int):
    """Which of `parts` equal folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 2,048: one row per piece."""
    docs = read_table(spark, source_dir, "documents")
    return pack_pieces(token_pieces(docs, _tokenizer("word_bpe_49k.json"), 2048), 2048)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out of training."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").where(_fold(3) != 1).select("doc_id", "quality")
    model = fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_language(docs.where(_fold(4) != 2))
    return identify_language(docs, model, keep=["doc_id"]).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return count_tokens(read_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), 1024)


def cleaned_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines its site repeats on more than a hundredth of its pages."""
    return drop_site_boilerplate(read_table(spark, source_dir, "documents")).select("doc_id", "text", "lines_dropped")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors, by binary code, of every vector whose id is divisible by 100."""
    codes = read_table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where("id % 100 = 0"), k=10)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with the licence's family."""
    docs = read_table(spark, source_dir, "documents")
    return scan_licenses(docs, fit_licenses(docs))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document and benchmark item whose text it holds, up to a fifth of the item's words edited."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents"), size=4, percent=85)


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once.

    Where a removed string begins or ends inside a character, `text` has U+FFFD for the rest of it.
    """
    left = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coordinates of every embedding on the 16 main axes of all, one row per axis."""
    rows = whiten(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding", components=16)
    axes = rows.select("*", F.posexplode("whitened").alias("axis", "value"))
    return axes.select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.expr("explained[axis]").alias("explained"),
        "identity_error",
    )


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as 16 codebook entries, with its error and that of all vectors with its label."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = compress_vectors(vectors, "vec_id", "embedding", parts=16, entries=64, rounds=2)
    coded = materialize(coded.select("vec_id", "label", "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, source_dir, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
