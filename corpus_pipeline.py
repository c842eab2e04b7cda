"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, source_dir).  All but the last return the columns of the
documents table; `run` writes each result to the shared folder and reads it for the next stage, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.boilerplate import drop_site_boilerplate
from brasa.llm.decontaminate import find_leaks
from brasa.llm.jaccard import near_duplicates
from brasa.llm.language import UNDETERMINED, fit_language, identify_language
from brasa.llm.packing import pack_pieces, token_pieces
from brasa.llm.selection import with_keys
from brasa.sources.lake import shared_dir
from brasa.sources.tables import read_table

#: Shorter benchmark items are everyday phrases, which clean documents hold by chance.
LEAK_WORDS = 8


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Set `lang` to the predicted language; documents without any recognisable language go."""
    found = identify_language(docs, fit_language(docs))
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that a source repeats on more than a hundredth of its documents."""
    return drop_site_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles: the smallest id."""
    groups = near_duplicates(docs, size=5, percent=80)
    return with_keys(docs, groups.where("component_id <> doc_id").select("doc_id"), "doc_id", keep=False).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item of at least LEAK_WORDS words."""
    items = read_table(spark, source_dir, "benchmark").where(F.regexp_count("text", F.lit(r"\S+")) >= LEAK_WORDS)
    leaks = find_leaks(docs, items)
    return with_keys(docs, leaks.select("doc_id"), "doc_id", keep=False).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(docs, tokenizer, 2048), 2048)


STAGES = [
    ("language", identify_languages),
    ("boilerplate", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of `source_dir`; returns the packed pieces."""
    docs = read_table(spark, source_dir, "documents")
    folder = f"{shared_dir(spark)}/brasa-corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
