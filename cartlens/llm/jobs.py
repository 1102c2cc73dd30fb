"""Each corpus operator applied to the tables of a folder, with production settings.

Every function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` whole
and returns one result row per document (or conversation, or packed piece).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm import (
    contamination,
    language_model,
    packing,
    passages,
    private,
    quality,
    secrets,
    token_counts,
)
from cartlens.llm.near_duplicates import near_duplicate_groups
from cartlens.llm.neighbours import nearest_neighbours
from cartlens.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A text table exactly as stored."""
    return spark.read.parquet(table_path(folder, name))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counting rules, score and verdict of every document."""
    return quality.judge_documents(
        corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    )


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential-like word of every document, with the verdict on it."""
    return secrets.scan_secrets(corpus_table(spark, folder, "documents"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that occur earlier in the corpus."""
    return passages.remove_repeated_passages(corpus_table(spark, folder, "documents"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every paragraph of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_RANKS)
    return token_counts.count_section_tokens(corpus_table(spark, folder, "documents"), ranks)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data lies in every document."""
    spans = private.personal_data_spans(corpus_table(spark, folder, "documents"))
    return private.personal_data_digests(spans)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    return contamination.contamination_digests(
        contamination.find_contamination(
            corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark")
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates, on four-word shingles, of every document."""
    return near_duplicate_groups(
        corpus_table(spark, folder, "documents"), shingle_words=4
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model trained on six in seven of them."""
    return language_model.score_documents(corpus_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector."""
    return nearest_neighbours(corpus_table(spark, folder, "embeddings"), "vec_id % 20 = 0")
