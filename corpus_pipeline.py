"""From raw documents to packed training sequences, in five stages.

Documents that fail the quality rules go, one of each group of near duplicates
stays, benchmark passages are cut out, personal data is replaced, and the rest is
packed. Every stage works on what the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm import contamination, near_duplicates, packing, private, quality
from cartlens.llm.jobs import corpus_table, tokenizer_file
from cartlens.sources.storage import new_output_folder, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted ones among ``labels``."""
    return quality.good_documents(docs, corpus_table(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the phrases of ``benchmark`` items."""
    return contamination.decontaminated_documents(docs, corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with addresses, numbers and logins replaced by their kind."""
    return private.redacted_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", cut_benchmark),
    ("personal data", replace_personal_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; each result is written and reread."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_output_folder(spark, name.replace(" ", "-"))
        docs = write_table(stage(spark, docs, sf_dir), folder)
    return docs
