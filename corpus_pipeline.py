"""Preparing a training corpus: from raw documents to token ids.

Each stage reads the documents that the stage before it kept.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmouth.llm import bpe, exact_duplicates, mixture, quality_rules, similar_documents
from wordmouth.session import work_dir
from wordmouth.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    forest = quality_rules.fit_forest(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality_rules.judge_documents(docs, forest, "_verdict").where("_verdict.kept").drop("_verdict")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar_documents.drop_similar(docs, 75)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their weights, repeating documents where a source is to give more than it has."""
    return mixture.mixed_documents(docs, weights=[5.0, 2.0, 1.0], share=1.5, most=2.0)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document: doc_id, n_tokens and the ids as 32-bit integers."""
    return bpe.encode_texts(docs, bpe.Vocabulary.read(bpe.tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("source mixture", weighted_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
