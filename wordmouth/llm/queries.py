"""The document operators applied to the ``documents`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.llm import (bpe, exact_duplicates, mixture, personal_data, quality_model, quality_rules,
                           repeated_passages, shards, similar_documents, similar_vectors, tokenizer_alignment, toxicity)
from wordmouth.llm.texts import held_out
from wordmouth.sources.tables import read_table


def is_rank(rank: int):
    return lambda span: span["rank"] == rank


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per base kind and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("found", is_rank(rank))).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(personal_data.BASE_KINDS)]
    base = F.filter("found", lambda s: s["rank"] < len(personal_data.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(personal_data.written(base), 256).alias("base_sha256"),
                        personal_data.written(F.col("found")).alias("spans"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 contiguous shards of near-equal byte size."""
    return shards.assign_shards(read_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of one and a half times the corpus, its sources weighing 5, 2, 1 in turn."""
    return mixture.mix_sources(read_table(spark, folder, "documents"), weights=[5.0, 2.0, 1.0], share=1.5, most=2.0).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_duplicates.mark_duplicates(read_table(spark, folder, "documents")).drop("row")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    machine = quality_model.fit_machine(docs, read_table(spark, folder, "labels"), ~held_out("doc_id"))
    return quality_model.quality(docs, machine).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = toxicity.fit_lexicon(docs, read_table(spark, folder, "labels"), ~held_out("doc_id"))
    return toxicity.toxicity(docs, lexicon).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    forest = quality_rules.fit_forest(docs, read_table(spark, folder, "labels"))
    return quality_rules.judge_documents(docs, forest).select("doc_id", "verdict.*").drop("shares")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the 50k byte-level vocabulary, and decoded again."""
    vocabulary = bpe.Vocabulary.read(bpe.tokenizer_file("byte_bpe_50k.json"))
    return bpe.encode_texts(read_table(spark, folder, "documents"), vocabulary, digests=True)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 20-word windows that occur earlier in the corpus."""
    return repeated_passages.remove_repeats(read_table(spark, folder, "documents"), 20)


def similar_documents_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three quarters of their 5-word shingles in common."""
    return similar_documents.group_similar(read_table(spark, folder, "documents"), 75).select(
        "doc_id", "n_shingles", "component_id")


def similar_vectors_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: the same label and a cosine of 0.93 or more."""
    return similar_vectors.link_vectors(read_table(spark, folder, "embeddings"), 0.93).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def tokenizers_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how the tokens of the 50k byte-level and the 32k piece vocabulary line up."""
    with open(bpe.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        pair = tokenizer_alignment.TokenizerPair(bpe.Vocabulary.read(bpe.tokenizer_file("byte_bpe_50k.json")), file.read())
    aligned = tokenizer_alignment.align_documents(read_table(spark, folder, "documents"), pair, digests=True)
    return (tokenizer_alignment.score_documents(aligned, tokenizer_alignment.count_links(aligned, pair), pair)
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                    F.col("groups").alias("groups_sha256")))
