"""Two versions of the topic model side by side, for the person who decides on a promotion."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.operators import lda
from wordmouth.plans import models
from wordmouth.sources.sinks import write_csv_report
from wordmouth.sources.tables import read_table


def distances_between(topic_model: DataFrame, version: str, other: str) -> DataFrame:
    """(topic, other_topic, distance): Jensen-Shannon divergence of every topic of one version from each of the other.

    Terms are matched by their text, since each version numbers its own.  One that a
    version lacks has probability 0 there, and adds half its probability times ln 2.
    """
    def terms(name: str, topic: str, p: str) -> DataFrame:
        return models.normalised(topic_model, name).groupBy(F.col("topic").alias(topic), "term").agg(F.sum("p").alias(p))

    a, b = terms(version, "topic", "pa"), terms(other, "other_topic", "pb")
    m = (F.col("pa") + F.col("pb")) / 2
    both = a.join(b, "term").groupBy("topic", "other_topic").agg(
        F.sum(F.col("pa") * F.log(F.col("pa") / m) + F.col("pb") * F.log(F.col("pb") / m)).alias("apart"),
        F.sum(F.col("pa") + F.col("pb")).alias("shared"))
    last = b.agg(F.max("other_topic")).scalar()
    pairs = a.select("topic").distinct().select("topic", F.explode(F.sequence(F.lit(0), last)).alias("other_topic"))
    distance = (F.coalesce("apart", F.lit(0.0)) + (2 - F.coalesce("shared", F.lit(0.0))) * math.log(2)) / 2
    return pairs.join(both, ["topic", "other_topic"], "left").select(
        "topic", "other_topic", F.greatest(distance, F.lit(0.0)).alias("distance"))


def nearest_topics(topic_model: DataFrame, version: str, other: str) -> DataFrame:
    """(topic, nearest_topic, distance): the closest topic of the other version, the lower one on ties."""
    return distances_between(topic_model, version, other).groupBy("topic").agg(
        F.min(F.struct(F.round("distance", 12).alias("rounded"), "other_topic", "distance")).alias("n")).select(
        "topic", F.col("n.other_topic").alias("nearest_topic"), "n.distance")


def version_shares(topic_model: DataFrame, version: str, posts: DataFrame) -> DataFrame:
    """Each topic's share of the posts' known tokens under one version."""
    return models.topic_shares(lda.infer_topics(posts, "processed_tokens", lda.load_model(topic_model, version), length=True))


def compare_versions(topic_model: DataFrame, versions: tuple[str, str], docs: DataFrame,
                     shares: dict[str, DataFrame]) -> DataFrame:
    """One row per version and topic: its share, coherence on ``docs``, and the nearest topic of the other version."""
    lead, rows = None, None
    for version, other in (versions, versions[::-1]):
        own = models.top_terms(topic_model, version).select(F.lit(version).alias("version"), "topic", "term")
        lead = own if lead is None else lead.union(own)
        near = nearest_topics(topic_model, version, other).join(shares[version], "topic", "left")
        near = near.select(F.lit(version).alias("version"), "*")
        rows = near if rows is None else rows.unionByName(near)
    coherence = models.model_coherence(docs, "processed_tokens", lead, ["version"])
    return rows.join(coherence, ["version", "topic"], "left").select(
        "version", "topic", "share", "coherence", "nearest_topic", "distance")


def _month(spark: SparkSession, folder: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    """The month's documents, and one of them for each post."""
    docs = models.training_docs(read_table(spark, folder, "topic_ready_rows"), as_of).persist(StorageLevel.MEMORY_AND_DISK)
    return docs, models.one_per_post(docs).persist(StorageLevel.MEMORY_AND_DISK)


def compare_model_versions(spark: SparkSession, folder: str, version: str = models.PRODUCTION,
                           other: str = models.CANDIDATE, as_of: str = models.DEFAULT_AS_OF) -> DataFrame:
    topic_model = read_table(spark, folder, "topic_model")
    docs, posts = _month(spark, folder, as_of)
    return compare_versions(topic_model, (version, other), docs,
                            {v: version_shares(topic_model, v, posts) for v in (version, other)})


def publish_comparison(spark: SparkSession, folder: str, topic_model: DataFrame, versions: tuple[str, str], out_dir: str,
                       as_of: str = models.DEFAULT_AS_OF) -> None:
    """Write the comparison, and for each version its terms' relevance and its topics' distances, as header CSVs."""
    topic_model = topic_model.where(F.col("version").isin(*versions)).persist(StorageLevel.MEMORY_AND_DISK)
    docs, posts = _month(spark, folder, as_of)
    shares = {v: version_shares(topic_model, v, posts).persist() for v in versions}
    write_csv_report(compare_versions(topic_model, versions, docs, shares), f"{out_dir}/comparison")
    for version in versions:
        write_csv_report(models.relevance(topic_model, version, shares[version]), f"{out_dir}/relevance/{version}")
        write_csv_report(models.topic_distances(topic_model, version), f"{out_dir}/distances/{version}")
