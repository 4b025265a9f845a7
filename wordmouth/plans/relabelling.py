"""Relabelling what is served after a promotion, so that all labels come from one topic model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.functions.text import tokenize
from wordmouth.operators import lda, phrases
from wordmouth.plans import model_store, models
from wordmouth.plans.corpus import post_tokens
from wordmouth.plans.labels import LABEL_PLACES, LABEL_THRESHOLD
from wordmouth.plans.serving import LABEL_COLUMNS
from wordmouth.schemas import SERVING_COLUMNS
from wordmouth.sources.tables import read_table, spread
from wordmouth.sources.versioned_table import current_version, read_current, replace_table


def relabel(served: DataFrame, word_lists: DataFrame, model: lda.TopicModel | lda.TopicTable) -> DataFrame:
    """Served posts with the topic labels of ``model``; all other columns stay as they are.

    The stored text is clean already.  Phrases are those of the whole table.  A post
    without terms that the model knows gets no label.
    """
    tokens = spread(served.select("tweet_id", "tweet_text")).withColumn("text_tokens", tokenize(F.col("tweet_text")))
    stemmed = post_tokens(tokens, word_lists).select("tweet_id", "processed_tokens").persist(StorageLevel.MEMORY_AND_DISK)
    merged = phrases.merge_phrases(stemmed, "processed_tokens", phrases.phrase_scores(stemmed, "processed_tokens"))
    labels = lda.infer_topics(merged, "processed_tokens", model, labels=True, places=LABEL_PLACES,
                              threshold=LABEL_THRESHOLD, dist=False, length=True)
    new = labels.select("tweet_id", *[F.when(F.col("length") > 0, F.col(name)).cast("string").alias(name)
                                      for name in LABEL_COLUMNS])
    return served.drop(*LABEL_COLUMNS).join(new, "tweet_id", "left").select(*SERVING_COLUMNS)


def relabel_served_posts(spark: SparkSession, folder: str, version: str = models.CANDIDATE) -> DataFrame:
    """The whole serving table with the labels of one stored model version."""
    return relabel(read_table(spark, folder, "published_posts"), read_table(spark, folder, "word_lists"),
                   lda.load_model(read_table(spark, folder, "topic_model"), version))


def run_relabelling(spark: SparkSession, folder: str, store: str, serving: str) -> str:
    """Relabel the versioned serving table with the model in production; returns that model's version.

    The first run takes the posts from the data folder.  The new table, partitioned by
    date, replaces the old one in one step and records the model's version.
    """
    version = model_store.in_production(spark, store)
    served = (read_current(spark, serving) if current_version(spark, serving)
              else read_table(spark, folder, "published_posts"))
    model = lda.load_model(model_store.stored_models(spark, folder, store), version)
    replace_table(relabel(served, read_table(spark, folder, "word_lists"), model).repartition("date"), serving,
                  note=version, partition_by=("date",))
    return version
