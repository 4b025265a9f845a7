"""What people say about single product features, in posts and in reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.operators.sentiment import add_sentiment
from wordmouth.plans import models
from wordmouth.plans.corpus import EMOTION, prepare_topic_hours, review_corpus
from wordmouth.sources.tables import read_table


def mentions(texts: DataFrame, features: DataFrame) -> DataFrame:
    """Each text once for every feature among its ``processed_tokens``, with the feature's ``term``."""
    return texts.withColumn("term", F.explode(F.array_distinct("processed_tokens"))).join(features, "term")


def compare_opinions(features: DataFrame, posts: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per feature (term), also without mentions: how many texts of either kind mention it, and how they sound.

    ``posts`` and ``reviews`` have processed_tokens and raw_polarity, reviews also rating.
    """
    in_posts = mentions(posts.select("processed_tokens", "raw_polarity"), features).groupBy("term").agg(
        F.count("*").alias("posts"), F.avg("raw_polarity").alias("post_polarity"))
    in_reviews = mentions(reviews.select("processed_tokens", "raw_polarity", "rating"), features).groupBy("term").agg(
        F.count("*").alias("reviews"), F.avg("raw_polarity").alias("review_polarity"), F.avg("rating").alias("mean_rating"))
    return (features.join(in_posts, "term", "left").join(in_reviews, "term", "left").fillna(0, ["posts", "reviews"])
            .select("term", "posts", "post_polarity", "reviews", "review_polarity", "mean_rating"))


def feature_opinions(spark: SparkSession, folder: str, version: str = models.PRODUCTION) -> DataFrame:
    """Posts against reviews for the leading terms of a topic model, words of emotion left out."""
    words, lexicon = read_table(spark, folder, "word_lists"), read_table(spark, folder, "lexicon")
    emotions = words.where(F.col("list_name") == EMOTION).select(F.col("word").alias("term"))
    features = (models.top_terms(read_table(spark, folder, "topic_model"), version).select("term").distinct()
                .join(emotions, "term", "left_anti").persist())
    return compare_opinions(features, add_sentiment(prepare_topic_hours(spark, folder), lexicon, keep_raw=True),
                            add_sentiment(review_corpus(read_table(spark, folder, "reviews"), words), lexicon, keep_raw=True))
