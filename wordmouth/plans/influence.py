"""Who carries the word of mouth: accounts whose posts are repeated, quoted and answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.operators.link_scores import link_scores
from wordmouth.plans.monitoring import first_arrivals
from wordmouth.sources.tables import read_table


def attention_links(posts: DataFrame) -> DataFrame:
    """(source, target, n): how often the first account reposts, quotes or answers the second.

    ``posts`` has one row per post.  An answer counts if the post it answers is there.
    Accounts that attend to themselves, and unknown ones, don't count.
    """
    def given(flag: str, target: str) -> DataFrame:
        return posts.where(F.col(flag) == "True").select(F.col("user_id").alias("source"), F.col(target).alias("target"))

    authors = posts.select(F.col("tweet_id").alias("reply_to_id"), F.col("user_id").alias("target"))
    answers = (posts.where("is_reply = 'True'").select(F.col("user_id").alias("source"), "reply_to_id")
               .join(authors, "reply_to_id").select("source", "target"))
    links = given("is_retweet", "ori_user_id").union(given("is_quoted", "quoted_author_id")).union(answers)
    return (links.where("source <> target and source <> 'ORIGINAL' and target <> 'ORIGINAL'")
            .groupBy("source", "target").agg(F.count("*").alias("n")))


def opinion_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with a link in either direction: its score, links received and the accounts they come from."""
    posts = first_arrivals(read_table(spark, folder, "raw_posts")).select(
        "tweet_id", "user_id", "is_retweet", "ori_user_id", "is_quoted", "quoted_author_id", "is_reply", "reply_to_id")
    links = attention_links(posts.persist()).persist()
    received = links.groupBy(F.col("target").alias("account")).agg(F.sum("n").alias("links"), F.count("*").alias("fans"))
    return (link_scores(links).join(received, "account", "left").fillna(0, ["links", "fans"])
            .select(F.col("account").alias("user_id"), "score", "links", "fans"))
