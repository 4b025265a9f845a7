"""What changes in the talk about the product: new words, and the effect of the launch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.functions.token_lists import parse_token_list
from wordmouth.operators import lda
from wordmouth.operators.sentiment import add_sentiment
from wordmouth.plans.corpus import archive_corpus
from wordmouth.plans.models import PRODUCTION, model_vocabulary
from wordmouth.sources.tables import read_table


def surge(a: Column, total_a: Column, b: Column, total_b: Column) -> Column:
    """Signed log-likelihood ratio of ``a`` in ``total_a`` posts against ``b`` in ``total_b``."""
    rate = (a + b) / (total_a + total_b)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * (part(a, total_a * rate) + part(total_a - a, total_a * (1 - rate))
                 + part(b, total_b * rate) + part(total_b - b, total_b * (1 - rate)))
    return F.when(a / total_a < b / total_b, -ratio).otherwise(ratio)


def term_surges(stage: DataFrame, known: DataFrame) -> DataFrame:
    """Per month and term: its posts, those of the month before, and how sudden the change is.

    A month without posts in the month before it is left out.  ``known`` lists
    the terms a model has already.
    """
    posts = (stage.where("tweet_id is not null and processed_tokens is not null and batch_date is not null")
             .select(F.trunc("batch_date", "month").alias("month"), "tweet_id",
                     parse_token_list(F.col("processed_tokens")).alias("tokens")))
    totals = posts.groupBy("month").agg(F.count_distinct("tweet_id").alias("total"))
    uses = (posts.select("month", "tweet_id", F.explode("tokens").alias("term")).distinct()
            .groupBy("month", "term").agg(F.count("*").alias("posts")))
    earlier = uses.select(F.add_months("month", 1).alias("month"), "term", F.col("posts").alias("posts_before"))
    before = totals.select(F.add_months("month", 1).alias("month"), F.col("total").alias("total_before"))
    return (uses.join(totals, "month").join(before, "month").join(earlier, ["month", "term"], "left")
            .fillna({"posts_before": 0})
            .join(known.select("term", F.lit(True).alias("known")).distinct(), "term", "left")
            .select("month", "term", "posts", "posts_before",
                    surge(F.col("posts"), F.col("total"), F.col("posts_before"), F.col("total_before")).alias("surge"),
                    F.coalesce("known", F.lit(False)).alias("known")))


def emerging_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words that people suddenly use more than the month before."""
    return term_surges(read_table(spark, folder, "topic_ready_rows"),
                       model_vocabulary(read_table(spark, folder, "topic_model"), PRODUCTION))


def topic_shift(posts: DataFrame, topics: int) -> DataFrame:
    """Share and mean polarity of every topic before and after, from (after, dist, raw_polarity).

    Every topic has a row; a side without posts has count 0 and nulls.
    """
    sums = (posts.select("after", "raw_polarity", F.posexplode("dist").alias("topic", "p")).groupBy("topic").agg(*[
        total.alias(f"{name}_{side}") for side, here in (("before", ~F.col("after")), ("after", F.col("after")))
        for name, total in (("posts", F.count_if(here)), ("share", F.avg(F.when(here, F.col("p")))),
                            ("polarity", F.sum(F.when(here, F.col("p") * F.col("raw_polarity")))
                             / F.sum(F.when(here, F.col("p")))))]))
    every = posts.sparkSession.range(topics).select(F.col("id").cast("int").alias("topic"))
    return (every.join(sums, "topic", "left").fillna({"posts_before": 0, "posts_after": 0})
            .select("topic", "posts_before", "posts_after", "share_before", "share_after", "polarity_before",
                    "polarity_after"))


def launch_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What people said about the product and how they felt, before and after the launch, by topic."""
    corpus = archive_corpus(read_table(spark, folder, "pre_event_posts"), read_table(spark, folder, "post_event_posts"),
                            read_table(spark, folder, "word_lists"))
    model = lda.load_model(read_table(spark, folder, "topic_model"), PRODUCTION)
    felt = add_sentiment(corpus, read_table(spark, folder, "lexicon"), keep_raw=True)
    labelled = lda.infer_topics(felt, "processed_tokens", model, length=True).where("length > 0")
    return topic_shift(labelled.select((F.col("source") == "post").alias("after"), "dist", "raw_polarity"), model.k)
