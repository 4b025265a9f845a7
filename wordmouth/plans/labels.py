"""Hourly topic labelling, joining both labels and publishing to the serving table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.operators import lda
from wordmouth.operators.sentiment import add_sentiment
from wordmouth.plans import model_store, models
from wordmouth.plans.corpus import prepare_topic
from wordmouth.plans.posts import in_batches, prepare_sentiment
from wordmouth.plans.serving import new_rows, to_serving, validate
from wordmouth.schemas import SERVING_COLUMNS
from wordmouth.sources.tables import read_if_exists, read_table

LABEL_PLACES = 3
LABEL_THRESHOLD = 0.1


def label_topics(topic_ready: DataFrame, model: lda.TopicModel) -> DataFrame:
    """Topic-ready rows with top_1..top_3 of the model (its vocabulary is not extended)."""
    return lda.infer_topics(topic_ready, "processed_tokens", model, labels=True,
                            places=LABEL_PLACES, threshold=LABEL_THRESHOLD, dist=False)


def _topic_rows(spark: SparkSession, folder: str, version: str, start=None, end=None,
                phrase_table: DataFrame | None = None, topic_model: DataFrame | None = None) -> DataFrame:
    raw = in_batches(read_table(spark, folder, "raw_posts"), start, end)
    prepared = prepare_sentiment(raw).persist(StorageLevel.MEMORY_AND_DISK)
    topic_ready = prepare_topic(prepared, read_table(spark, folder, "word_lists"), phrase_table)
    if topic_model is None:
        topic_model = read_table(spark, folder, "topic_model")
    model = lda.load_model(topic_model, version)
    return label_topics(topic_ready, model)


def label_topic_hours(spark: SparkSession, folder: str, version: str = models.PRODUCTION,
                      start=None, end=None) -> DataFrame:
    return _topic_rows(spark, folder, version, start, end)


def run_label_topics(spark: SparkSession, folder: str, stage_path: str, store: str, start=None, end=None) -> str:
    """Label the hours in [start, end) with the promoted model of the store; returns a status.

    The rows go into the topic-labelled stage table at ``stage_path``.
    """
    from wordmouth.sources.sinks import write_hourly_stage
    rows = _topic_rows(spark, folder, model_store.in_production(spark, store), start, end,
                       topic_model=model_store.stored_models(spark, folder, store))
    return write_hourly_stage(rows, stage_path)


def join_labels(topic_rows: DataFrame, sentiment_rows: DataFrame) -> DataFrame:
    """Topic rows left-joined to sentiment rows on (batch_ts, tweet_id).

    Unmatched topic rows get null scores; sentiment rows without a topic row
    are dropped; null keys never match.
    """
    scores = sentiment_rows.select("batch_ts", "tweet_id", "polarity", "subjectivity")
    return topic_rows.join(scores, ["batch_ts", "tweet_id"], "left")


def labelled_rows(spark: SparkSession, folder: str, version: str = models.PRODUCTION,
                  start=None, end=None, phrase_table: DataFrame | None = None) -> DataFrame:
    """Topic-labelled rows with their sentiment buckets.

    Both labels come from the same prepared rows here, so the sentiment is
    computed on the topic rows themselves and the left join by key reduces to
    a projection; :func:`join_labels` joins separately stored stage tables.
    """
    topics = _topic_rows(spark, folder, version, start, end, phrase_table)
    return add_sentiment(topics, read_table(spark, folder, "lexicon"))


def label_join(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled_rows(spark, folder)
    return rows.select("batch_ts", "tweet_id", "top_1", "top_2", "top_3", "polarity", "subjectivity")


def publishable(labelled: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new accepted serving rows, rejected rows with reason) of labelled batches.

    Rows the table refuses are set aside; of the rest, ids already stored are
    skipped and one id in several batches keeps its earliest batch.
    """
    checked = validate(to_serving(labelled)).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = checked.where("accepted").drop("accepted", "reason")
    rejected = checked.where(~F.col("accepted")).drop("accepted")
    fresh = new_rows(accepted, stored).select(*SERVING_COLUMNS)
    return fresh, rejected


def publish_labels(spark: SparkSession, folder: str, version: str = models.PRODUCTION) -> DataFrame:
    """Rows that publication appends: new, valid, one per post id."""
    fresh, _ = publishable(labelled_rows(spark, folder, version), read_table(spark, folder, "published_posts"))
    return fresh


def append_serving(spark: SparkSession, labelled: DataFrame, serving_path: str, quarantine_path: str,
                   stored: DataFrame | None = None) -> str:
    """Append new valid rows to the serving table (partitioned by date), refused rows to quarantine.

    ``stored`` is the serving table as it is (default: read from
    ``serving_path`` if it exists).  The new rows are materialised before the
    append, so the anti-join never reads the files being written.  Returns
    'ok', or 'insufficient data' when there is nothing to add.
    """
    if stored is None:
        stored = read_if_exists(spark, serving_path, "tweet_id bigint")
    fresh, rejected = publishable(labelled, stored)
    fresh = fresh.checkpoint()
    if not rejected.isEmpty():
        rejected.write.mode("append").parquet(quarantine_path)
    if fresh.isEmpty():
        return "insufficient data"
    fresh.write.mode("append").partitionBy("date").parquet(serving_path)
    return "ok"
