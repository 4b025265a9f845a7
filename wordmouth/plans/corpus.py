"""Token corpora for the topic models.

Posts of each arrival hour, product reviews and the two post archives are all
turned into processed token lists the same way: cleaned text, word tokens,
stop words removed, Porter stems, and adjacent pairs merged into phrases.
Hourly batches fit their phrases on the batch alone; the review and archive
corpora fit them over the whole corpus.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.functions.text import clean_text, contains_all, review_text, tokenize
from wordmouth.operators import phrases
from wordmouth.operators.stems import remove_words, stem_tokens, stem_word, word_list
from wordmouth.plans.posts import PRODUCT_KEYWORDS, distinct_texts, prepare_sentiment
from wordmouth.plans.reviews import combine_archives
from wordmouth.sources.tables import read_table, spread

ENGLISH = "english"
PRODUCT = "product"
EMOTION = "emotion"


def post_tokens(df: DataFrame, word_lists: DataFrame, tokens: str = "text_tokens",
                out: str = "processed_tokens") -> DataFrame:
    """Post tokens without English and product stop words, stemmed (phrases not yet merged)."""
    english = word_list(word_lists, [ENGLISH])
    product = word_list(word_lists, [PRODUCT])
    kept = remove_words(remove_words(F.col(tokens), english), product)
    return df.withColumn(out, stem_tokens(kept))


def prepare_topic(prepared: DataFrame, word_lists: DataFrame, phrase_table: DataFrame | None = None) -> DataFrame:
    """Topic-ready rows: sentiment-ready rows plus ``processed_tokens``.

    Phrases are fitted per arrival hour on that hour's rows, unless a fixed
    ``phrase_table`` (w1, w2, accepted) is given, as streams use.
    """
    # Phrase fitting reads the stemmed rows several times (token counts, pair
    # counts, corpus sizes, the merge); they are computed once.
    stemmed = post_tokens(prepared, word_lists).persist(StorageLevel.MEMORY_AND_DISK)
    if phrase_table is None:
        scores = phrases.phrase_scores(stemmed, "processed_tokens", ["batch_ts"])
        return phrases.merge_phrases(stemmed, "processed_tokens", scores, ["batch_ts"])
    return phrases.merge_phrases(stemmed, "processed_tokens", phrase_table)


def prepare_topic_hours(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    from wordmouth.plans.posts import in_batches
    raw = in_batches(read_table(spark, folder, "raw_posts"), start, end)
    return prepare_topic(prepare_sentiment(raw), read_table(spark, folder, "word_lists"))


def run_prepare_topics(spark: SparkSession, folder: str, stage_path: str, start=None, end=None) -> str:
    """Prepare the hours in [start, end) into the topic-ready stage table; returns a status."""
    from wordmouth.sources.sinks import write_hourly_stage
    return write_hourly_stage(prepare_topic_hours(spark, folder, start, end), stage_path)


def remove_stop_words(spark: SparkSession, folder: str, lists: list[str] | None = None) -> DataFrame:
    """Tokens of every distinct raw text without the listed stop words."""
    lists = lists or [ENGLISH, PRODUCT]
    words = read_table(spark, folder, "word_lists")
    toks = tokenize(clean_text(F.col("text")))
    for name in lists:
        toks = remove_words(toks, word_list(words, [name]))
    return distinct_texts(spark, folder).select("text", toks.alias("kept_tokens"))


def stem_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct token of post and review texts with its Porter stem."""
    posts = distinct_texts(spark, folder).select(F.explode(tokenize(clean_text(F.col("text")))).alias("token"))
    revs = read_table(spark, folder, "reviews").where(F.col("title").isNotNull() & F.col("body").isNotNull())
    rtoks = revs.select(F.explode(tokenize(clean_text(review_text(F.col("title"), F.col("body"))))).alias("token"))
    return posts.unionByName(rtoks).distinct().select("token", stem_word(F.col("token")).alias("stem"))


def _hourly_stemmed(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare_sentiment(read_table(spark, folder, "raw_posts"))
    return post_tokens(prepared, read_table(spark, folder, "word_lists"))


def phrase_score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every adjacent pair over all prepared hours as one corpus."""
    stemmed = _hourly_stemmed(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    return phrases.phrase_scores(stemmed, "processed_tokens")


def phrase_table_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted phrase pairs that appear or vanish between consecutive arrival hours.

    Hourly phrase fitting can drift away from the phrases a topic model was
    trained with; this lists, per arrival hour, the pairs it gained or lost
    against the hour before.
    """
    stemmed = _hourly_stemmed(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    scores = phrases.phrase_scores(stemmed, "processed_tokens", ["batch_ts"])
    return phrases.phrase_drift(scores, stemmed.select("batch_ts"))


def phrase_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared posts with phrases merged using the all-hours phrase table."""
    stemmed = _hourly_stemmed(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    scores = phrases.phrase_scores(stemmed, "processed_tokens")
    merged = phrases.merge_phrases(stemmed, "processed_tokens", scores, out="merged_tokens")
    return merged.select("batch_ts", "tweet_id", "merged_tokens")


def review_corpus(reviews: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Reviews with title and body as processed token lists (phrases over all reviews)."""
    rows = spread(reviews.where(F.col("title").isNotNull() & F.col("body").isNotNull()))
    toks = rows.withColumn("text_tokens", tokenize(clean_text(review_text(F.col("title"), F.col("body")))))
    toks = toks.withColumn("text_len", F.size("text_tokens").cast("int"))
    english = word_list(word_lists, [ENGLISH])
    emotion = word_list(word_lists, [EMOTION])
    stemmed = toks.withColumn("processed_tokens", remove_words(
        stem_tokens(remove_words(F.col("text_tokens"), english)), emotion)).persist(StorageLevel.MEMORY_AND_DISK)
    scores = phrases.phrase_scores(stemmed, "processed_tokens")
    return phrases.merge_phrases(stemmed, "processed_tokens", scores)


def review_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    corpus = review_corpus(read_table(spark, folder, "reviews"), read_table(spark, folder, "word_lists"))
    return corpus.select("asin", "name", "title", "text_len", "processed_tokens")


def archive_corpus(pre: DataFrame, post: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Combined archives as processed token lists, with ``order`` for corpus order."""
    both = combine_archives(pre, post).na.drop(subset=["tweet_id", "user_id", "text"])
    kept = spread(both.where(contains_all(F.col("text"), PRODUCT_KEYWORDS)))
    toks = kept.withColumn("text_tokens", tokenize(clean_text(F.col("text"))))
    toks = toks.withColumn("text_len", F.size("text_tokens").cast("int"))
    stemmed = post_tokens(toks, word_lists).persist(StorageLevel.MEMORY_AND_DISK)
    scores = phrases.phrase_scores(stemmed, "processed_tokens")
    return phrases.merge_phrases(stemmed, "processed_tokens", scores)


def archive_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    corpus = archive_corpus(read_table(spark, folder, "pre_event_posts"),
                            read_table(spark, folder, "post_event_posts"),
                            read_table(spark, folder, "word_lists"))
    return corpus.select("source", "tweet_id", "text_len", "processed_tokens")
