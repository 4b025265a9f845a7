"""Hourly preparation of raw posts for labelling.

A batch is an arrival hour: ``arrival_ts`` truncated to the UTC hour.  Within
a batch only the first copy of each post id survives, chosen before anything
else looks at the row, so a first copy without text removes the post.  Then
posts without id or text go, and posts whose uncleaned text lacks either
product keyword.  The survivors get typed fields, a parsed creation time, the
cleaned text and its tokens.

There is one shuffle: the dedupe aggregate on (batch, post id).  Everything
after it is a projection or a filter in the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.functions.text import clean_text, contains_all, tokenize
from wordmouth.functions.values import hour_start, parse_created_at, to_count, to_flag
from wordmouth.operators.dedupe import first_copy
from wordmouth.schemas import RAW_FIELDS
from wordmouth.sources.tables import read_table

#: The two product keywords every kept post mentions (substring, case ignored).
PRODUCT_KEYWORDS = ["norvik", "k40"]

PREPARED_COLUMNS = [
    "batch_ts", "tweet_id", "user_id", "location", "user_followers_count", "time", "is_retweet",
    "ori_tweet_id", "ori_user_id", "text", "favorite_count", "retweet_count", "is_quoted",
    "quoted_id", "quoted_author_id", "is_reply", "reply_to_id", "date", "hour", "text_tokens",
    "text_len",
]


def with_batch(raw: DataFrame) -> DataFrame:
    return raw.withColumn("batch_ts", hour_start(F.col("arrival_ts")))


def in_batches(df: DataFrame, start=None, end=None) -> DataFrame:
    """Restrict to batches in [start, end); both bounds optional."""
    if start is not None:
        df = df.where(F.col("arrival_ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("arrival_ts") < F.lit(end).cast("timestamp"))
    return df


def dedupe_batches(raw: DataFrame) -> DataFrame:
    """First copy of every post id within each arrival hour, as raw strings.

    The first copy has the earliest ``arrival_ts``, ties broken by the other
    columns ascending with nulls first.
    """
    batched = with_batch(raw.where(F.col("tweet_id").isNotNull()))
    cols = ["batch_ts", "arrival_ts"] + [c for c in RAW_FIELDS if c != "tweet_id"] + ["tweet_id"]
    return first_copy(batched.select(*cols), ["batch_ts", "tweet_id"], ["arrival_ts"])


def type_fields(df: DataFrame) -> DataFrame:
    """Raw string fields as typed columns (counts bigint, flags boolean)."""
    return df.withColumns({
        "tweet_id": to_count(F.col("tweet_id")),
        "user_followers_count": to_count(F.col("user_followers_count")),
        "favorite_count": to_count(F.col("favorite_count")),
        "retweet_count": to_count(F.col("retweet_count")),
        "is_retweet": to_flag(F.col("is_retweet")),
        "is_quoted": to_flag(F.col("is_quoted")),
        "is_reply": to_flag(F.col("is_reply")),
    })


def clean_and_tokenize(df: DataFrame, text: str = "text") -> DataFrame:
    cleaned = df.withColumn(text, clean_text(F.col(text)))
    return cleaned.withColumn("text_tokens", tokenize(F.col(text))).withColumn(
        "text_len", F.size("text_tokens").cast("int"))


def prepare_sentiment(raw: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Sentiment-ready rows of every arrival hour in ``raw``."""
    keywords = keywords or PRODUCT_KEYWORDS
    firsts = dedupe_batches(raw)
    kept = firsts.where(F.col("text").isNotNull()).where(contains_all(F.col("text"), keywords))
    typed = type_fields(kept).where(F.col("tweet_id").isNotNull())
    ts = parse_created_at(F.col("time"))
    timed = typed.withColumn("time", ts).withColumns({
        "date": F.to_date(F.col("time")),
        "hour": F.hour(F.col("time")).cast("int"),
    })
    return clean_and_tokenize(timed).select(*PREPARED_COLUMNS)


def prepare_sentiment_hours(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Sentiment-ready rows of raw_posts; ``start``/``end`` bound the batches."""
    raw = in_batches(read_table(spark, folder, "raw_posts"), start, end)
    return prepare_sentiment(raw)


def run_prepare_sentiment(spark: SparkSession, folder: str, stage_path: str, start=None, end=None) -> str:
    """Prepare the hours in [start, end) into the sentiment-ready stage table; returns a status."""
    from wordmouth.sources.sinks import write_hourly_stage
    return write_hourly_stage(prepare_sentiment_hours(spark, folder, start, end), stage_path)


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    """First copy of each post id per arrival hour, before any filter."""
    return dedupe_batches(read_table(spark, folder, "raw_posts"))


def keyword_filter(spark: SparkSession, folder: str, keywords: list[str] | None = None) -> DataFrame:
    """Raw posts whose uncleaned text mentions every product keyword."""
    raw = read_table(spark, folder, "raw_posts")
    return raw.where(contains_all(F.col("text"), keywords or PRODUCT_KEYWORDS))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with id and text, and reviews with title and body, as (source, key, text)."""
    posts = read_table(spark, folder, "raw_posts").na.drop(subset=["tweet_id", "text"])
    reviews = read_table(spark, folder, "reviews").na.drop(subset=["title", "body"])
    return posts.select(F.lit("posts").alias("source"), F.col("tweet_id").alias("row_key"), "text").unionByName(
        reviews.select(F.lit("reviews").alias("source"), F.col("asin").alias("row_key"),
                       F.concat(F.col("title"), F.lit(" "), F.col("body")).alias("text")))


def parse_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct creation time string with its UTC timestamp, date and hour."""
    times = read_table(spark, folder, "raw_posts").select("time").where(F.col("time").isNotNull()).distinct()
    ts = parse_created_at(F.col("time"))
    return times.select("time", ts.alias("ts")).withColumns({
        "date": F.to_date("ts"), "hour": F.hour("ts").cast("int")})


def distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_posts").select("text").where(F.col("text").isNotNull()).distinct()


def clean_post_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw text with its cleaned form."""
    return distinct_texts(spark, folder).select("text", clean_text(F.col("text")).alias("cleaned"))


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw text with the tokens of its cleaned form and their count."""
    toks = tokenize(clean_text(F.col("text")))
    return distinct_texts(spark, folder).select("text", toks.alias("tokens")).withColumn(
        "text_len", F.size("tokens").cast("int"))


# Reference SQL (DuckDB, tables as views under their names) for the row-level queries above.

POSTS_WITH_BOTH_KEYWORDS_SQL = """
SELECT * FROM raw_posts
WHERE text IS NOT NULL AND strpos(lower(text), 'norvik') > 0 AND strpos(lower(text), 'k40') > 0
"""

POSTS_AND_REVIEWS_WITH_TEXT_SQL = """
SELECT 'posts' AS source, tweet_id AS row_key, text FROM raw_posts
WHERE tweet_id IS NOT NULL AND text IS NOT NULL
UNION ALL
SELECT 'reviews' AS source, asin AS row_key, title || ' ' || body AS text FROM reviews
WHERE title IS NOT NULL AND body IS NOT NULL
"""

FIRST_COPY_PER_ARRIVAL_HOUR_SQL = """
SELECT batch_ts, arrival_ts, user_id, location, user_followers_count, time, is_retweet, ori_tweet_id, ori_user_id, text, favorite_count, retweet_count, is_quoted, quoted_id, quoted_author_id, is_reply, reply_to_id, tweet_id
FROM (
  SELECT date_trunc('hour', arrival_ts AT TIME ZONE 'UTC') AS batch_ts,
         arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, tweet_id, user_id, location, user_followers_count, time, is_retweet, ori_tweet_id, ori_user_id, text, favorite_count, retweet_count, is_quoted, quoted_id, quoted_author_id, is_reply, reply_to_id,
         row_number() OVER (PARTITION BY date_trunc('hour', arrival_ts AT TIME ZONE 'UTC'), tweet_id
                            ORDER BY arrival_ts, user_id NULLS FIRST, location NULLS FIRST, user_followers_count NULLS FIRST, time NULLS FIRST, is_retweet NULLS FIRST, ori_tweet_id NULLS FIRST, ori_user_id NULLS FIRST, text NULLS FIRST, favorite_count NULLS FIRST, retweet_count NULLS FIRST, is_quoted NULLS FIRST, quoted_id NULLS FIRST, quoted_author_id NULLS FIRST, is_reply NULLS FIRST, reply_to_id NULLS FIRST) AS rn
  FROM raw_posts WHERE tweet_id IS NOT NULL
) WHERE rn = 1
"""

CREATION_TIMES_SQL = """
SELECT time, ts, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour
FROM (SELECT time, CAST(try_strptime(time, '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts
      FROM (SELECT DISTINCT time FROM raw_posts WHERE time IS NOT NULL))
"""
