"""Declared schemas.  Nothing in this library infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

#: The sixteen fields of a raw post line, in the order the collector writes them.
RAW_FIELDS = [
    "tweet_id", "user_id", "location", "user_followers_count", "time", "is_retweet",
    "ori_tweet_id", "ori_user_id", "text", "favorite_count", "retweet_count", "is_quoted",
    "quoted_id", "quoted_author_id", "is_reply", "reply_to_id",
]

RAW_POSTS = T.StructType(
    [T.StructField("arrival_ts", T.TimestampType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS]
)

#: Typed columns of a flattened post (raw fields after type conversion).
FLAT_POST = T.StructType([
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_followers_count", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("ori_tweet_id", T.StringType()),
    T.StructField("ori_user_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("is_quoted", T.BooleanType()),
    T.StructField("quoted_id", T.StringType()),
    T.StructField("quoted_author_id", T.StringType()),
    T.StructField("is_reply", T.BooleanType()),
    T.StructField("reply_to_id", T.StringType()),
])

_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers_count", T.LongType()),
])
_EXTENDED = T.StructType([T.StructField("full_text", T.StringType())])

#: One message of the post stream, as much of it as the jobs read.
POST_MESSAGE = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", _USER),
    T.StructField("is_quote_status", T.BooleanType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("extended_tweet", _EXTENDED),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("extended_tweet", _EXTENDED),
        T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    ])),
    T.StructField("quoted_status", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    ])),
])

#: Columns of the serving table, in order.  tweet_id is its key.
SERVING_COLUMNS = [
    "tweet_id", "user_id", "location", "user_followers_count", "date", "hour", "tweet_text",
    "text_len", "top_1", "top_2", "top_3", "polarity", "subjectivity", "is_retweet",
    "ori_tweet_id", "ori_user_id", "favorite_count", "retweet_count", "is_quoted", "quoted_id",
    "quoted_author_id", "is_reply", "reply_to_id",
]

SERVING = T.StructType([
    T.StructField("tweet_id", T.LongType(), False),
    T.StructField("user_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_followers_count", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("tweet_text", T.StringType(), False),
    T.StructField("text_len", T.IntegerType(), False),
    T.StructField("top_1", T.StringType()),
    T.StructField("top_2", T.StringType()),
    T.StructField("top_3", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
    T.StructField("subjectivity", T.IntegerType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("ori_tweet_id", T.StringType()),
    T.StructField("ori_user_id", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("is_quoted", T.BooleanType()),
    T.StructField("quoted_id", T.StringType()),
    T.StructField("quoted_author_id", T.StringType()),
    T.StructField("is_reply", T.BooleanType()),
    T.StructField("reply_to_id", T.StringType()),
])


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


_TEXT = T.StringType()

#: The tables that model training starts from, as exported to CSV.
REVIEWS = _columns(asin=_TEXT, name=_TEXT, date=_TEXT, verified=_TEXT, rating=T.IntegerType(), title=_TEXT, body=_TEXT,
                   helpful_votes=T.IntegerType())
PRODUCTS = _columns(asin=_TEXT, brand=_TEXT, title=_TEXT, category=_TEXT, price=T.DoubleType(), avg_rating=T.DoubleType())
PRE_EVENT_POSTS = _columns(tweet_id=_TEXT, user_id=_TEXT, text=_TEXT)
POST_EVENT_POSTS = _columns(row_index=T.LongType(), tweet_id=_TEXT, user_id=_TEXT, tweet_text=_TEXT)
