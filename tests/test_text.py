"""Cleaning, tokens, times, buckets, keywords and token lists on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordmouth.functions.text import clean_text, contains_all, mentions_any_word, tokenize
from wordmouth.functions.token_lists import parse_token_list, print_token_list
from wordmouth.functions.values import parse_created_at, score_bucket

# Made-up post texts covering each cleaning rule.
CLEANING = [
    ("RT @bob: Acme X50 won't ship!! https://t.co/x", "bob acme x50 will not ship ", 6),
    ("Acme's 5G costs $1,299", "acme is 5g costs ", 4),
    ("it’s fine", "it fine", 2),
    ("x a b c y", "x b y", 3),
    ("手机X50😀ok", " x50 ok", 2),
    ("R&amp;D &lt;3", "r lt ", 2),
    ("VIDEO: new video: ^_^", " new video ^ ^", 4),
    ("HTTP://A.B/c", "http b c", 3),
    ("123 !!!", " ", 0),
    ("tab\there nbsp", "tab here nbsp", 3),
]


def test_cleaning_and_token_counts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CLEANING], "t string")
    out = df.select("t", clean_text(F.col("t")).alias("c")).withColumn("n", F.size(tokenize(F.col("c"))))
    got = {r.t: (r.c, r.n) for r in out.collect()}
    for text, cleaned, n in CLEANING:
        assert got[text] == (cleaned, n), text


def test_tokenizer_splits_listed_words_and_marks(spark):
    df = spark.createDataFrame([("i cannot wanna go «x» canna",)], "t string")
    toks = df.select(tokenize(F.col("t")).alias("k")).first().k
    assert toks == ["i", "can", "not", "wan", "na", "go", "«", "x", "»", "canna"]


def test_null_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    r = df.select(clean_text(F.col("t")).alias("c"), tokenize(clean_text(F.col("t"))).alias("k")).first()
    assert r.c is None and r.k is None


BUCKETS = [(1.0, 5), (0.8, 5), (0.79, 4), (0.6, 4), (0.4, 3), (0.2, 2), (0.01, 1), (0.0, 0), (-0.01, -1),
           (-0.2, -1), (-0.21, -2), (-0.4, -2), (-0.6, -3), (-0.8, -4), (-0.81, -5), (None, None),
           (float("nan"), None)]


def test_score_buckets(spark):
    df = spark.createDataFrame([(s,) for s, _ in BUCKETS], "s double")
    got = [r.b for r in df.select(score_bucket(F.col("s")).alias("b")).collect()]
    assert got == [b for _, b in BUCKETS]


def test_buckets_are_monotonic(spark):
    vals = [x / 100 for x in range(-120, 121)]
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    got = [r.b for r in df.select(score_bucket(F.col("s")).alias("b")).orderBy("s").collect()]
    assert got == sorted(got)


def test_created_at_parsing(spark):
    rows = [("Fri Mar 06 15:04:05 +0000 2026", "2026-03-06 15:04:05"),
            ("Mon Feb 30 10:00:00 +0000 2026", None), ("Mon Feb 28 25:00:00 +0000 2026", None),
            ("Sat Feb 28 10:00:00 +0530 2026", "2026-02-28 04:30:00"), ("garbage", None), ("", None),
            ("Wed Apr 08 09:15:00 +0000", None), ("2026-03-04 10:00:00", None)]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = [r.ts for r in df.select(F.date_format(parse_created_at(F.col("t")), "yyyy-MM-dd HH:mm:ss").alias("ts"))
           .collect()]
    assert got == [want for _, want in rows]


def test_keyword_and_track_terms(spark):
    df = spark.createDataFrame([("#NorvikK40Pro",), ("norvik only",), ("NORVIK k40",), ("norvikk40 k40pro",),
                                ("#Norvik rocks",), (None,)], "t string")
    out = df.select("t", contains_all(F.col("t"), ["norvik", "k40"]).alias("both"),
                    mentions_any_word(F.col("t"), ["norvik", "k40"]).alias("word")).collect()
    got = {r.t: (r.both, r.word) for r in out}
    assert got["#NorvikK40Pro"] == (True, False)
    assert got["norvik only"] == (False, True)
    assert got["NORVIK k40"] == (True, True)
    assert got["norvikk40 k40pro"] == (True, False)
    assert got["#Norvik rocks"] == (False, True)


@pytest.mark.parametrize("tokens", [[], ["a"], [""], ["it's", 'say "hi"', "both ' and \"", "back\\slash",
                                                      "soft\xadhyphen", "tab\there", "\\x41", "naïve", "é"]])
def test_token_list_round_trip(spark, tokens):
    printed = repr(tokens)
    df = spark.createDataFrame([(printed,)], "s string")
    r = df.select(parse_token_list(F.col("s")).alias("t")).select("t", print_token_list(F.col("t")).alias("p")).first()
    assert r.t == tokens
    assert r.p == printed
