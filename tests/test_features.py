"""Opinions on product features in posts and reviews."""

from __future__ import annotations

import pytest

from wordmouth.plans import features, models
from wordmouth.plans.corpus import prepare_topic_hours
from wordmouth.sources.tables import read_table


def test_every_feature_has_a_row(spark):
    # Made up for the test.
    terms = spark.createDataFrame([("screen",), ("batteri",), ("Screen",)], "term string")
    posts = spark.createDataFrame([(["screen", "x", "screen"], 0.5), (["screen"], -1.0), ([], 1.0), (None, 1.0)],
                                  "processed_tokens array<string>, raw_polarity double")
    reviews = spark.createDataFrame([(["batteri", "screen"], 0.2, 5), (["batteri"], 0.4, 2), (["batteri"], 0.4, 2)],
                                    "processed_tokens array<string>, raw_polarity double, rating int")
    found = {r.term: tuple(r)[1:] for r in features.compare_opinions(terms, posts, reviews).collect()}
    assert found == {"screen": (2, -0.25, 1, 0.2, 5.0), "batteri": (0, None, 3, pytest.approx(1 / 3), 3.0),
                     "Screen": (0, None, 0, None, None)}


def test_features_of_stored_tables(spark, medium):
    rows = features.feature_opinions(spark, medium).collect()
    words = {r.word for r in read_table(spark, medium, "word_lists").where("list_name = 'emotion'").collect()}
    terms = {r.term for r in models.topic_top_terms(spark, medium).collect()} - words
    assert {r.term for r in rows} == terms and len(rows) == len(terms)
    tokens = [set(r.processed_tokens) for r in prepare_topic_hours(spark, medium).select("processed_tokens").collect()]
    assert {r.term: r.posts for r in rows} == {t: sum(t in own for own in tokens) for t in terms}
    assert any(r.posts for r in rows) and any(r.reviews for r in rows)
