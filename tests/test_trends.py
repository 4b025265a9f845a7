"""Sudden words and the effect of a launch, on rows worked out by hand."""

from __future__ import annotations

from datetime import date
from math import log

import pytest

from wordmouth.plans import trends


def test_surging_terms(spark):
    rows = [(date(2026, 1, 5), 1, "['a']"), (date(2026, 1, 6), 2, "['b', 'b']"), (date(2026, 1, 7), 2, "['b']"),
            (date(2026, 2, 1), 3, "['a', 'new']"), (date(2026, 2, 2), 4, "['new']"), (date(2026, 2, 3), 5, None),
            (date(2026, 4, 1), 6, "['a']")]
    stage = spark.createDataFrame(rows, "batch_date date, tweet_id long, processed_tokens string")
    known = spark.createDataFrame([("a",)], "term string")
    got = {(r.month, r.term): r for r in trends.term_surges(stage, known).collect()}
    february = date(2026, 2, 1)
    assert set(got) == {(february, "a"), (february, "new")}  # January and April have no month before
    new, a = got[february, "new"], got[february, "a"]
    assert (new.posts, new.posts_before, new.known) == (2, 0, False)
    assert new.surge == pytest.approx(2 * (2 * log(2) + 2 * log(2)))
    assert (a.posts, a.posts_before, a.known) == (1, 1, True)
    assert a.surge == pytest.approx(0)


def test_topic_shift(spark):
    posts = spark.createDataFrame([(False, [0.5, 0.5], 1.0), (False, [1.0, 0.0], -1.0)],
                                  "after boolean, dist array<double>, raw_polarity double")
    rows = {r.topic: r for r in trends.topic_shift(posts, 2).collect()}
    assert (rows[0].posts_before, rows[0].posts_after, rows[0].share_after) == (2, 0, None)
    assert rows[0].share_before == 0.75 and rows[0].polarity_before == pytest.approx(-1 / 3)
    assert rows[1].share_before == 0.25 and rows[1].polarity_before == 1.0
    assert [r.posts_before for r in trends.topic_shift(posts.limit(0), 3).collect()] == [0, 0, 0]


def test_launch_covers_both_archives(spark, medium):
    rows = trends.launch_impact(spark, medium).collect()
    assert [r.topic for r in sorted(rows)] == list(range(12))
    assert all(r.posts_before > 0 and r.posts_after > 0 for r in rows)
    assert sum(r.share_before for r in rows) == pytest.approx(1) == sum(r.share_after for r in rows)
    assert trends.emerging_terms(spark, medium).count() > 0
