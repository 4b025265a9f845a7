"""Comparing two versions of the topic model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wordmouth.plans import comparison, models
from wordmouth.sources.tables import read_table


def divergence(p: dict, q: dict) -> float:
    total = 0.0
    for term in p.keys() | q.keys():
        a, b = p.get(term, 0.0), q.get(term, 0.0)
        total += sum(x * math.log(2 * x / (a + b)) for x in (a, b) if x) / 2
    return total


def test_distances_match_brute_force(spark):
    # Made up for the test; term 0 has another text in either version, and "z" is in one only.
    cells = [("a", t, i, term, 1.0 + (3 * t + i) % 4) for t in range(3) for i, term in enumerate("xyz")]
    cells += [("b", t, i, term, 1.0 + (t + 2 * i) % 3) for t in range(2) for i, term in enumerate("yxw")]
    cells += [("c", t, 0, "q", 1.0) for t in range(2)]
    tm = spark.createDataFrame(cells, "version string, topic int, term_id int, term string, weight double")
    tm = tm.withColumn("eta", F.lit(None).cast("double"))

    def topics(version: str) -> dict:
        found: dict = {}
        for v, t, _, term, weight in cells:
            if v == version:
                found.setdefault(t, {})[term] = weight
        return {t: {w: x / sum(own.values()) for w, x in own.items()} for t, own in found.items()}

    for one, other in (("a", "b"), ("b", "a"), ("a", "c")):
        want = {(t, u): divergence(p, q) for t, p in topics(one).items() for u, q in topics(other).items()}
        got = {(r.topic, r.other_topic): r.distance for r in comparison.distances_between(tm, one, other).collect()}
        assert got == pytest.approx(want)
        nearest = {r.topic: r.nearest_topic for r in comparison.nearest_topics(tm, one, other).collect()}
        assert nearest == {t: min(topics(other), key=lambda u: (round(want[t, u], 12), u)) for t in topics(one)}


def test_comparison_of_stored_versions(spark, small, tmp_path):
    rows = {(r.version, r.topic): r for r in comparison.compare_model_versions(spark, small).collect()}
    assert len(rows) == 12 + 14
    for version in (models.PRODUCTION, models.CANDIDATE):
        own = [r for r in rows.values() if r.version == version]
        assert sum(r.share for r in own) == pytest.approx(1) and all(0 <= r.distance <= math.log(2) for r in own)
    coherence = {r.topic: r.coherence for r in models.topic_coherence(spark, small).collect() if r.topic is not None}
    shares = {r.topic: r.share for r in models.topic_prevalence(spark, small).collect()}
    assert {t: rows[models.PRODUCTION, t].coherence for t in coherence} == pytest.approx(coherence)
    assert {t: rows[models.PRODUCTION, t].share for t in shares} == pytest.approx(shares)
    swapped = comparison.compare_model_versions(spark, small, models.CANDIDATE, models.PRODUCTION).collect()
    assert {(r.version, r.topic): r.nearest_topic for r in swapped} == {k: r.nearest_topic for k, r in rows.items()}

    out = str(tmp_path / "out")
    comparison.publish_comparison(spark, small, read_table(spark, small, "topic_model"),
                                  (models.PRODUCTION, models.CANDIDATE), out)
    assert spark.read.csv(f"{out}/comparison", header=True).count() == 26
    assert spark.read.csv(f"{out}/distances/{models.CANDIDATE}", header=True).count() == 14 * 13 / 2
    relevance = spark.read.csv(f"{out}/relevance/{models.PRODUCTION}", header=True)
    want = models.term_relevance(spark, small)
    assert relevance.count() == want.count() and relevance.columns == want.columns
