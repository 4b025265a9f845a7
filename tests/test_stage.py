"""Stage tables and the production pointer: partitions, reruns, empty batches, promotion."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wordmouth.plans import models, posts
from wordmouth.sources.sinks import INSUFFICIENT, OK, read_hourly_stage
from wordmouth.sources.tables import read_table


def test_stage_partitions_rerun_and_empty_batch(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="stage-"), "sentiment")
    assert posts.run_prepare_sentiment(spark, small, path, "2026-03-01 00:00:00", "2026-03-02 00:00:00") == OK
    want = posts.prepare_sentiment_hours(spark, small, "2026-03-01 00:00:00", "2026-03-02 00:00:00")
    got = read_hourly_stage(spark, path)
    assert got.count() == want.count() > 0
    hours = sorted(d for d in os.listdir(path) if d.startswith("batch_hour="))
    assert hours and all(h.startswith("batch_hour=2026-03-01T") for h in hours)
    before = {r.batch_hour: r.n for r in spark.read.parquet(path).groupBy("batch_hour").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    # Rerunning the first written hour replaces it; the other hours stay as they were.
    first = min(before)
    hour = datetime.datetime.strptime(first, "%Y-%m-%dT%H")
    start, end = (str(hour), str(hour + datetime.timedelta(hours=1)))
    assert posts.run_prepare_sentiment(spark, small, path, start, end) == OK
    after = {r.batch_hour: r.n for r in spark.read.parquet(path).groupBy("batch_hour").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert after == before
    assert read_hourly_stage(spark, path, first, "2026-03-01T23").count() == sum(
        n for h, n in before.items() if first <= h < "2026-03-01T23")
    # An hour without posts writes nothing.
    assert posts.run_prepare_sentiment(spark, small, path, "2025-01-01 00:00:00", "2025-01-01 01:00:00") == INSUFFICIENT
    assert sorted(d for d in os.listdir(path) if d.startswith("batch_hour=")) == hours


def test_promotion_writes_the_pointer_only_for_a_complete_version(spark, small):
    pointer = os.path.join(tempfile.mkdtemp(prefix="pointer-"), "production")
    tm = read_table(spark, small, "topic_model")
    # A copy of the candidate that lacks one cell is incomplete.
    broken = tm.where(F.col("version") == models.CANDIDATE).where(
        ~((F.col("topic") == 0) & (F.col("term_id") == 0))).withColumn("version", F.lit("broken"))
    with pytest.raises(ValueError):
        models.promote(spark, tm.unionByName(broken), "broken", pointer)
    assert not os.path.exists(pointer)
    assert models.production_version(spark, pointer) == models.PRODUCTION
    models.promote(spark, tm, models.CANDIDATE, pointer)
    assert models.production_version(spark, pointer) == models.CANDIDATE
