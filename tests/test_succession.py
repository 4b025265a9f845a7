"""Models of consecutive months, each seeded by the one before."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wordmouth.operators import lda
from wordmouth.plans import model_store, models, succession
from wordmouth.sources.tables import read_table


def test_priors_are_carried_on(spark, small, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    runs = []
    train = succession.tuned_grid

    def stopped_in_the_third_month(*args):
        runs.append(args[4])
        if len(runs) == 3:
            raise InterruptedError("stopped")
        return train(*args)

    monkeypatch.setattr(succession, "tuned_grid", stopped_in_the_third_month)
    with pytest.raises(InterruptedError):
        succession.carry_forward(spark, small, store, most_topics=13, passes=1)
    done = {r.version: r.n for r in spark.read.parquet(f"{store}/models").groupBy("version").agg(F.count("*").alias("n")).collect()}
    assert len(done) == 2
    months = succession.carry_forward(spark, small, store, most_topics=13, passes=1)  # goes on with the third month
    assert len(months) > 2 and len(runs) == len(months) + 1 and months == sorted(months)
    assert sorted(os.listdir(f"{store}/tuning")) == [succession.month_version(m) for m in months]
    assert model_store.in_production(spark, store) == models.PRODUCTION

    cells = succession.carried_priors(spark, store, months).toPandas()
    assert not cells.duplicated(["month", "topic", "term_id"]).any()
    topics = cells.groupby("month")["topic"].nunique()
    assert topics.is_monotonic_increasing and topics.iloc[0] >= 12
    for (_, _), own in cells.groupby(["month", "topic"]):
        assert (own["eta"] > 0.10).sum() >= 10 and (own["eta"] != 0.001).sum() == 20
    assert (cells.groupby("term_id")["term"].nunique() == 1).all()
    first = {(r.term_id, r.term) for r in models.model_vocabulary(read_table(spark, small, "topic_model"), models.PRODUCTION).collect()}
    assert first <= set(zip(cells["term_id"], cells["term"]))

    # Each month was trained with the prior that the month before left.
    saved = spark.read.parquet(f"{store}/models")
    second = saved.where(F.col("version") == succession.month_version(months[1]))
    left = cells[cells["month"] == months[0]].set_index(["topic", "term_id"])["eta"]
    eta = second.select("topic", "term_id", "eta").toPandas().set_index(["topic", "term_id"])["eta"]
    assert (eta.loc[left.index] - left).abs().max() < 1e-12 and (eta.drop(left.index) == 0.001).all()
    start = {(r.topic, r.term_id): r.eta for r in models.build_prior(
        lda.model_rows(read_table(spark, small, "topic_model"), models.PRODUCTION)).where("eta <> 0.001").collect()}
    begun = saved.where((F.col("version") == succession.month_version(months[0])) & (F.col("eta") != 0.001)).collect()
    assert {(r.topic, r.term_id): r.eta for r in begun} == pytest.approx(start)
