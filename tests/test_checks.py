"""Copies that differ slightly, unusable models, unreadable tables and far-off dates."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from wordmouth.operators import lda
from wordmouth.plans import models
from wordmouth.sources.tables import read_if_exists


@pytest.mark.parametrize("weight", [float("nan"), float("inf"), 0.0, None])
def test_unusable_weights_stop_a_promotion(spark, weight):
    rows = [("v", t, w, 1.0) for t in range(2) for w in range(3)]
    schema = "version string, topic int, term_id int, weight double"
    assert models.check_complete(spark.createDataFrame(rows, schema), "v").count() == 1
    assert models.check_complete(spark.createDataFrame([*rows[:-1], ("v", 1, 2, weight)], schema), "v").count() == 0


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none"), "tweet_id bigint").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("no table")
    with pytest.raises(Exception) as fault:
        read_if_exists(spark, str(tmp_path / "broken"), "tweet_id bigint").count()
    assert not isinstance(fault.value, AnalysisException) or fault.value.getCondition() != "PATH_NOT_FOUND"


def test_inference_keeps_other_columns_and_converges(spark, small):
    model = lda.load_model(spark.read.parquet(f"{small}/topic_model.parquet"), models.PRODUCTION)
    rng = np.random.default_rng(3)
    rows = [(i, [model.vocab[t] for t in rng.integers(0, model.n_terms, 1 + i % 9)]) for i in range(60)]
    docs = spark.createDataFrame(rows, "n int, tokens array<string>").withColumn(
        "posted", F.lit("2999-01-01 00:00:00").cast("timestamp"))
    got = lda.infer_topics(docs, "tokens", model)
    assert got.where("year(posted) = 2999").count() == len(rows)
    beta, alpha = model.exp_elog_beta(), model.doc_alpha()
    index = {t: i for i, t in enumerate(model.vocab)}
    enc = [lda._encode(tokens, index) for _, tokens in rows]
    gamma = lda.M.e_step(lda.M.Batch([e[0] for e in enc], [e[1] for e in enc]), beta, alpha, 50_000, 1e-12)[0]
    want = gamma / gamma.sum(axis=1, keepdims=True)
    for row in got.select("n", "dist").collect():
        assert np.abs(np.array(row.dist) - want[row.n]).max() < 0.005
