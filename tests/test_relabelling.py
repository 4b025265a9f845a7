"""Relabelling after a promotion, and tables that are replaced in one step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordmouth.functions.text import tokenize
from wordmouth.operators import lda
from wordmouth.plans import model_store, models
from wordmouth.plans.corpus import post_tokens
from wordmouth.plans.relabelling import relabel_served_posts, run_relabelling
from wordmouth.schemas import SERVING_COLUMNS
from wordmouth.sources.tables import read_table
from wordmouth.sources.versioned_table import current_version, read_current, replace_table


def test_readers_see_one_version(spark, tmp_path):
    root = str(tmp_path / "table")
    assert current_version(spark, root) is None
    with pytest.raises(ValueError, match="no version"):
        read_current(spark, root)
    replace_table(spark.range(5), root, note="old")
    begun = read_current(spark, root)
    # A version whose writer stopped before it was recorded doesn't count.
    spark.range(100).write.parquet(f"{root}/versions/unfinished")
    assert read_current(spark, root).count() == 5
    replace_table(read_current(spark, root).select((F.col("id") + 5).alias("id")), root, note="new")
    assert sorted(r.id for r in begun.collect()) == list(range(5))
    assert sorted(r.id for r in read_current(spark, root).collect()) == list(range(5, 10))
    assert current_version(spark, root)["note"] == "new"


def test_relabelled_table(spark, small, tmp_path):
    served = read_table(spark, small, "published_posts")
    labelled = relabel_served_posts(spark, small).persist()
    assert labelled.columns == SERVING_COLUMNS and labelled.dtypes == served.select(*SERVING_COLUMNS).dtypes
    others = [c for c in SERVING_COLUMNS if not c.startswith("top_")]
    assert labelled.count() == served.count() and served.select(others).exceptAll(labelled.select(others)).isEmpty()

    # The labels follow the distribution that the model gives the posts' terms.  No pair is frequent enough to merge here.
    model = lda.load_model(read_table(spark, small, "topic_model"), models.CANDIDATE)
    words = post_tokens(served.select("tweet_id", tokenize(F.col("tweet_text")).alias("text_tokens")),
                        read_table(spark, small, "word_lists"))
    dist = {r.tweet_id: (r.dist, r.length) for r in lda.infer_topics(words, "processed_tokens", model, length=True).collect()}
    some = 0
    for r in labelled.collect():
        p, length = dist[r.tweet_id]
        want = [str(t) for t in sorted(range(model.k), key=lambda t: (-p[t], t)) if length and p[t] >= 0.1][:3]
        assert [t for t in (r.top_1, r.top_2, r.top_3) if t is not None] == want
        some += bool(want)
    assert some > 0

    # The job takes the promoted model, and running it again changes nothing.
    store, serving = str(tmp_path / "store"), str(tmp_path / "serving")
    model_store.promote(spark, small, store, models.CANDIDATE)
    for _ in range(2):
        assert run_relabelling(spark, small, store, serving) == models.CANDIDATE
        table = read_current(spark, serving).select(*SERVING_COLUMNS)
        assert table.exceptAll(labelled).isEmpty() and labelled.exceptAll(table).isEmpty()
    assert current_version(spark, serving)["note"] == models.CANDIDATE
