"""Topic-model operators: labels, priors, inference and training invariants, coherence."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from wordmouth.operators import lda
from wordmouth.operators import lda_math as M
from wordmouth.plans import models


def test_top_labels_edge_cases():
    d = np.array([[0.05, 0.5, 0.1, 0.35], [0.92, 0.04, 0.02, 0.02], [0.25, 0.25, 0.25, 0.25]])
    assert M.top_labels(d).tolist() == [[1, 3, 2], [0, -1, -1], [0, 1, 2]]
    assert M.top_labels(np.full((1, 12), 1 / 12)).tolist() == [[-1, -1, -1]]


def test_kept_topics_after_two_drops():
    assert models.kept_topics(11, [3, 3]) == [0, 1, 2, 5, 6, 7, 8, 9, 10]


def test_prior_ranks(spark):
    # Terms 0..8 lead; terms 9..29 tie at probability 0.02, so term 9 ranks 10, term 10 ranks 11
    # and term 20 ranks 21 (ties go to the smaller id).
    rows = [(0, i, 0.58 / 9 if i < 9 else 0.02) for i in range(30)]
    df = spark.createDataFrame(rows, "topic int, term_id int, weight double")
    prior = {r.term_id: r.eta for r in models.build_prior(df).collect()}
    assert prior[0] == pytest.approx(0.58 / 9 + 0.10)
    assert prior[9] == pytest.approx(0.12)
    assert prior[10] == pytest.approx(0.07)
    assert prior[20] == 0.001


def test_prior_resize_keeps_cells(spark):
    old = spark.createDataFrame([(t, w, 0.5 + t) for t in range(9) for w in range(100)],
                                "topic int, term_id int, eta double")
    out = models.resize_prior(old, 9, 100, 12, 130)
    assert out.count() == 12 * 130
    assert out.where("topic < 9 AND term_id < 100 AND eta != 0.5 + topic").count() == 0
    assert out.where("NOT (topic < 9 AND term_id < 100)").where("eta = 0.001").count() == 12 * 130 - 900
    with pytest.raises(ValueError):
        models.resize_prior(old, 9, 100, 8, 130)


def _brute_e_step(ids, counts, beta, alpha, iters=50, tol=1e-3):
    k = beta.shape[0]
    gamma = alpha + counts.sum() / k
    et = np.exp(M.dirichlet_expectation(gamma))
    b = beta[:, ids]
    for _ in range(iters):
        phinorm = et @ b + 1e-100
        new = alpha + et * ((counts / phinorm) @ b.T)
        change = np.abs(new - gamma).mean()
        gamma = new
        et = np.exp(M.dirichlet_expectation(gamma))
        if change < tol:
            break
    return gamma / gamma.sum()


def _planted(spark, n_docs=240, seed=3):
    rng = np.random.RandomState(seed)
    words = [[f"t{t}w{i}" for i in range(8)] for t in range(3)]
    docs = []
    for d in range(n_docs):
        t = d % 3
        docs.append((d, [words[t][rng.randint(8)] for _ in range(20)]))
    vocab = [w for ws in words for w in ws]
    df = spark.createDataFrame(docs, "doc int, toks array<string>")
    return df, vocab


def test_inference_matches_per_document_loop(spark):
    rng = np.random.RandomState(0)
    vocab = [f"w{i}" for i in range(30)]
    lam = rng.gamma(2.0, 1.0, (4, 30))
    model = lda.TopicModel(lam=lam, vocab=vocab)
    docs = [(i, [vocab[j] for j in rng.randint(0, 30, rng.randint(0, 15))] + ["unknown"]) for i in range(60)]
    df = spark.createDataFrame(docs, "id int, toks array<string>").repartition(3)
    got = {r.id: np.array(r.dist) for r in lda.infer_topics(df, "toks", model).collect()}
    beta = model.exp_elog_beta()
    alpha = M.symmetric_alpha(4)
    for i, toks in docs:
        ids, counts = np.unique([vocab.index(t) for t in toks if t in vocab], return_counts=True)
        want = alpha / alpha.sum() if len(ids) == 0 else _brute_e_step(
            ids, counts.astype(float), beta, alpha, lda.INFER_ITER, lda.INFER_TOL)
        assert np.allclose(got[i], want, atol=1e-6)
        assert got[i].sum() == pytest.approx(1.0)


def _matrices(fitted: lda.Fitted) -> list[np.ndarray]:
    """The trained weights of each configuration as topics x terms."""
    cells = fitted.weights.toPandas()
    return [own.pivot(index="topic", columns="term_id", values="weight").to_numpy() for _, own in cells.groupby("cfg")]


def _prior(spark, eta: np.ndarray):
    return spark.createDataFrame([(t, w, float(x)) for t, row in enumerate(eta) for w, x in enumerate(row)],
                                 "topic int, term_id int, eta double")


def test_blocks_hold_every_document_whatever_its_length(monkeypatch):
    monkeypatch.setattr(M, "BLOCK_ENTRIES", 12)
    rng = np.random.default_rng(3)
    ids = [rng.choice(30, n, replace=False) for n in (3, 0, 20, 1, 1, 7, 0, 5)]
    counts = [rng.integers(1, 4, len(own)).astype(float) for own in ids]
    beta, alpha = rng.dirichlet(np.ones(30), 4), np.array([0.1, 0.2, 0.3, 0.4])
    gamma, theta = M.e_step(M.Batch(ids, counts), beta, alpha)
    stats = np.zeros((30, 4))
    for i, (own, n) in enumerate(zip(ids, counts)):
        want = _brute_e_step(own, n, beta, alpha) if len(own) else alpha / alpha.sum()
        assert np.allclose(gamma[i] / gamma[i].sum(), want, rtol=1e-8)
        share = theta[i][:, None] * beta[:, own]
        stats[own] += (n * share / share.sum(axis=0)).T
    terms, sums = M.topic_stats(M.Batch(ids, counts), theta, beta)
    assert np.allclose(stats[terms], sums) and stats.sum() == pytest.approx(sums.sum())


def test_slow_documents_of_several_blocks_run_side_by_side(monkeypatch):
    monkeypatch.setattr(M, "BLOCK_ENTRIES", 40)
    rng = np.random.default_rng(4)
    ids = [rng.choice(30, 4, replace=False) for _ in range(200)]
    counts = [rng.integers(1, 4, 4).astype(float) for _ in ids]
    beta, alpha = rng.dirichlet(np.ones(30), 4), np.full(4, 0.25)
    alone = [M.e_step(M.Batch([own], [n]), beta, alpha)[0][0] for own, n in zip(ids, counts)]
    iterations, plain = [], M.exp_digamma
    monkeypatch.setattr(M, "exp_digamma", lambda x: iterations.append(x.size) or plain(x))
    batch = M.Batch(ids, counts)
    for block in batch.blocks:
        M.e_step(M.Batch.of([block]), beta, alpha)
    apart, iterations[:] = len(iterations), []
    gamma, _ = M.e_step(batch, beta, alpha)
    assert np.allclose(gamma, alone, rtol=1e-9)
    assert len(batch.blocks) == 20 and len(iterations) < 0.7 * apart


def _brute_coherence(docs, topics, window=110, e=1e-12):
    wins = []
    for d in docs:
        if not d:
            continue
        if len(d) < window:
            wins.append(set(d))
        else:
            wins += [set(d[s:s + window]) for s in range(len(d) - window + 1)]
    n = len(wins)
    out = []
    for terms in topics:
        def p(*ts):
            return sum(all(t in w for t in ts) for w in wins) / n
        m = np.zeros((len(terms), len(terms)))
        for i, a in enumerate(terms):
            for j, b in enumerate(terms):
                pa, pb, pab = p(a), p(b), p(a, b)
                m[i, j] = 0.0 if pa == 0 or pb == 0 else np.log((pab + e) / (pa * pb)) / -np.log(pab + e)
        s = m.sum(axis=0)
        cos = [0.0 if np.linalg.norm(v) * np.linalg.norm(s) == 0 else v @ s / (np.linalg.norm(v) * np.linalg.norm(s))
               for v in m]
        out.append(float(np.mean(cos)))
    return out


def test_stored_model_queries(spark, medium):
    dist = models.doc_topic_distribution(spark, medium)
    sums = [sum(r.dist) for r in dist.collect()]
    assert all(abs(s - 1) < 1e-9 for s in sums)
    shares = [r.share for r in models.topic_prevalence(spark, medium).collect()]
    assert len(shares) == 12 and sum(shares) == pytest.approx(1.0)
    coh = models.topic_coherence(spark, medium).collect()
    assert len(coh) == 13 and sum(1 for r in coh if r.topic is None) == 1


def test_label_stability_of_a_renumbered_copy_is_total(spark, small, monkeypatch):
    tm = spark.read.parquet(f"{small}/topic_model.parquet")
    prod = tm.where(F.col("version") == models.PRODUCTION)
    k = prod.select("topic").distinct().count()
    # The same model with its topics renumbered in reverse and its terms renumbered too.
    copy = prod.select(F.lit("copy").alias("version"), (F.lit(k - 1) - F.col("topic")).alias("topic"),
                       (F.lit(10_000) - F.col("term_id")).alias("term_id"), "term", "weight", "eta")
    v = prod.agg(F.max("term_id")).first()[0]
    copy = copy.withColumn("term_id", F.col("term_id") - F.lit(10_000 - v))
    both = tm.unionByName(copy.select(*tm.columns))
    matches = {r.other_topic: r.base_topic for r in models.matched_topics(both, models.PRODUCTION, "copy").collect()}
    assert matches == {t: k - 1 - t for t in range(k)}
    monkeypatch.setattr(models, "read_table", lambda s, f, name: both if name == "topic_model" else
                        spark.read.parquet(f"{f}/{name}.parquet"))
    rows = models.label_stability(spark, small, models.PRODUCTION, "copy").collect()
    total = [r for r in rows if r.is_total][0]
    assert total.posts > 0 and total.changed == 0
    assert sum(r.posts for r in rows if not r.is_total) == total.posts
