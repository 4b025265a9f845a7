"""Training topic models whose weights are a Spark table.

The weights are partitioned by term: one row per term with its weight in every topic.
Documents are dealt to groups.  On every pass a group is joined to the weights of the
terms that its documents use, and only to these; what it learns about each term is
summed by term into the next table.  Neither the vocabulary nor the weights are ever in one
place, so both may grow with the corpus.  The topics' totals, one number each, are
all that comes back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmouth.operators import lda_math as M
from wordmouth.session import work_dir

#: Documents that learn together in one task.
GROUP_DOCS = 2000
#: Terms that draw their starting weights from one random stream.
STREAM_TERMS = 1024
MAX_ITER, TOL = 50, 1e-3


def starting_weights(term_ids: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Random weights of terms x topics that depend on nothing but the term's id, ``k`` and the seed."""
    streams, place = np.unique(term_ids // STREAM_TERMS, return_inverse=True)
    drawn = [np.random.default_rng([seed, s]).gamma(100.0, 0.01, (STREAM_TERMS, k)) for s in streams.tolist()]
    return np.stack(drawn)[place, term_ids % STREAM_TERMS] if len(drawn) else np.empty((0, k))


def topic_sums(table: DataFrame, column: str, k: int) -> np.ndarray:
    """The sum of an array column over all rows, topic by topic."""
    sums = table.agg(*[F.sum(F.col(column)[t]).alias(f"t{t}") for t in range(k)]).first()
    return np.array([x or 0.0 for x in sums])


def first_weights(spark, n_terms: int, k: int, default: float, prior: DataFrame | None, seed: int) -> DataFrame:
    """(term_id, eta, weights) of every term before the first pass."""
    terms = spark.range(n_terms).withColumnRenamed("id", "term_id")
    if prior is None:
        terms = terms.withColumn("own", F.lit(None).cast("map<int,double>"))
    else:
        own = prior.groupBy("term_id").agg(F.map_from_entries(F.collect_list(F.struct(F.col("topic").cast("int"), "eta")))
                                           .alias("own"))  # an entry for each topic at most
        terms = terms.join(own, "term_id", "left")
    eta = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                      lambda t: F.coalesce(F.try_element_at("own", t), F.lit(float(default))))

    def draw(batches):
        for batch in batches:
            yield batch.assign(weights=list(starting_weights(batch["term_id"].to_numpy(), k, seed)))

    return terms.select("term_id", eta.alias("eta")).mapInPandas(
        draw, "term_id long, eta array<double>, weights array<double>")


def with_term_weights(docs: DataFrame, used: DataFrame, weights: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work(documents, terms)`` for every group of documents with the weights of its terms.

    ``docs`` has ``group``; ``used`` has the distinct (group, term_id) of their terms.
    """
    terms = used.join(weights.select("term_id", "weights"), "term_id").withColumnRenamed("group", "of_group")
    return docs.groupBy("group").cogroup(terms.groupBy("of_group")).applyInPandas(work, schema)


def group_batch(docs: pd.DataFrame, terms: pd.DataFrame, totals: np.ndarray):
    """A group's documents over its own terms: (batch, expected word weights, term ids)."""
    terms = terms.sort_values("term_id")
    ids = terms["term_id"].to_numpy()
    weights = np.stack(terms["weights"]) if len(terms) else np.empty((0, len(totals)))
    batch = M.Batch([np.searchsorted(ids, own) for own in docs["ids"]], list(docs["counts"]))
    return batch, np.exp(M.digamma(weights) - M.digamma(totals)).T, ids


def train(corpus: DataFrame, n_terms: int, k: int, alpha: np.ndarray, default: float, prior: DataFrame | None,
          passes: int, seed: int, with_bound: bool) -> tuple[DataFrame, float | None]:
    """The weights (topic, term_id, weight, eta) of a trained model and its per-word bound.

    ``corpus`` has ordinal (from 0 on, without gaps), ids and counts.
    """
    spark = corpus.sparkSession
    work_dir(spark)  # names the checkpoint folder
    docs = corpus.select((F.col("ordinal") / GROUP_DOCS).cast("long").alias("group"), "ids", "counts")
    used = docs.select("group", F.explode("ids").alias("term_id")).distinct().checkpoint()
    table = first_weights(spark, n_terms, k, default, prior, seed).checkpoint()

    def learn(totals: np.ndarray):
        def work(docs: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
            batch, beta, ids = group_batch(docs, terms, totals)
            _, theta = M.e_step(batch, beta, alpha, MAX_ITER, TOL)
            found, sums = M.topic_stats(batch, theta, beta)
            return pd.DataFrame({"term_id": ids[found], "learnt": list(sums)})
        return work

    for _ in range(passes):
        learnt = with_term_weights(docs, used, table, learn(topic_sums(table, "weights", k)),
                                   "term_id long, learnt array<double>")
        sums = learnt.groupBy("term_id").agg(F.array(*[F.sum(F.col("learnt")[t]) for t in range(k)]).alias("learnt"))
        table = (table.select("term_id", "eta").join(sums, "term_id", "left")
                 .select("term_id", "eta", F.coalesce(F.zip_with("eta", "learnt", lambda a, b: a + b), "eta").alias("weights"))
                 .checkpoint())
    cells = table.select("term_id", F.posexplode(F.arrays_zip("weights", "eta")).alias("topic", "cell"))
    return (cells.select("topic", F.col("term_id").cast("int"), F.col("cell.weights").alias("weight"), "cell.eta"),
            per_word_bound(docs, used, table, k, alpha) if with_bound else None)


def per_word_bound(docs: DataFrame, used: DataFrame, table: DataFrame, k: int, alpha: np.ndarray) -> float:
    """The variational bound of a model on its documents, divided by their words."""
    totals, prior_totals = topic_sums(table, "weights", k), topic_sums(table, "eta", k)

    def of_documents(docs: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
        batch, beta, _ = group_batch(docs, terms, totals)
        gamma, theta = M.e_step(batch, beta, alpha, MAX_ITER, TOL)
        return pd.DataFrame({"bound": [M.doc_bound(batch, gamma, theta, beta, alpha)], "words": [batch.words()]})

    def of_terms(batches):
        for batch in batches:
            weights, eta = (np.stack(batch[name]) for name in ("weights", "eta"))
            yield pd.DataFrame({"bound": [M.cell_bound(weights, eta, totals)]})

    documents = with_term_weights(docs, used, table, of_documents, "bound double, words double").agg(
        F.sum("bound").alias("bound"), F.sum("words").alias("words")).first()
    terms = table.select("weights", "eta").mapInPandas(of_terms, "bound double").agg(F.sum("bound")).first()[0] or 0.0
    whole = (documents["bound"] or 0.0) + terms + float(np.sum(M.gammaln(prior_totals) - M.gammaln(totals)))
    return whole / documents["words"] if documents["words"] else float("nan")
