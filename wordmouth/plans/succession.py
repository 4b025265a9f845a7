"""Topic models trained month after month, each seeded by the word prior that the one before left."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.operators import lda
from wordmouth.plans import model_store, models
from wordmouth.plans.training import MONTHLY_PASSES, tuned_grid
from wordmouth.session import work_dir
from wordmouth.sources.sinks import write_csv_report
from wordmouth.sources.tables import read_if_exists, read_table

MOST_TOPICS = 24


def month_version(month: date) -> str:
    """The name under which a month's model is stored."""
    return f"month-{month:%Y-%m}"


def carry_forward(spark: SparkSession, folder: str, store: str, most_topics: int = MOST_TOPICS,
                  passes: int = MONTHLY_PASSES, first: str = models.PRODUCTION) -> list[date]:
    """Train a model for every month with posts, in order, and return these months.

    The first month starts from the prior and the vocabulary of version ``first``, each
    later one from those of the month before.  Each month's model, vocabulary and next
    prior go into the model store as soon as they are ready, its tuning results into
    ``tuning/``: a run that was stopped goes on with the first month that is missing.
    The version in production stays as it is.
    """
    stage, topic_model = read_table(spark, folder, "topic_ready_rows"), read_table(spark, folder, "topic_model")
    months = [r[0] for r in stage.select(F.trunc("batch_date", "month")).distinct().collect() if r[0]]
    before, trained = None, []
    for month in sorted(months):
        version = month_version(month)
        saved = read_if_exists(spark, f"{store}/models", model_store.MODEL_SCHEMA)
        if saved.where(F.col("version") == version).isEmpty():
            if before is None:
                prior = models.build_prior(lda.model_rows(topic_model, first))
                vocab = models.model_vocabulary(topic_model, first)
            else:
                priors = spark.read.schema(model_store.PRIOR_SCHEMA).parquet(f"{store}/priors")
                prior = priors.where(F.col("version") == before).select("topic", "term_id", F.col("next_eta").alias("eta"))
                vocab = models.model_vocabulary(saved, before)
            prior = prior.persist()
            docs = models.one_per_post(models.training_docs(stage, f"{month}T12:00:00+00:00"))
            grid = tuned_grid(docs, models.DOC_ORDER, prior, vocab,
                              list(range(prior.agg(F.max("topic")).first()[0] + 1, most_topics + 1)), passes, [1.0])
            if grid is None:
                continue
            write_csv_report(grid.results, f"{store}/tuning/{version}")
            model_store.save_model(grid.chosen_model(version).persist(), store)
        before = version
        trained.append(month)
    return trained


def carried_priors(spark: SparkSession, store: str, months: list[date]) -> DataFrame:
    """(month, topic, term_id, term, eta): the prior that each month's model left, every cell."""
    named = spark.createDataFrame([(month, month_version(month)) for month in months], "month date, version string")
    priors = read_if_exists(spark, f"{store}/priors", model_store.PRIOR_SCHEMA)
    terms = read_if_exists(spark, f"{store}/models", model_store.MODEL_SCHEMA).where("topic = 0")
    return (priors.join(F.broadcast(named), "version").join(terms.select("version", "term_id", "term"), ["version", "term_id"])
            .select("month", "topic", "term_id", "term", F.col("next_eta").alias("eta")))


def carry_prior_forward(spark: SparkSession, folder: str) -> DataFrame:
    """The priors of all months of a data folder, trained in a model store of their own."""
    store = work_dir(spark, "models")
    return carried_priors(spark, store, carry_forward(spark, folder, store))
