"""The store of trained models that retraining, promotion and labelling share.

A store is a folder with ``models`` (every saved version), ``priors`` (the word
prior each version leaves to the model trained after it) and ``production`` (the
record of promotions).  The versions of a data folder's ``topic_model`` table count
as stored too, so a new store starts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.plans import models
from wordmouth.sources.tables import read_if_exists, read_table

MODEL_SCHEMA = "version string, topic int, term_id int, term string, weight double, eta double"
PRIOR_SCHEMA = "version string, topic int, term_id int, next_eta double"


def save_model(table: DataFrame, store: str) -> None:
    """Save the versions in ``table`` and their successors' priors; a rerun replaces the same versions only."""
    priors = models.build_prior(table, ["version"]).withColumnRenamed("eta", "next_eta")
    for rows, name in ((priors, "priors"), (table, "models")):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(f"{store}/{name}"))


def stored_models(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Every version of the data folder and the store, in one model table."""
    saved = read_if_exists(spark, f"{store}/models", MODEL_SCHEMA)
    return read_table(spark, folder, "topic_model").unionByName(saved)


def models_to_succeed(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """The stored models with ``eta`` replaced by the prior for their successor, where one was saved."""
    priors = read_if_exists(spark, f"{store}/priors", PRIOR_SCHEMA)
    return (stored_models(spark, folder, store).join(priors, ["version", "topic", "term_id"], "left")
            .withColumn("eta", F.coalesce("next_eta", "eta")).drop("next_eta"))


def promote(spark: SparkSession, folder: str, store: str, version: str) -> DataFrame:
    """Put a complete stored version into production; raises and changes nothing if it is incomplete."""
    return models.promote(spark, stored_models(spark, folder, store), version, f"{store}/production")


def in_production(spark: SparkSession, store: str) -> str:
    """The version that labels posts."""
    return models.production_version(spark, f"{store}/production")
