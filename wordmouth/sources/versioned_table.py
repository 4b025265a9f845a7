"""A table that is replaced in one step.

Every version is a folder of its own under ``versions``.  ``current`` records which one
counts, with what its writer noted about it; the last record is in force.  A version is
recorded when it is complete, so a reader finds the old table or the new one,
never a mixture, and one who has begun with the old one can finish.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def current_version(spark: SparkSession, root: str) -> dict | None:
    """The record in force (version, note, replaced_at), or None if there is no version yet."""
    try:
        records = spark.read.schema("version string, note string, replaced_at timestamp").json(f"{root}/current")
        row = records.orderBy(F.desc("replaced_at")).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row.asDict() if row else None


def current_path(spark: SparkSession, root: str) -> str:
    """The folder of the version in force; further rows of it may be appended there."""
    found = current_version(spark, root)
    if found is None:
        raise ValueError(f"{root} has no version yet")
    return f"{root}/versions/{found['version']}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(current_path(spark, root))


def replace_table(table: DataFrame, root: str, note: str = "", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``table`` as a new version and put it in force; returns the version's name.

    ``table`` may be read from the version before.
    """
    spark, version = table.sparkSession, uuid.uuid4().hex
    table.write.partitionBy(*partition_by).parquet(f"{root}/versions/{version}")
    record = spark.range(1).select(F.lit(version).alias("version"), F.lit(note).alias("note"),
                                   F.current_timestamp().alias("replaced_at"))
    record.coalesce(1).write.mode("append").json(f"{root}/current")
    return version
