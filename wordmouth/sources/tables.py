"""Reading the input tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  The
reader never infers a schema beyond what Parquet stores, and callers select
only the columns they need so that the scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wordmouth.session import use_utc


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` by name."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` if there is no such path.

    Any other fault is raised: taking an unreadable table for an empty one would
    publish its rows again.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrowly partitioned input before CPU-heavy per-row work.

    A large table scans into many partitions and is returned as it is; a
    small file that scans into fewer partitions than the cluster has cores is
    redistributed round-robin, so text processing does not run in one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
