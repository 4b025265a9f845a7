"""Writers for stage tables and published reports.

Stage tables are partitioned by arrival hour (``batch_hour``, e.g.
``2026-03-01T14``).  Writing uses dynamic partition overwrite, so a rerun of
some hours replaces exactly those hours and leaves the others alone.  An empty
batch writes nothing and reports insufficient data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR_KEY = "batch_hour"
OK = "ok"
INSUFFICIENT = "insufficient data"


def hour_key(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH")


def write_hourly_stage(df: DataFrame, path: str, batch_col: str = "batch_ts") -> str:
    """Overwrite the hour partitions present in ``df``; 'insufficient data' when empty.

    Rows are rebalanced on the hour key so that small hours share files and a
    large hour is written by several tasks.
    """
    if df.isEmpty():
        return INSUFFICIENT
    (df.withColumn(HOUR_KEY, hour_key(F.col(batch_col))).hint("rebalance", HOUR_KEY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(HOUR_KEY).parquet(path))
    return OK


def read_hourly_stage(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Read a stage table, pruned to hours in [start, end) ('yyyy-MM-ddTHH' keys)."""
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where(F.col(HOUR_KEY) >= start)
    if end is not None:
        df = df.where(F.col(HOUR_KEY) < end)
    return df.drop(HOUR_KEY)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Publish a small report as one header CSV file."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
