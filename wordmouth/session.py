"""Session helpers shared by every job.

All timestamps in this library are UTC.  Jobs call :func:`use_utc` so that
``date_trunc``, ``hour`` and ``to_date`` give UTC values whatever the session
default is, and :func:`work_dir` to find the shared folder where jobs write
intermediate tables, streaming checkpoints and outputs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "wordmouth",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session configured the way the jobs expect."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8  # a cluster keeps its own setting
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every date and hour is a UTC value."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """Folder for intermediate tables, checkpoints and job outputs.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that is
    always used when set.  Only a local session without the setting gets a
    fresh folder of its own, which is then registered as the checkpoint dir.
    ``name`` gives a new unique sub-folder for one run.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        base = tempfile.mkdtemp(prefix="wordmouth-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    if name is None:
        return base
    return os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")
