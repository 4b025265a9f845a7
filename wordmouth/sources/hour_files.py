"""The collector's raw files: text in a folder for each hour, ``yyyy/MM/dd/HH`` in UTC."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmouth.schemas import RAW_FIELDS
from wordmouth.session import use_utc
from wordmouth.sources.raw_lines import parse_lines

HOUR_FOLDER = "%Y/%m/%d/%H"
#: Every folder that may hold an hour.
ANY_HOUR = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/[0-9][0-9]"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and a function that makes its path objects."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new_path


def _hour(time: str) -> datetime:
    t = datetime.fromisoformat(time)
    t = t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)
    return t.replace(minute=0, second=0, microsecond=0)


def hour_folders(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> list[str]:
    """The folders that exist for the hours from ``start`` up to, not including, ``end``.

    With both given, only the folders of these hours are looked up; else all hours are listed.
    """
    files, new_path = file_system(spark, root)
    if start and end:
        hours = [_hour(start)]
        while hours[-1] < _hour(end):
            hours.append(hours[-1] + timedelta(hours=1))
        return [p for p in (f"{root}/{h.strftime(HOUR_FOLDER)}" for h in hours[:-1]) if files.exists(new_path(p))]
    found = [str(s.getPath()) for s in files.globStatus(new_path(f"{root}/{ANY_HOUR}")) or []]
    low, high = (_hour(t).strftime(HOUR_FOLDER) if t else None for t in (start, end))
    return sorted(p for p in found if (low is None or p[-13:] >= low) and (high is None or p[-13:] < high))


def read_hour_files(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The posts in the files of a range of hours: batch_ts, the hour that the folder names, and the raw fields.

    CR, LF or both end a line.  Lines that are no records are skipped, repeated ones
    kept.  An hour without a folder gives no rows.
    """
    use_utc(spark)
    folders = hour_folders(spark, root, start, end)
    if not folders:
        return spark.createDataFrame([], "batch_ts timestamp, " + ", ".join(f"{name} string" for name in RAW_FIELDS))
    hour = F.regexp_extract("_metadata.file_path", r"/(\d{4}/\d\d/\d\d/\d\d)/[^/]*$", 1)
    return parse_lines(spark.read.text(folders).select(F.to_timestamp(hour, "yyyy/MM/dd/HH").alias("batch_ts"), "value"),
                       "value")


def write_hour_files(lines: DataFrame, root: str, time: str = "arrival_ts") -> None:
    """Add each ``line`` to the folder of its hour.

    The files are written beside the hours and moved there when all are complete.
    """
    spark = lines.sparkSession
    use_utc(spark)
    staging = f"{root}/_landing-{uuid.uuid4().hex}"
    (lines.select("line", F.date_format(time, "yyyy-MM-dd-HH").alias("hour")).hint("rebalance", "hour")
     .write.partitionBy("hour").text(staging))
    files, new_path = file_system(spark, root)
    for folder in files.globStatus(new_path(f"{staging}/hour=*")) or []:
        target = f"{root}/{folder.getPath().getName().removeprefix('hour=').replace('-', '/')}"
        files.mkdirs(new_path(target))
        for file in files.listStatus(folder.getPath()):
            if not files.rename(file.getPath(), new_path(f"{target}/{file.getPath().getName()}")):
                raise OSError(f"cannot move {file.getPath()} to {target}")
    files.delete(new_path(staging), True)
