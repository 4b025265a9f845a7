"""CSV tables with a header: quoted fields may hold line breaks, and nothing is guessed.

Fields are separated by commas.  A field that holds a comma, a quote or a line break
stands in double quotes, with the quotes inside doubled.  An empty field is null, ``""``
an empty string.  Every other character, also a backslash, stands for itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for an empty field between reading and the result; a private-use character that texts don't hold.
NULL = "\uf8ff"
OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": NULL, "emptyValue": "",
           "encoding": "UTF-8", "maxCharsPerColumn": -1}


@dataclass
class CsvTable:
    """The records of a file that fit its columns, and the text of those that don't."""
    rows: DataFrame
    rejected: DataFrame


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> CsvTable:
    """Read a CSV file, or a folder of files with the same header, with declared columns.

    Columns are found by their name in the header; others that stand there are read
    over.  A record with too few or too many fields, or with a value that isn't of its
    column's type, is rejected whole.  A large table should come in several files, as
    each is read by one task.
    """
    header = spark.read.options(**OPTIONS).csv(path).columns
    if missing := set(schema.names) - set(header):
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    types = {f.name: f.dataType for f in schema}
    declared = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header]
                            + [T.StructField("_record", T.StringType())])
    read = (spark.read.schema(declared).options(**OPTIONS, enforceSchema=False, columnPruning=False,
                                                columnNameOfCorruptRecord="_record").csv(path))
    # Spark converts only the fields that a query uses.  So that a bad one is told whatever is
    # selected, the record looks at all fields that aren't text, and at one more.
    looked_at = [header[0], *(f.name for f in schema if not isinstance(f.dataType, T.StringType))]
    fields = F.concat_ws("", *[F.col(name).cast("string") for name in looked_at])
    read = read.withColumn("_record", F.when(F.length(fields) >= 0, F.col("_record")))
    return CsvTable(read.where(F.col("_record").isNull()).select(*schema.names),
                    read.where(F.col("_record").isNotNull()).select(F.col("_record").alias("record")))


def write_csv_table(table: DataFrame, path: str) -> None:
    """Write a table so that ``read_csv_table`` gives it back exactly."""
    table.write.csv(path, header=True, quote='"', escape='"', nullValue="", emptyValue='""', encoding="UTF-8",
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
