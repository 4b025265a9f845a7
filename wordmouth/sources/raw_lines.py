"""Raw tab-separated post lines: reading them as fields and writing them back.

A raw line holds the sixteen fields joined by tabs plus one trailing tab, so a
good line splits into exactly seventeen pieces, the last one empty.  Lines
with a stray tab in the text, lines cut short and empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmouth.schemas import RAW_FIELDS

_FLAGS = {"is_retweet", "is_quoted", "is_reply"}


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The sixteen string fields of every valid line; empty fields are null."""
    parts = F.split(F.col(line), "\t", -1)
    valid = lines.withColumn("_parts", parts).where(
        (F.size("_parts") == 17) & (F.get(F.col("_parts"), 16) == ""))
    keep = [c for c in lines.columns if c != line]
    fields = [F.nullif(F.get(F.col("_parts"), i), F.lit("")).alias(name) for i, name in enumerate(RAW_FIELDS)]
    return valid.select(*keep, *fields)


def _field_text(col: Column, name: str, dtype: str) -> Column:
    if name in _FLAGS and dtype == "boolean":
        text = F.when(col, F.lit("True")).when(~col, F.lit("False"))
    else:
        text = col.cast("string")
    return F.coalesce(F.translate(text, "\t\r\n", "   "), F.lit(""))


def render_lines(posts: DataFrame) -> DataFrame:
    """One raw line per row: fields in raw order, tab-joined, with a trailing tab.

    Tabs, CR and LF inside a field become spaces, so a line always splits
    back into its fields; a null field is empty.
    """
    types = dict(posts.dtypes)
    fields = [_field_text(F.col(c), c, types[c]) for c in RAW_FIELDS]
    line = F.concat(F.concat_ws("\t", *fields), F.lit("\t"))
    keep = [c for c in posts.columns if c not in RAW_FIELDS]
    return posts.select(*keep, line.alias("line"))
