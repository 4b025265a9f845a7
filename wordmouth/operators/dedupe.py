"""Keep the first copy of every key.

"First" is a total order: the listed order columns ascending, nulls first.
The survivor is chosen with ``min`` over a struct of those columns.  Spark sorts
for it and aggregates before the shuffle: a key that holds a large share of all
rows is reduced on each partition first and never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copy(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are smallest.

    Every column of ``df`` that is neither a key nor in ``order`` also takes
    part in the order, after ``order`` and in column order, so that the choice
    is deterministic even between exact ties.  Column order of ``df`` is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = order + rest
    best = F.min(F.struct(*[F.col(c) for c in ranked])).alias("_first")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) if k in keys else F.col(f"_first.{k}").alias(k) for k in df.columns])
