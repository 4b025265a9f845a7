"""Contiguous shards of near-equal byte size.

Documents are put in a global order, their sizes are added up within each
range partition, and the partition totals give every partition its offset in
the whole.  The global prefix sum of a document then decides its shard: the
total is cut at equal targets.  Only one row per partition and one per shard
ever meet in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmouth.llm.texts import stored, whole_text

ROW_BYTES = 16


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: its shard, 0 to ``shards`` - 1, and its slot there.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard and slot
    (gapless from 0).  The order is by a hash of the text, then doc_id, so
    copies of a text lie side by side and only a cut can part them.  A null
    text has no bytes.  A document larger than a shard's target is kept whole.
    Repeated rows each get a slot; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = whole_text("text")
    order = ["text_hash", "doc_id", "row"]
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = (ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
              .select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(everything).alias("all_bytes")))
    here = Window.partitionBy("part").orderBy(*order)
    placed = (ranged.withColumn("bytes_here", F.sum("size").over(here.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("n_here", F.row_number().over(here))
              .join(F.broadcast(totals), "part")  # one row per range partition
              .withColumn("position", F.col("rows_before") + F.col("n_here") - 1)
              # A document belongs where its middle byte falls.
              .withColumn("shard", F.expr(
                  f"cast((2 * (bytes_before + bytes_here) - size) * {shards} div (2 * all_bytes) as int)")))
    first = placed.groupBy("shard").agg(F.min("position").alias("first_position"))
    return (placed.join(F.broadcast(first), "shard")  # one row per shard
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("position") - F.col("first_position")).alias("slot")))
