"""Contiguous shards of nearly equal byte size.

Documents are laid out in id order.  Each range partition is summed once, a
running sum over the partition totals gives every partition its global start,
and the shard of a document follows from where its middle byte lies on the
global line.  Only one total per partition is ever brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.frames import documents, staged


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 length of the text plus one (a null text has length 0).
    Shards run from 0 in id order; ``slot`` is the place within the shard.  A
    shard's size differs from an equal part by at most the size of the documents
    at its two ends, so a document larger than a part can leave a shard empty.
    Repeated ids keep one row each.  An empty input gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    laid = staged(
        sizes.repartitionByRange("doc_id").withColumns(
            {"part": F.spark_partition_id(), "tie": F.monotonically_increasing_id()}
        ),
        "document-sizes",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = laid.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
    )
    whole = laid.agg(F.sum("size").alias("total"))
    within = Window.partitionBy("part").orderBy("doc_id", "tie")
    placed = (
        laid.withColumns({"upto": F.sum("size").over(within), "nth": F.row_number().over(within)})
        .join(starts, "part")
        .join(F.broadcast(whole))  # a single row
        .withColumn("row", F.col("first_row") + F.col("nth") - 1)
        .withColumn("middle", F.col("first_byte") + F.col("upto") - F.col("size") / 2)
        .withColumn("shard", F.least(F.floor(F.col("middle") * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", "row")
    )
    placed = staged(placed, "placed-documents")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    # One row per shard, so its size is bounded by the ``shards`` argument.
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def sixteen_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sixteen shards of near-equal bytes."""
    return byte_shards(documents(spark, base_dir), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
