"""Continuous post extraction from captured pages.

Captures land in a folder as Parquet files with the capture columns.  A
Structured Streaming file source reads them with checkpointed progress, and
each micro-batch's posts are written by ``foreachBatch`` to their own
``batch=<id>`` folder of the posts table.  A batch replayed after a stop
rewrites the same folder, so no page's posts appear twice, and the file
source never hands a committed file out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from shopstar.operators.posts import POST_COLUMNS, extract_posts
from shopstar.session import checkpoint_root

CAPTURE_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("url", StringType()),
    StructField("search_keyword", StringType()),
    StructField("filter_from", DateType()),
    StructField("filter_to", DateType()),
    StructField("captured_at", TimestampType()),
    StructField("html", StringType()),
])


def run_posts_stream(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int = 16,
                     stop_after_batches: int | None = None) -> str:
    """Extract posts from every capture file in ``landing``; returns the posts table path."""
    checkpoint_root(spark)
    posts_path = f"{root}/posts"
    seen = {"n": 0}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and seen["n"] >= stop_after_batches:
            raise RuntimeError(f"stream stopped before batch {batch_id}")
        extract_posts(batch).write.mode("overwrite").parquet(f"{posts_path}/batch={batch_id}")
        seen["n"] += 1

    query = (
        spark.readStream.schema(CAPTURE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as exc:
        if stop_after_batches is None or "stream stopped" not in str(exc):
            raise
    return posts_path


def current_posts(spark: SparkSession, posts_path: str) -> DataFrame:
    return spark.read.parquet(posts_path).select(*POST_COLUMNS)
