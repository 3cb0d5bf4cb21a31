"""Exact duplicates: documents whose texts are equal after lower-casing A-Z.

Rows are grouped by a 128-bit digest of the text.  The text itself is part of
the first grouping key, so equal digests of different texts are told apart by
their bytes.  Copies collapse inside each map task before the shuffle, so a
text that makes up a large share of all rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.frames import documents, fold_ascii, staged


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    digest: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest (or with ``keep="largest"`` the largest) id of the
    documents with the same text.  A null text counts as empty, and all empty
    texts are one group.  Rows that repeat an id stay separate rows of the result.
    An empty input gives an empty result; other columns are ignored.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = fold_ascii(F.col(text_col))
    keyed = docs.select(F.col(id_col).alias("doc_id"), text.alias("folded")).withColumn(
        "digest", digest(F.col("folded").cast("binary"))
    )
    texts = keyed.groupBy("digest", "folded").agg(
        pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = staged(
        texts.groupBy("digest").agg(
            F.count(F.lit(1)).alias("n_texts"),
            pick("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        ),
        "text-groups",
    )
    sha = F.sha2(F.col("folded").cast("binary"), 256).alias("text_sha256")
    rows = keyed.select("doc_id", "digest", sha)
    result = rows.join(groups.where("n_texts = 1"), "digest")
    collided = groups.where("n_texts > 1").select("digest")
    if not collided.isEmpty():
        shared = keyed.join(collided, "digest", "left_semi").select("doc_id", "digest", "folded", sha)
        result = result.select("doc_id", "keep_id", "group_size", "text_sha256").unionByName(
            shared.join(texts.join(collided, "digest", "left_semi"), ["digest", "folded"]).select(
                "doc_id", "keep_id", "group_size", "text_sha256"
            )
        )
    return result.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays (the newest id) and its group's size."""
    return exact_duplicates(documents(spark, base_dir), keep="largest")
