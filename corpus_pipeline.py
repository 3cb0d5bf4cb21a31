"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, read back from the table
that the predecessor's result was written to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from shopstar.llm.frames import documents, staged
from shopstar.llm.tokens import tokenizer_file
from shopstar.sources.tables import read_table

#: Texts less like every known language than this are rejected; those in a known one have about 1.
LEAST_LIKENESS = 0.4
NEAR_DUPLICATE_PERCENT = 80
SEQUENCE_TOKENS = 2048


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a language that the labelled documents teach, or all with letters if they teach none."""
    model = language_id.fit_languages(docs.select("text", "lang"))
    found = language_id.identified_languages(docs, model)
    wordless = (F.col("lang_pred") == language_id.UNKNOWN) & (F.col("score") > 0)
    rejected = found.where(wordless | (F.col("likeness") < LEAST_LIKENESS))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of documents with equal texts."""
    copies = exact_dedup.exact_duplicates(docs).where(~F.col("kept"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = near_dedup.near_duplicates(docs, NEAR_DUPLICATE_PERCENT)
    dropped = groups.where(F.col("doc_id") != F.col("component_id"))
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti")


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item."""
    items = read_table(spark, sf_dir, "benchmark")
    # Shorter items are everyday phrases, which clean documents hold too.
    items = items.where(F.size(decontamination.words_of(F.col("text"))) >= decontamination.SPAN)
    found = decontamination.contaminated_documents(docs, items)
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the remaining documents with their places in training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return packing.best_fit_packed(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", first_copies),
    ("near_dedup", one_of_near_copies),
    ("decontamination", clean_of_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
