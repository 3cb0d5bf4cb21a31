"""Near-duplicate captions by word-shingle Jaccard similarity.

A caption's shingles are its distinct runs of three consecutive lower-cased
words.  Captions with equal shingle sets are compared once.  Candidates are sets
whose MinHash signatures agree in a whole band: with 20 bands of 5 a pair of
similarity 0.8 is missed with probability 4e-4, while unlike sets seldom meet.
Every candidate is then scored with the exact Jaccard similarity, so reported
pairs and scores are exact; only recall is probabilistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.operators.posts import caption_words
from shopstar.session import checkpoint_root

MIN_WORDS = 8
SHINGLE_WORDS = 3
MIN_JACCARD = 0.8
BANDS = 20
BAND_HASHES = 5


def shingles(words):
    """Distinct runs of ``SHINGLE_WORDS`` consecutive words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " "))
    return F.when(F.size(words) >= SHINGLE_WORDS, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def band_values(items: Column) -> Column:
    """One hash per band of the MinHash signature of an array of strings."""
    def least(seed: Column) -> Column:
        return F.array_min(F.transform(items, lambda s: F.xxhash64(s, seed)))

    places = F.sequence(F.lit(0), F.lit(BAND_HASHES - 1))
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.transform(places, lambda i: least(band * BAND_HASHES + i))),
    )


def near_duplicate_captions(posts: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Pairs of posts from different urls whose captions have Jaccard >= ``min_jaccard``."""
    checkpoint_root(posts.sparkSession)
    docs = (
        posts.select("url", "post_idx", caption_words(F.col("caption")).alias("words"))
        .where(F.size("words") >= MIN_WORDS)
        .select("url", "post_idx", F.array_sort(shingles(F.col("words"))).alias("shingles"))
        .withColumn("set_id", F.sha2(F.array_join("shingles", "\n"), 256))
        .checkpoint()
    )
    sets = docs.groupBy("set_id").agg(F.first("shingles").alias("shingles")).checkpoint()
    bands = sets.select("set_id", F.explode(band_values(F.col("shingles"))).alias("band"))
    candidates = (
        bands.select("band", F.col("set_id").alias("set_a"))
        .join(bands.select("band", F.col("set_id").alias("set_b")), "band")
        .where("set_a < set_b")
        .select("set_a", "set_b")
        .distinct()
    )
    shared = F.size(F.array_intersect("sa", "sb"))
    close = (
        candidates.join(sets.select(F.col("set_id").alias("set_a"), F.col("shingles").alias("sa")), "set_a")
        .join(sets.select(F.col("set_id").alias("set_b"), F.col("shingles").alias("sb")), "set_b")
        .select("set_a", "set_b", (shared / F.size(F.array_union("sa", "sb"))).alias("jaccard"))
        .where(F.col("jaccard") >= min_jaccard)
        .checkpoint()
    )
    # Both directions and each set with itself: every pair of posts then comes up in url order once.
    links = close.unionByName(close.select(F.col("set_b").alias("set_a"), F.col("set_a").alias("set_b"), "jaccard"))
    links = links.unionByName(sets.select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("jaccard")))

    def side(name: str) -> DataFrame:
        return docs.select(
            F.col("set_id").alias(f"set_{name}"), F.col("url").alias(f"url_{name}"), F.col("post_idx").alias(f"post_idx_{name}")
        )

    return (
        side("a").join(links, "set_a").join(side("b"), "set_b").where("url_a < url_b")
        .select("url_a", "post_idx_a", "url_b", "post_idx_b", "jaccard")
        .distinct()  # a page stored twice counts once
    )
