"""Benchmark passages inside training documents, found by winnowing.

The smallest k-gram hash of every run of consecutive k-grams is kept as a
fingerprint.  With 5-word grams and runs of 6, any shared span of 10 words
leaves a common fingerprint, so joining fingerprints misses no such span.
Documents that share one are then compared window by window, which extends the
hits to their full length and drops chance matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.frames import documents, fold_ascii, let, staged
from shopstar.sources.tables import read_table

SPAN = 10
GRAM = 5
#: White space and punctuation of ASCII once A-Z are lower-cased; all else is part of a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(fold_ascii(text), SEPARATORS), "")


def _starts(words: Column, length: int) -> Column:
    """1-based starts of the runs of ``length`` words; none when there are fewer words."""
    last = F.size(words) - (length - 1)
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def fingerprints(words: Column, span: int = SPAN, gram: int = GRAM) -> Column:
    """The distinct window minima of the k-gram hashes of ``words``."""
    run = span - gram + 1
    return let(
        words,
        lambda w: let(
            F.transform(_starts(w, gram), lambda i: F.xxhash64(F.slice(w, i, gram))),
            lambda h: F.array_distinct(F.transform(_starts(h, run), lambda i: F.array_min(F.slice(h, i, run)))),
        ),
    )


def _windows(words: Column, length: int) -> Column:
    """96 bits of hash for every run of ``length`` words, in order."""
    def key(w: Column, i: Column) -> Column:
        run = F.slice(w, i, length)
        return F.struct(F.xxhash64(run).alias("h1"), F.hash(F.lit(length), run).alias("h2"))

    return let(words, lambda w: F.transform(_starts(w, length), lambda i: key(w, i)))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items``.

    A window is ``span`` consecutive words of a benchmark item, or the whole item
    when it is shorter.  ``n_hit`` counts the document's words inside any
    occurrence of a window; ``items`` lists the items with such windows, sorted
    as strings.  Null and wordless texts have no words and no hits, and items
    without words match nothing.  Documents need distinct ids; other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    items = staged(items.where(F.size("words") > 0), "benchmark-words")
    short = items.where(F.size("words") < span).select(F.size("words").alias("n")).distinct()
    lengths = sorted(r["n"] for r in short.collect())  # at most span - 1 values

    marks = items.where(F.size("words") >= span).select(F.explode(fingerprints(F.col("words"), span)).alias("mark"))
    marks = staged(marks.distinct(), "benchmark-fingerprints")
    suspects = (
        docs.select("doc_id", F.explode(fingerprints(words_of(F.col("text")), span)).alias("mark"))
        .join(marks, "mark", "left_semi")
        .select("doc_id")
        .distinct()
    )
    suspects = staged(suspects, "suspect-documents")

    def occurrences(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
        whole = F.size("words") >= span if length == span else F.size("words") == length
        keys = items.where(whole).select("item_id", F.explode(_windows(F.col("words"), length)).alias("key"))
        keys = staged(keys.select("item_id", "key.*").distinct(), "benchmark-windows")
        found = (
            texts.select("doc_id", F.posexplode(_windows(words_of(F.col("text")), length)).alias("start", "key"))
            .select("doc_id", "start", "key.*")
            .join(keys.select("h1", "h2").distinct(), ["h1", "h2"])
            .withColumn("stop", F.col("start") + length)
        )
        found = staged(found, "window-hits")
        named = found.select("doc_id", "h1", "h2").distinct().join(keys, ["h1", "h2"]).select("doc_id", "item_id")
        return found.select("doc_id", "start", "stop"), named

    parts = [occurrences(docs.join(suspects, "doc_id", "left_semi"), span)]
    # A shorter item can fall between fingerprints, so its length is compared in full.
    parts += [occurrences(docs, n) for n in lengths]
    spans, named = (reduce(DataFrame.unionByName, x) for x in zip(*parts))
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(s["stop"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"),
            F.greatest(s["stop"], seen["end"]).alias("end"),
        ),
        lambda seen: seen["n"],
    )
    hit = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans")).select(
        "doc_id", covered.cast("long").alias("n_hit")
    )
    listed = named.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (
        docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
        .join(hit.join(listed, "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words repeat benchmark items, and a digest of those items."""
    found = contaminated_documents(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
