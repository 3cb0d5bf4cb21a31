"""Secrets in texts: known patterns, and strings that pass for random.

Three patterns find assigned secrets, access keys and long hexadecimal strings.
Every other long unbroken string with letters and digits goes through a battery
of tests against uniform draws from the alphabet of its likely encoding: evenness
of the symbol counts, runs above and below the middle, and serial correlation.
Strings that false-discovery control finds structured, among those of similar
length in the whole collection, are dropped; the rest are reported as random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.frames import documents, let, staged

#: Kinds in the order that breaks ties between spans with the same start.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "random": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}",
}
ASSIGNED = 8
#: Encodings, narrowest first: name, pattern and symbols in the usual order.
ENCODINGS = [
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("HEX", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base62", "^[0-9A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", "^[0-9A-Za-z+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "^", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_+/"),
]
#: Expected share of random strings among those dropped as structured.
FALSE_DISCOVERIES = 0.05
BINS_PER_DECADE = 10
MATCHES = "array<struct<rank:int,nth:int,gap:int,match:string>>"


def pattern_matches(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, start, stop, match``: leftmost matches that do not overlap others of their kind.

    Positions count code points from 0; ``stop`` is exclusive.
    """
    text = F.col("text")

    def found(rank: int, pattern: str) -> Column:
        # The stretches between matches give the positions that the matches lack.
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
        rows = F.transform(
            pairs,
            lambda p, i: F.struct(
                F.lit(rank).alias("rank"), i.alias("nth"), F.char_length(p["gap"]).alias("gap"), p["match"].alias("match")
            ),
        )
        return F.when(text.rlike(pattern), rows).otherwise(F.array().cast(MATCHES))

    every = F.concat(*(found(i, p) for i, p in enumerate(PATTERNS.values())))
    rows = docs.where(text.isNotNull()).select("doc_id", F.explode(every).alias("m")).select("doc_id", "m.*")
    rows = rows.where(F.col("match").isNotNull())
    upto = Window.partitionBy("doc_id", "rank").orderBy("nth")
    length = F.char_length("match")
    stop = F.sum(F.col("gap") + length).over(upto)
    kinds = F.array(*map(F.lit, PATTERNS))
    rows = rows.select("doc_id", kinds[F.col("rank")].alias("kind"), "rank", (stop - length).alias("start"), stop.alias("stop"), "match")
    assigned = F.char_length(F.regexp_extract("match", PATTERNS["assign"], 2)) >= ASSIGNED
    lettered = F.col("match").rlike("[A-Za-z]")
    return rows.where(F.when(F.col("kind") == "assign", assigned).when(F.col("kind") == "random", lettered).otherwise(True))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about three decimals."""
    return 1 / (1 + F.exp(F.least(F.greatest(1.5976 * z + 0.07056 * z * z * z, F.lit(-500.0)), F.lit(500.0))))


def randomness(match: Column) -> Column:
    """Combined chance, under uniform draws from the string's encoding, of a string as uneven as this one."""
    body = F.rtrim(match, F.lit("="))
    alphabet = F.lit(ENCODINGS[-1][2])
    for _, pattern, symbols in reversed(ENCODINGS[:-1]):
        alphabet = F.when(body.rlike(pattern), F.lit(symbols)).otherwise(alphabet)

    def battery(t: Column) -> Column:
        places, k = t["places"], F.size(F.split(t["alphabet"], "")).cast("double")
        n = F.size(places).cast("double")
        squares = F.aggregate(
            F.array_distinct(places), F.lit(0.0),
            lambda total, p: total + F.pow(F.size(places) - F.size(F.array_remove(places, p)), F.lit(2)),
        )
        uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
        middle = (k - 1) / 2
        pairs = F.arrays_zip(F.slice(places, 1, F.size(places) - 1).alias("a"), F.slice(places, 2, F.size(places)).alias("b"))
        high = F.size(F.filter(places, lambda p: p > middle)).cast("double")
        turns = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
        mean = 2 * high * (n - high) / n
        spread = F.greatest(F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(0.0))), F.lit(0.5))
        products = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - middle) * (p["b"] - middle))
        serial = products / F.sqrt(n - 1) / ((k * k - 1) / 12)
        tails = [
            _upper_tail(uneven),
            F.least(F.lit(1.0), 2 * _upper_tail(F.abs(turns - mean) / spread)),
            F.least(F.lit(1.0), 2 * _upper_tail(F.abs(serial))),
        ]
        return -sum(F.log(F.greatest(p, F.lit(1e-100))) for p in tails)

    places = F.transform(F.split(body, ""), lambda c: F.instr(alphabet, c) - 1)
    half = let(F.struct(places.alias("places"), alphabet.alias("alphabet")), battery)
    # Fisher's method: twice ``half`` is chi-squared with six degrees of freedom.
    return let(half, lambda h: F.exp(-h) * (1 + h + h * h / 2))


def random_strings(candidates: DataFrame) -> DataFrame:
    """Rows of ``candidates`` (with ``match``) that are not found structured among strings of similar length."""
    tested = candidates.withColumns(
        {"chance": F.greatest(randomness(F.col("match")), F.lit(1e-99)), "size_class": F.floor(F.log2(F.char_length("match"))).cast("int")}
    ).withColumn("bin", F.floor(-F.log10(F.least("chance", F.lit(1.0))) * BINS_PER_DECADE).cast("int"))
    tested = staged(tested, "tested-strings")
    # Benjamini-Hochberg on bins: the counts are few, however many strings there are.
    counts = tested.groupBy("size_class", "bin").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("size_class")
    ranked = counts.withColumns(
        {"as_extreme": F.sum("n").over(whole.orderBy(F.desc("bin"))), "all": F.sum("n").over(whole)}
    )
    edge = F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_DECADE)
    limits = ranked.where(edge <= FALSE_DISCOVERIES * F.col("as_extreme") / F.col("all"))
    limits = limits.groupBy("size_class").agg(F.min("bin").alias("structured_from"))
    # One row per power of two of string length.
    return tested.join(F.broadcast(limits), "size_class", "left").where(
        F.col("bin") < F.coalesce("structured_from", F.lit(10**6))
    ).drop("size_class", "bin", "structured_from")


def found_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, spans``, an array of ``start, rank, kind, stop`` in that order.

    Random strings are added only where no pattern matched.  Null and empty texts
    have no spans.  Documents need distinct ids; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    matches = staged(pattern_matches(docs), "secret-matches")
    spans = matches.where("kind <> 'random'").unionByName(
        random_strings(matches.where("kind = 'random'")).select(matches.columns)
    )
    span = F.struct(F.col("start").cast("long").alias("start"), "rank", "kind", F.col("stop").cast("long").alias("stop"))
    grouped = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    alone = F.filter(
        "spans",
        lambda s: (s["kind"] != "random")
        | ~F.exists("spans", lambda b: (b["kind"] != "random") & (b["start"] < s["stop"]) & (s["start"] < b["stop"])),
    )
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,stop:bigint>>")
    return docs.select("doc_id").join(grouped.select("doc_id", alone.alias("spans")), "doc_id", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans")
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the number of secrets of each pattern and the places of all of them."""
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found_secrets(documents(spark, base_dir)).select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(places(known).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
        number("random"),
    )
