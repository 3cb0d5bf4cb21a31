"""Near-duplicate documents by b-bit MinHash.

1. Each document's set of 5-word shingles gives 128 minima.  Bands of whole
   minima become bucket keys; of each minimum only the low bits are kept, packed
   into a short signature.  Documents with equal sets go on as one.
2. Inside a bucket, similarity is estimated from the number of equal low-bit
   groups, corrected for chance agreement, and similar members are joined.  A
   bucket yields at most one edge per member, never its pairs.
3. The joined documents are compared on their full shingle sets, so every link
   is exact.  Connected links form the groups.

Large buckets and groups are cut into blocks, and blocks are compared two at a
time in separate tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.shipping import ship_with_udfs
from shopstar.llm.frames import documents, staged
from shopstar.operators.baskets import connected_components

ship_with_udfs(__name__)

WORDS = 5
HASHES = 128
LOW_BITS = 2
#: Chance that a pair exactly at the threshold shares no bucket.
MISS = 1e-6
#: Members of one bucket block, and shingles of one block of full sets.
BUCKET_BLOCK = 2_000
SHINGLE_BLOCK = 2_000_000

_random = np.random.default_rng(20240229)
_WORD_FACTORS = _random.integers(0, 2**64, WORDS, dtype=np.uint64) | np.uint64(1)
_HASH_FACTORS = _random.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_HASH_TERMS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's 5-word runs.

    Words are separated by ASCII white space, with A-Z lower-cased.  Fewer words
    than five form one shingle; a null or wordless text has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(WORDS, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        runs += _mixed(hashes[k : len(words) - n + 1 + k] * _WORD_FACTORS[k])
    return np.unique(_mixed(runs))


def minima(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each of the 128 hash functions over the set."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 512):
        hashed = values[i : i + 512, None] * _HASH_FACTORS + _HASH_TERMS
        np.minimum(low, (hashed ^ (hashed >> np.uint32(15))).min(axis=0), out=low)
    return low


def rows_per_band(similarity: float) -> int:
    """The most minima per band with which a pair at the threshold is missed at most ``MISS`` of the time."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (HASHES // r) <= MISS]
    return max(fits, default=1)


def band_keys(low: np.ndarray, rows: int) -> list[int]:
    return [
        xxhash.xxh3_64_intdigest(low[i : i + rows].tobytes(), seed=i) - 2**63
        for i in range(0, HASHES - rows + 1, rows)
    ]


def packed(low: np.ndarray) -> bytes:
    """The low two bits of each minimum, 32 minima to a 64-bit word."""
    places = np.uint64(LOW_BITS) * np.arange(32, dtype=np.uint64)
    bits = (low & np.uint32(2**LOW_BITS - 1)).astype(np.uint64).reshape(-1, 32) << places
    return np.bitwise_or.reduce(bits, axis=1).tobytes()


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates from packed signatures, corrected for equal bits by chance."""
    differ = one ^ others
    differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / HASHES
    chance = 2.0**-LOW_BITS
    return (equal - chance) / (1 - chance)


def least_estimate(similarity: float) -> float:
    """Six standard deviations below the threshold, so true links pass."""
    chance = 2.0**-LOW_BITS
    equal = similarity + (1 - similarity) * chance
    return similarity - 6 * (equal * (1 - equal) / HASHES) ** 0.5 / (1 - chance)


def _signatures(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"doc_id": batch["doc_id"], "n_shingles": [], "set_key": [], "bands": [], "bits": []}
            for text in batch["text"]:
                grams = shingles(text.as_py())
                low = minima(grams)
                out["n_shingles"].append(len(grams))
                out["set_key"].append(xxhash.xxh3_128_digest(grams.tobytes()))
                out["bands"].append(band_keys(low, rows) if len(grams) else [])
                out["bits"].append(packed(low))
            yield pa.RecordBatch.from_pydict(out)

    return run


def _grouped(columns: list[str], link: Callable[[list[pa.Array]], list[tuple[int, int]]]):
    """Apply ``link`` to each run of rows with equal ``columns`` in sorted partitions; yield its edges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finished(table: pa.Table, stops: np.ndarray) -> Iterator[pa.RecordBatch]:
            rest = [table[c].combine_chunks() for c in table.column_names if c not in columns]
            edges = [e for a, b in zip(stops[:-1], stops[1:]) if b - a > 1 for e in link([c[a:b] for c in rest])]
            if edges:
                a, b = zip(*edges)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            same = all(batch[c][0] == batch[c][-1] == held[0][c][-1] for c in columns)
            if same:
                continue
            table = pa.Table.from_batches(held)
            keys = [table[c].to_numpy() for c in columns]
            new = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
            yield from finished(table, np.concatenate(([0], new)))
            held = table.slice(int(new[-1])).combine_chunks().to_batches()
        if held:
            table = pa.Table.from_batches(held)
            keys = [table[c].to_numpy() for c in columns]
            new = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
            yield from finished(table, np.concatenate(([0], new, [table.num_rows])))

    return run


def _connect(ids: np.ndarray, similar_to: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges from each member to the first of its connected part; ``similar_to(i, rest)`` masks ``rest``."""
    edges, rest = [], np.argsort(ids, kind="stable")
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        front = [first]
        while front and len(rest):
            near = similar_to(front.pop(), rest)
            found, rest = rest[near], rest[~near]
            edges += [(int(ids[first]), int(ids[i])) for i in found]
            front += found.tolist()
    return edges


def _estimated_links(least: float) -> Callable[[list[pa.Array]], list[tuple[int, int]]]:
    def link(columns: list[pa.Array]) -> list[tuple[int, int]]:
        ids = columns[0].to_numpy()
        bits = np.frombuffer(b"".join(columns[1].to_pylist()), np.uint64).reshape(len(ids), -1)
        return _connect(ids, lambda i, rest: estimated_similarity(bits[i], bits[rest]) >= least)

    return link


def _exact_links(percent: int) -> Callable[[list[pa.Array]], list[tuple[int, int]]]:
    def link(columns: list[pa.Array]) -> list[tuple[int, int]]:
        ids = columns[0].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in columns[1].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(ids)), sizes)
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(codes, kind="stable")
        holders = owners[order]  # the members that hold each shingle, one run per shingle
        first = np.searchsorted(codes[order], np.arange(codes.max() + 2))
        at = np.concatenate(([0], np.cumsum(sizes)))

        def similar(i: int, rest: np.ndarray) -> np.ndarray:
            mine = codes[at[i] : at[i + 1]]
            lengths = first[mine + 1] - first[mine]
            places = np.repeat(first[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared = np.bincount(holders[places], minlength=len(ids))[rest]
            return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

        return _connect(ids, similar)

    return link


def _blocked(members: DataFrame, key: str, weight: str, block: int) -> DataFrame:
    """Give members their ``lo, hi`` block pairs; a group of ``weight`` up to ``block`` is one pair.

    Every two members of a group meet in at least one pair.
    """
    blocks = F.ceil(F.col(weight) / block).cast("int")
    mine = F.pmod(F.xxhash64("id", F.lit(7)), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(mine, j).alias("lo"), F.greatest(mine, j).alias("hi"))
    )
    return members.withColumn("pair", F.explode(pairs)).withColumns({"lo": F.col("pair.lo"), "hi": F.col("pair.hi")}).drop("pair", weight)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            grams = [shingles(t.as_py()).tobytes() for t in part["text"]]
            yield pa.RecordBatch.from_pydict({"component": part["component"], "weight": part["weight"], "id": part["id"], "grams": grams})


def near_duplicates(
    docs: DataFrame, similarity_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their shingle sets have a Jaccard similarity of at
    least ``similarity_percent``; ``component_id`` is the smallest id reachable over
    links.  Null and wordless texts have no shingles and are linked with nothing.
    Ids are distinct integers.  Other columns are ignored.
    """
    similarity = similarity_percent / 100
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = staged(
        docs.mapInArrow(
            _signatures(rows_per_band(similarity)),
            "doc_id long, n_shingles long, set_key binary, bands array<long>, bits binary",
        ),
        "minhash-signatures",
    )
    filled = signed.where("n_shingles > 0")
    sets = staged(
        filled.groupBy("set_key").agg(F.min("doc_id").alias("id")), "distinct-shingle-sets"
    )
    unique = filled.join(sets.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    banded = unique.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("weight")).where("weight > 1")
    members = _blocked(banded.join(crowded, "bucket"), "bucket", "weight", BUCKET_BLOCK)
    bits = unique.select(F.col("doc_id").alias("id"), "bits")
    likely = (
        members.join(bits, "id")
        .select("bucket", "lo", "hi", "id", "bits")
        .repartition("bucket", "lo", "hi")
        .sortWithinPartitions("bucket", "lo", "hi")
        .mapInArrow(_grouped(["bucket", "lo", "hi"], _estimated_links(least_estimate(similarity))), "a long, b long")
        .distinct()
    )
    rough = connected_components(staged(likely, "likely-links"), "a", "b")
    sizes = unique.select(F.col("doc_id").alias("node"), "n_shingles")
    rough = rough.join(sizes, "node")
    weights = rough.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    rough = staged(rough.join(weights, "component").select(F.col("node").alias("doc_id"), "component", "weight"), "likely-groups")
    full = docs.join(rough, "doc_id").select("component", "weight", F.col("doc_id").alias("id"), "text").mapInArrow(
        _sets, "component long, weight long, id long, grams binary"
    )
    links = (
        _blocked(full, "component", "weight", SHINGLE_BLOCK)
        .select("component", "lo", "hi", "id", "grams")
        .repartition("component", "lo", "hi")
        .sortWithinPartitions("component", "lo", "hi")
        .mapInArrow(_grouped(["component", "lo", "hi"], _exact_links(similarity_percent)), "a long, b long")
        .distinct()
    )
    linked = connected_components(staged(links, "exact-links"), "a", "b").select(F.col("node").alias("id"), "component")
    labelled = sets.join(linked, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return signed.join(labelled, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles agree to 85% or more; the smallest id of each stays."""
    return near_duplicates(documents(spark, base_dir), 85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
