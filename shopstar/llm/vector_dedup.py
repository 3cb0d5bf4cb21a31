"""Near-duplicate vectors by tiled comparison in the order of their principal components.

Vectors are scaled to length one and turned so that leading dimensions hold most of
what they have.  Two vectors' cosine is then at most the product over the leading
dimensions plus the product of the lengths of what remains.  A tile of vectors is
multiplied with another over the leading dimensions first; the few pairs whose bound
reaches the threshold go on through twice as many dimensions at a time, until their
bound falls short or all dimensions are in.  Tiles are sorted by the first component,
and parts of two tiles that lie too far apart in it are not multiplied at all.

Small tables are compared tile by tile in full.  For larger ones, vectors are first
dealt into buckets by the sides of random planes on which they lie, in as many
independent ways as it takes to bring every similar pair together at least once, but
for a chance of ``MISS``; tiles are then cut within buckets.  How many planes pay off
follows from the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import acos, ceil, log, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.shipping import ship_with_udfs
from shopstar.llm.frames import staged
from shopstar.operators.baskets import connected_components
from shopstar.sources.tables import read_table

ship_with_udfs(__name__)

#: Vectors of a tile, and rows of a tile multiplied at a time.
TILE, STRIP = 4096, 512
#: Chance that a pair exactly at the threshold shares no bucket.
MISS = 1e-6
#: What sending a vector to one more bucket costs, in comparisons.
SENDING = 5_000
#: Rounding error that bounds in single precision may have.
SLACK = 1e-4


def bucket_plan(n: int, threshold: float) -> tuple[int, int]:
    """``(planes, ways)`` that compare ``n`` vectors at the least cost; 0 planes make one bucket."""
    same_side = 1 - acos(min(1.0, threshold)) / pi

    def ways(planes: int) -> int:
        met = same_side**planes
        return 1 if met == 1 else ceil(log(MISS) / log(1 - met))

    planes = min(range(31), key=lambda k: ways(k) * (n / 2 ** (k + 1) + SENDING))
    return planes, ways(planes)


def unit_rows(column: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors scaled to length one, as rows; shorter ones end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(lengths), dims))
    rows[np.arange(dims) < lengths[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small values stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """``(shares, axes)`` of all vectors' mean square along each axis, largest first.

    Only the ``dims`` x ``dims`` sums of products come to the driver.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            rows = unit_rows(batch["vector"], dims)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"row": np.arange(dims), "sums": list(total)})

    sums = vectors.select("vector").mapInArrow(products, "row long, sums array<double>")
    sums = sums.select("row", F.posexplode("sums").alias("at", "value")).groupBy("row", "at").agg(F.sum("value"))
    total = np.zeros((dims, dims))
    for row, at, value in sums.collect():
        total[row, at] = value
    shares, axes = np.linalg.eigh(total / np.trace(total))
    return shares[::-1], axes[:, ::-1]


def leading_dimensions(shares: np.ndarray, threshold: float) -> int:
    """Dimensions after which the bound of nearly every pair of unrelated vectors falls short."""
    spread = np.sqrt(np.cumsum(shares**2))
    enough = np.flatnonzero(1 - np.cumsum(shares) + 3 * spread <= threshold)
    return int(enough[0]) + 1 if len(enough) else len(shares)


def similar_pairs(a: np.ndarray, b: np.ndarray, lead: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` whose product reaches ``threshold``, both turned to the principal axes."""
    dims = a.shape[1]

    def bounding(rows: np.ndarray) -> np.ndarray:
        rest = np.linalg.norm(rows[:, lead:], axis=1)
        return np.column_stack([rows[:, :lead], rest]).astype(np.float32)

    left, right = bounding(a), bounding(b)
    i, j = np.nonzero(left @ right.T >= threshold - SLACK)
    if len(i) * dims > len(a) * len(b) * 4:  # so many that one full product is cheaper
        return np.nonzero(a @ b.T >= threshold)
    done, product = lead, np.einsum("ij,ij->i", a[i, :lead], b[j, :lead])
    while done < dims and len(i):
        more = min(2 * done, dims)
        product += np.einsum("ij,ij->i", a[i, done:more], b[j, done:more])
        rest = np.linalg.norm(a[i, more:], axis=1) * np.linalg.norm(b[j, more:], axis=1)
        reach = product + rest >= threshold - (SLACK if more < dims else 0)
        i, j, product, done = i[reach], j[reach], product[reach], more
    reach = product >= threshold
    return i[reach], j[reach]


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes with links ``a``-``b``, the smallest node that each can reach."""
    label = np.arange(n)
    ends = np.concatenate([a, b])
    order = np.argsort(ends, kind="stable")
    nodes, first = np.unique(ends[order], return_index=True)
    others = np.concatenate([b, a])[order]
    while len(nodes):
        least = np.minimum(label[nodes], np.minimum.reduceat(label[others], first))
        if (least == label[nodes]).all():
            break
        label[nodes] = least
        label = label[label]
    return label


def _tile_links(axes: np.ndarray, lead: int, threshold: float, planes: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Links between the two tiles of a group: ``id, links, root``, the root being another vector it reaches."""
    dims, reach = len(axes), (2 - 2 * threshold) ** 0.5 + SLACK

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows = unit_rows(table["vector"].combine_chunks(), dims) @ axes
        ids, copies, tile = (table[c].to_numpy() for c in ("id", "copies", "tile"))
        order = np.lexsort((ids, rows[:, 0]))
        one, other = order[tile[order] == table["lo"][0].as_py()], order[tile[order] == table["hi"][0].as_py()]
        same = table["lo"][0] == table["hi"][0]
        way = table["bucket"][0].as_py() >> 32
        links = np.zeros(len(ids), np.int64)
        edges = []
        for k in range(0, len(one), STRIP):
            strip = one[k : k + STRIP]
            near = np.searchsorted(rows[other, 0], [rows[strip[0], 0] - reach, rows[strip[-1], 0] + reach])
            facing = other[near[0] : near[1]]
            if same:  # earlier strips have met this one
                facing = other[max(k, near[0]) : near[1]]
            i, j = similar_pairs(rows[strip], rows[facing], lead, threshold)
            i, j = strip[i], facing[j]
            if same:
                place = np.empty(len(ids), np.int64)
                place[one] = np.arange(len(one))
                once = place[i] < place[j]
                i, j = i[once], j[once]
            if not len(i):
                continue
            root = smallest_reachable(len(ids), i, j)
            members = np.flatnonzero(root != np.arange(len(ids)))
            edges.append((members, root[members]))
            if way:  # pairs that share an earlier bucket were counted there
                linked, at = np.unique(np.concatenate([i, j]), return_inverse=True)
                codes = _codes(rows[linked], planes[:, :way])
                fresh = np.ones(len(i), bool)
                for code in codes.T:
                    fresh &= code[at[: len(i)]] != code[at[len(i) :]]
                i, j = i[fresh], j[fresh]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
        a, b = (np.concatenate(x) for x in zip(*edges)) if edges else (np.empty(0, np.int64),) * 2
        root = smallest_reachable(len(ids), a, b)
        found = np.unique(np.concatenate([a, b]))
        return pa.table({"id": ids[found], "links": links[found], "root": ids[root[found]]})

    return compare


def _codes(rows: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Each row's bucket in every way: the way's number, then the sides of its planes as bits."""
    dims, ways, bits = planes.shape
    sides = (rows @ planes.reshape(dims, -1) > 0).reshape(len(rows), ways, bits)
    return (np.arange(ways) << 32) + (sides << np.arange(bits)).sum(axis=2)


def _with_buckets(axes: np.ndarray, planes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _codes(unit_rows(batch["vector"], len(axes)) @ axes, planes)
            yield batch.append_column("buckets", pa.array(list(codes), pa.list_(pa.int64())))

    return run


def near_duplicate_vectors(
    table: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``threshold``.  ``n_links`` counts the others linked with a vector, equal ones
    included; ``component_id`` is the smallest id reachable over links.  Vectors that
    are null, empty, all zeros, or hold a null or a value that is not finite are linked
    with nothing.  Shorter vectors count as ending in zeros.  Ids are distinct
    integers.  Other columns are ignored, and an empty table gives no rows.
    """
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("vector", lambda x: x != 0))
    distinct = staged(
        usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors"
    )
    n, dims = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    shares, axes = principal_axes(distinct, dims)
    bits, ways = bucket_plan(n, threshold)
    planes = np.random.default_rng(20240229).standard_normal((dims, ways, bits))
    if bits:
        schema = distinct.withColumn("buckets", F.array(F.lit(0).cast("long"))).schema
        dealt = distinct.mapInArrow(_with_buckets(axes, planes), schema).withColumn("bucket", F.explode("buckets")).drop("buckets")
    else:
        dealt = distinct.withColumn("bucket", F.lit(0).cast("long"))
    tiles = dealt.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    # Every two tiles of a bucket meet in one group.
    facing = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    groups = dealt.join(tiles, "bucket").withColumn("tile", F.pmod(F.xxhash64("id", F.lit(7)), "tiles").cast("int"))
    groups = groups.withColumn("facing", facing).withColumns(
        {"lo": F.least("tile", "facing"), "hi": F.greatest("tile", "facing")}
    )
    found = staged(
        groups.select("bucket", "lo", "hi", "tile", "id", "copies", "vector").groupBy("bucket", "lo", "hi")
        .applyInArrow(_tile_links(axes, leading_dimensions(shares, threshold), threshold, planes), "id long, links long, root long"),
        "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    edges = staged(found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct(), "vector-edges")
    parts = connected_components(edges, "a", "b").select(F.col("node").alias("id"), "component")
    labelled = distinct.join(links, "id", "left").join(parts, "id", "left").select(
        "vector",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    linked = usable.join(labelled, "vector").select("vec_id", "links", "component")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; the smallest id of each stays."""
    found = near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
