"""Best-fit packing of token sequences, planned on the histogram of lengths.

The plan needs only how many pieces there are of each length: pieces go, longest
first, where the least room is left that still holds them.  All pieces of one
length are placed together, so the plan is a short list of runs, whatever the
number of documents.  Each piece then takes the slot of its rank among the pieces
of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions.shipping import ship_with_udfs
from shopstar.llm.frames import documents, staged
from shopstar.llm.tokens import encoder, tokenizer_file

ship_with_udfs(__name__)

#: Documents encoded at a time.
STEP = 600
RUN = "run_length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token ids of every text, cut to fit: ``doc_id, piece, start, length, ids``.

    A document is its ids and ``end_id``.  Longer ones are cut into pieces of
    ``capacity``, of which the first takes what is left over.  A null text is
    empty and gives one piece holding only ``end_id``.  ``ids`` are little-endian
    unsigned 32-bit integers; ``tokenizer`` is the content of a tokenizer file.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for i in range(0, batch.num_rows, STEP):
                part = batch.slice(i, STEP)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    rows += [(doc_id, n, a, b - a, ids[4 * a : 4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                names = ("doc_id", "piece", "start", "length", "ids")
                types = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def best_fit_runs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for every piece, as runs of ranks; see ``RUN`` for the fields.

    The number of runs depends on the number of distinct lengths alone.
    """
    runs: list[tuple[int, int, int, int, int, int]] = []
    room: list[tuple[int, int, int]] = []  # sorted (room left, first sequence, sequences)
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(room, (length, 0, 0))
            if at < len(room):
                free, first, count = room.pop(at)
            else:
                free, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            each = min(free // length, left)
            full = min(count, left // each)
            runs.append((length, rank, rank + full * each - 1, each, first, capacity - free))
            rank, left = rank + full * each, left - full * each
            if free > each * length:
                insort(room, (free - each * length, first, full))
            if count > full:
                insort(room, (free, first + full, count - full))
    return runs


def best_fit_packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of ``capacity``.

    Needs a column ``length`` of 1 to ``capacity``; other columns pass through.
    Offsets leave no gaps.  Repeated rows each get a slot of their own.
    """
    rows = staged(
        pieces.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "pieces"
    )
    counts = rows.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per length, at most ``capacity`` of them.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = rows.sparkSession.createDataFrame(best_fit_runs(histogram, capacity), RUN)
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row"))
    ranked = rows.withColumn("_nth", nth).join(before, ["length", "_part"]).withColumn(
        "_rank", F.col("_before") + F.col("_nth") - 1
    )
    mine = (F.col("length") == F.col("run_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank"))
    nth_of_run = F.col("_rank") - F.col("first_rank")
    return ranked.join(F.broadcast(runs), mine).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth_of_run / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth_of_run % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, base_dir: str, capacity: int = 2048) -> DataFrame:
    """Every document's pieces, their place in training sequences and a checksum of their ids."""
    pieces = token_pieces(documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json"), capacity)
    return best_fit_packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
