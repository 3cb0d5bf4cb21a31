"""Token ids in files that spend only as many bits on an id as the vocabulary needs.

A file holds the ids of a range of documents, in ascending id order:

* blocks of 8,192 ids, each packed to ``bits`` bits per id, low bits first;
* the byte offset of every block, the document ids and each document's first
  position, as little-endian 64-bit integers;
* a 40-byte footer: magic, bits, number of ids, of blocks and of documents.

A block starts at a whole byte, so numpy unpacks it at once and any stretch of
ids is read without the rest of the file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions.shipping import ship_with_udfs
from shopstar.llm.frames import documents, staged
from shopstar.llm.tokens import encoder, tokenizer_file
from shopstar.session import new_run_dir

ship_with_udfs(__name__)

BLOCK = 8192
MAGIC = int.from_bytes(b"TOKBITS1", "little")
STEP = 600
#: Stands for a missing document id in the file.
NO_ID = -(2**63)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, padded to a whole byte."""
    if bits % 8 == 0:  # whole bytes can be taken as they are
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(spread.reshape(-1), bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    packed = np.frombuffer(data, np.uint8)
    if bits % 8 == 0:
        narrow = packed.reshape(count, bits // 8)
    else:
        spread = np.unpackbits(packed, count=count * bits, bitorder="little").reshape(count, bits)
        narrow = np.packbits(spread, axis=1, bitorder="little")
    out = np.zeros((count, 4), np.uint8)
    out[:, : narrow.shape[1]] = narrow
    return out.reshape(-1).view("<u4")


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` and the path within it."""
    for name in ("s3a://", "s3n://"):  # what Hadoop calls this kind of storage
        path = path.replace(name, "s3://", 1) if path.startswith(name) else path
    try:
        return fs.FileSystem.from_uri(path)
    except pa.ArrowInvalid as unknown:
        raise ValueError(f"token files cannot be kept at {path}") from unknown


class TokenFile:
    """Random access to one file: ``ids(start, stop)`` reads only the blocks it needs."""

    def __init__(self, path: str):
        store, inner = storage(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        magic, self.bits, self.n_ids, n_blocks, n_docs = np.frombuffer(self.file.read_at(40, size - 40), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        index = np.frombuffer(self.file.read_at(8 * (n_blocks + 2 * n_docs), size - 40 - 8 * (n_blocks + 2 * n_docs)), "<i8")
        self.blocks, self.doc_ids, self.starts = np.split(index, [n_blocks, n_blocks + n_docs])

    def ids(self, start: int, stop: int) -> np.ndarray:
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK
        count = min(self.n_ids, (last + 1) * BLOCK) - first * BLOCK
        data = self.file.read_at(-(-count * self.bits // 8), int(self.blocks[first]))
        return unpack_ids(data, self.bits, count)[start - first * BLOCK : stop - first * BLOCK]

    def documents(self, step: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(doc_id, start, ids)`` of every document, reading about ``step`` ids at a time."""
        bounds = np.append(self.starts, self.n_ids)
        i = 0
        while i < len(self.doc_ids):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + step, side="right")) - 1)
            ids = self.ids(int(bounds[i]), int(bounds[j]))
            for k in range(i, j):
                yield int(self.doc_ids[k]), int(bounds[k]), ids[bounds[k] - bounds[i] : bounds[k + 1] - bounds[i]]
            i = j


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write all texts' ids under ``folder``; return ``path, part, n_ids`` of each file.

    Files follow ascending document ids by ``part``.  A null text is empty, and
    every document ends with ``end_id``.  Each task attempt writes a file of its
    own name, and only those of completed attempts are in the result, so lost
    executors leave no wrong data.  ``folder`` is one that all executors reach.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        bits = (encode.vocabulary - 1).bit_length()
        store, inner = storage(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        blocks, doc_ids, starts, done, written = [], [], [], 0, 0
        waiting = b""
        part = None
        with store.open_output_stream(f"{inner}/{name}") as out:
            def put(last: bool) -> None:
                nonlocal waiting, written
                ready = len(waiting) if last else len(waiting) // (4 * BLOCK) * 4 * BLOCK
                for i in range(0, ready, 4 * BLOCK):
                    data = pack_ids(np.frombuffer(waiting[i : min(i + 4 * BLOCK, ready)], "<u4"), bits)
                    blocks.append(written)
                    written += len(data)
                    out.write(data)
                waiting = waiting[ready:]

            for batch in batches:
                for i in range(0, batch.num_rows, STEP):
                    some = batch.slice(i, STEP)
                    part = some["part"][0].as_py()
                    ended = [ids + end_id.to_bytes(4, "little") for ids in encode.encode(some["text"].to_pylist())]
                    for doc_id, ids in zip(some["doc_id"].to_pylist(), ended):
                        doc_ids.append(NO_ID if doc_id is None else doc_id)
                        starts.append(done)
                        done += len(ids) // 4
                    waiting += b"".join(ended)
                    put(last=False)
            put(last=True)
            out.write(np.array([*blocks, *doc_ids, *starts], "<i8").tobytes())
            out.write(np.array([MAGIC, bits, done, len(blocks), len(doc_ids)], "<i8").tobytes())
        if doc_ids:
            yield pa.RecordBatch.from_pydict(
                {"path": [f"{folder}/{name}"], "part": pa.array([part], pa.int32()), "n_ids": [done]}
            )

    store, inner = storage(folder)
    store.create_dir(inner, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    return staged(ordered.mapInArrow(write, "path string, part int, n_ids long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids of all documents before it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["first"].to_pylist()):
                rows, held = [], 0
                for doc_id, start, ids in TokenFile(path).documents():
                    rows.append((None if doc_id == NO_ID else doc_id, first + start, ids.tobytes()))
                    held += len(ids)
                    if held >= 1 << 20:
                        yield table(rows)
                        rows, held = [], 0
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    placed = files.withColumn("first", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    return placed.select("path", "first").repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, ids binary"
    )


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as token files and read back, with a checksum of each one's ids."""
    folder = new_run_dir(spark, "token-files")
    files = write_token_files(documents(spark, base_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
