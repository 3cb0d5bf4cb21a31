"""Alignment of two tokenizers over the same texts.

Both tokenizers' tokens cover a text's bytes from end to end.  Where a token of each
ends at the same byte, the text is cut; the tokens between two cuts form a group, in
which every token of one side is linked with every token of the other.

The cuts are the common values of two rising lists of token ends, found by galloping:
each end of the shorter list is looked for in the longer one from where the search
last stood, in steps that double until they pass it, and then by halving the last step.
Positions in both lists give the groups' token ranges.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import types
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.shipping import ship_with_udfs
from shopstar.llm.frames import documents, staged
from shopstar.llm.tokens import SPACED_WORDS, byte_ranks, tokenizer_file, tokenizer_kind

ship_with_udfs(__name__)

#: Words that a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Characters aligned at a time, unless one text has more.
CHARACTERS = 1_000_000
#: Token ends that are looked for from one place.
STRIDE = 32
#: Links of a group beyond which its repeated tokens are counted before they are linked.
MANY = 4096
#: Spaces beside which a token may cover more than one word and the space before it.
_UNEVEN = re.compile(r"\A | (?:\s|\Z)")
SPACE = "▁"


class TokenizerPair:
    """Ids of texts by a byte-level and by a sentence-piece tokenizer, given their files' contents.

    Unless spaces stand together, no token of either reaches over a space, so words are
    encoded by themselves and remembered.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        described = json.loads(byte_level)
        if tokenizer_kind(described) != "spaced":
            raise ValueError("not a byte-level tokenizer whose ids are in order of merging")
        ranks = byte_ranks(described)
        self.first = tiktoken.Encoding("byte-level", pat_str=SPACED_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.second.id_to_piece(i) for i in range(len(self.second))]
        #: The bytes of every piece.
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)
        ]
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in names)
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            sizes[i] = len(token)
        self.sizes = sizes, np.array([len(b) for b in self.bytes])
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.changed: set[str] = set()

    def _ids(self, texts: list[str]) -> Iterator[tuple[bytes, bytes, bool]]:
        """Each text's ids by both, and whether the pieces' bytes are not those of a space and the text."""
        for text, ids in zip(texts, self.second.encode(texts, num_threads=1)):
            spaced = " " + text
            changed = b"".join(map(self.bytes.__getitem__, ids)) != spaced.encode("utf-8", "surrogatepass")
            yield array("I", self.first.encode_ordinary(spaced)).tobytes(), array("I", ids).tobytes(), changed

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids as unsigned 32-bit integers; none for empty texts and those that a tokenizer changes."""
        split = [t.split(" ") if self.by_word and not _UNEVEN.search(t) else None for t in texts]
        if len(self.known[0]) > REMEMBERED:
            self.known, self.changed = ({}, {}), set()
        first, second = self.known
        fresh = list({word for words in split if words for word in words if word not in first})
        for word, (a, b, changed) in zip(fresh, self._ids(fresh)):
            first[word], second[word] = a, b
            if changed:
                self.changed.add(word)
        out: tuple[list[bytes], list[bytes]] = [], []
        for text, words in zip(texts, split):
            if words is None:
                a, b, changed = next(self._ids([text]))
            else:
                a, b = b"".join(map(first.__getitem__, words)), b"".join(map(second.__getitem__, words))
                changed = not self.changed.isdisjoint(words)
            out[0].append(b"" if changed or not text else a)
            out[1].append(b"" if changed or not text else b)
        return out


def tokenizer_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """This worker's pair, kept between tasks."""
    kept = vars(sys.modules.setdefault("_shopstar_aligned", types.ModuleType("_shopstar_aligned")))
    key = f"t{hash(byte_level)}{hash(pieces)}"
    if key not in kept:
        kept[key] = TokenizerPair(byte_level, pieces)
    return kept[key]


def galloped(ends: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each of the rising ``ends``, the first place in ``among`` that is not below it; the last ends are equal.

    Every ``STRIDE``-th end is looked for first; those after it start from where it was found.
    """
    if len(ends) > STRIDE:
        low = np.repeat(galloped(ends[::STRIDE], among), STRIDE)[: len(ends)]
    else:
        low = np.zeros(len(ends), np.int64)
    high, step, last = low, 1, len(among) - 1
    while (beyond := among[high] < ends).any():
        low = np.where(beyond, high + 1, low)
        high = np.where(beyond, np.minimum(high + step, last), high)
        step *= 2
    while (low < high).any():
        middle = (low + high) >> 1
        below = among[middle] < ends
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    return low


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before every byte at which tokens of both end."""
    if len(a_ends) > len(b_ends):
        return common_cuts(b_ends, a_ends)[::-1]
    if not len(a_ends):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = galloped(a_ends, b_ends)
    common = np.flatnonzero(b_ends[at] == a_ends)
    return common + 1, at[common] + 1


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of the batch, of ``CHARACTERS`` together at most unless one text has more."""
    start, size = 0, 0
    for i, n in enumerate(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()):
        if size + n > CHARACTERS and i > start:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def _lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values, kind))


def _aligned(byte_level: str, model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, model)
        for batch in batches:
            for part in _parts(batch):
                encoded = pair.encode([t or "" for t in part["text"].to_pylist()])
                counts = [np.array([len(x) // 4 for x in ids]) for ids in encoded]
                ids = [np.frombuffer(b"".join(x), "<u4") for x in encoded]
                # Texts end at the same byte on both sides, so those of a part can stand one after the other.
                cuts = common_cuts(*(np.cumsum(n[i]) for n, i in zip(pair.sizes, ids)))
                groups = np.diff(np.searchsorted(cuts[0], np.cumsum(counts[0]), "right"), prepend=0)
                starts = [np.repeat(np.cumsum(n) - n, groups) for n in counts]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "a_ids": _lists(counts[0], ids[0].astype(np.int32), pa.int32()),
                    "b_ids": _lists(counts[1], ids[1].astype(np.int32), pa.int32()),
                    "a_cuts": _lists(groups, cuts[0] - starts[0], pa.int32()),
                    "b_cuts": _lists(groups, cuts[1] - starts[1], pa.int32()),
                })

    return run


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Token ids of every text by both tokenizers, and where the groups end.

    Returns ``doc_id, a_ids, b_ids, a_cuts, b_cuts``: group ``k`` holds the tokens from
    place ``cuts[k - 1]`` (0 for the first) up to ``cuts[k]`` of each side.  ``byte_level``
    and ``pieces`` are the contents of a byte-level and of a sentence-piece tokenizer's
    file.  Both encode the text after one space, and names of special tokens are text.
    Null and empty texts have no tokens, nor have those that either tokenizer changes,
    so that its tokens' bytes are not the text's.  Repeated rows each give a row; an empty
    table gives none.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _aligned(byte_level, pieces),
        f"doc_id {kind}, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>",
    )


def _group_sizes(cuts: pa.ListArray) -> np.ndarray:
    """Tokens of every group, from the groups' ends within each text."""
    ends = cuts.flatten().to_numpy().astype(np.int64)
    counts = pc.list_value_length(cuts).to_numpy()
    before = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    return ends - before


def linked_ids(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(group, pair, times)`` of all links: ``n_a`` tokens of ``a`` with ``n_b`` of ``b`` in each group."""
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    links = n_a * n_b
    large = np.flatnonzero(links > MANY)
    links[large] = 0
    group = np.repeat(np.arange(len(links)), links)
    nth = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    pair = (a[first_a[group] + nth // n_b[group]].astype(np.int64) << 32) + b[first_b[group] + nth % n_b[group]]
    found = [(group, pair, np.ones(len(pair), np.int64))]
    for g in large.tolist():
        ids_a, times_a = np.unique(a[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
        pair = ((ids_a.astype(np.int64) << 32)[:, None] + ids_b).reshape(-1)
        found.append((np.full(len(pair), g), pair, np.outer(times_a, times_b).reshape(-1)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _digests(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, tokens: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; ``tokens`` counts both sides' of a text."""
    top = int(max(a.max(initial=0), b.max(initial=0))) + 1
    number = [str(i) for i in range(top)]
    written = [n + mark for mark in ",|;" for n in number]
    places = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.cumsum(n_a) - 1, np.cumsum(n_b) - 1
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[last_a], mark_b[last_b] = top, 2 * top
    places[np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)] = a + mark_a
    places[np.arange(len(b)) + np.repeat(last_a + 1, n_b)] = b + mark_b
    ends = np.cumsum(tokens)
    return [
        hashlib.sha256("".join(map(written.__getitem__, places[i:j].tolist()))[:-1].encode()).hexdigest() if j > i else ""
        for i, j in zip((ends - tokens).tolist(), ends.tolist())
    ]


def _linked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's links, as places in a list of the id pairs of its block; the block's first row holds the list."""
    for part in parts:
        a, b = (part[c].flatten().to_numpy() for c in ("a_ids", "b_ids"))
        tokens_a, tokens_b, groups = (pc.list_value_length(part[c]).to_numpy() for c in ("a_ids", "b_ids", "a_cuts"))
        n_a, n_b = _group_sizes(part["a_cuts"]), _group_sizes(part["b_cuts"])
        group, pair, times = linked_ids(a, b, n_a, n_b)
        pairs, at = np.unique(pair, return_inverse=True)
        text = np.repeat(np.arange(part.num_rows), groups)[group]
        held, which = np.unique(text * max(1, len(pairs)) + at, return_inverse=True)
        times = np.bincount(which, times, len(held)).astype(np.int64)
        text, at = np.divmod(held, max(1, len(pairs)))
        per_text = np.bincount(text, minlength=part.num_rows)
        rest = [None] * (part.num_rows - 1)
        yield pa.RecordBatch.from_pydict({
            "doc_id": part["doc_id"],
            "n_a": tokens_a.astype(np.int64),
            "n_b": tokens_b.astype(np.int64),
            "n_groups": groups.astype(np.int64),
            "groups_sha256": _digests(a, b, n_a, n_b, tokens_a + tokens_b),
            "block": np.full(part.num_rows, int.from_bytes(os.urandom(8), "little", signed=True)),
            "places": _lists(per_text, at, pa.int32()),
            "times": _lists(per_text, times, pa.int64()),
            "pairs": pa.array([pairs, *rest], pa.list_(pa.int64())),
            "texts": pa.array([np.bincount(at, minlength=len(pairs)), *rest], pa.list_(pa.int64())),
        })


def _counted(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over each text's links of what the corpus knows of their id pairs."""
    at = pairs["at"].to_numpy()
    count, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    count[at], best[at] = pairs["count"].to_numpy(), pairs["is_best"].to_numpy()
    texts = texts.combine_chunks()
    places, times = (texts[c].combine_chunks() for c in ("places", "times"))
    ends = np.cumsum(pc.list_value_length(places).to_numpy())
    places, times = places.flatten().to_numpy(), times.flatten().to_numpy()

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values)))[ends], prepend=0)

    names = ["doc_id", "n_a", "n_b", "n_groups"]
    return pa.table({
        **{c: texts[c] for c in names},
        "n_links": per_text(times),
        "n_best": per_text(times * best[places]),
        "count_sum": per_text(times * count[places]),
        "groups_sha256": texts["groups_sha256"],
    })


def link_statistics(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """One row per text: how the links of its :func:`aligned_tokens` compare with the corpus's.

    An id pair's count is the number of texts that hold it linked.  ``n_links`` counts
    the text's links, ``n_best`` those whose count is the highest of their first id,
    ties included, and ``count_sum`` adds up the links' counts.  ``groups_sha256`` is a
    digest of the groups' ids, empty without tokens.

    Texts are taken in blocks.  A block lists the pairs it holds, gets their counts by a
    join, and hands them to its texts, so no list of all pairs is ever in one place.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    align = _aligned(byte_level, pieces)
    linked = staged(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _linked(align(batches)),
            f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, block long, places array<int>, "
            "times array<long>, pairs array<long>, texts array<long>",
        ),
        "token-links",
    )
    listed = linked.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "texts")).alias("at", "held"))
    listed = listed.select("block", "at", F.col("held.pairs").alias("pair"), F.col("held.texts").alias("texts"))
    counts = staged(listed.groupBy("pair").agg(F.sum("texts").alias("count")), "pair-counts")
    counts = counts.withColumn("a_id", F.shiftright("pair", 32))
    best = counts.groupBy("a_id").agg(F.max("count").alias("best"))
    known = counts.join(best, "a_id").select("pair", "count", (F.col("count") == F.col("best")).cast("long").alias("is_best"))
    lists = listed.join(known, "pair").select(F.col("block").alias("list_of"), "at", "count", "is_best")
    return linked.drop("pairs", "texts").groupBy("block").cogroup(lists.groupBy("list_of")).applyInArrow(
        _counted,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer's tokens correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return link_statistics(documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json"), pieces)
