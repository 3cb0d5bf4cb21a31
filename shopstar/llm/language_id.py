"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams (1 to 4 characters)
that occur in both: a blended-spectrum presence kernel.  A few labelled texts per
language serve as Nystrom landmarks.  One-versus-rest kernel ridge regression is
fitted on their span, so scoring a text is one row of two matrix products.  Long
texts are scored in pieces, since every n-gram occurs somewhere in a long enough text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions.shipping import ship_with_udfs
from shopstar.llm.frames import documents, staged

ship_with_udfs(__name__)

LONGEST = 4
BUCKETS = 8192
#: Most characters scored at once.
PIECE = 4000
#: Labelled texts per language that the classifier learns from, and those among them that are landmarks.
TRAINING_TEXTS = 500
LANDMARKS = 32
RIDGE = 1e-2
UNKNOWN = "und"
STEP = 200


def spectrum(text: str) -> np.ndarray:
    """Presence of the text's hashed n-grams; a run of ASCII non-letters counts as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    codes = codes[keep]
    present = np.zeros(BUCKETS, bool)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(min(LONGEST, len(codes))):
        grams = grams[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
        present[((grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(19)] = True
    return present


def pieces(text: str) -> list[str]:
    """The text in as few equal pieces as ``PIECE`` allows."""
    size = -(-len(text) // max(1, -(-len(text) // PIECE)))
    return [text[i : i + size] for i in range(0, len(text), size)]


def _lettered(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.maximum(left.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(right.sum(axis=1), 1))
    return (left @ right.T) / norms


def _mean_kernel(text: str, landmarks: np.ndarray) -> np.ndarray:
    """Likeness of the whole text to each landmark, as a mean over its pieces.

    Outputs are linear in it, so a text is learned as it is scored.
    """
    total = np.zeros(len(landmarks))
    parts = pieces(text)
    for some in batched(parts, STEP):
        total += _kernel(np.array([spectrum(p) for p in some], np.float32), landmarks).sum(axis=0)
    return total / len(parts)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # packed presence bits, one row per landmark
    weights: np.ndarray

    def scores(self, texts: list[str], landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text, each language's share of the positive one-versus-rest outputs, and the likeness.

        The likeness is the highest output, as a mean over the pieces.  It is about 1 for
        texts in a known language, however many there are; few n-grams can only
        reach a low output, so theirs is raised in proportion.
        """
        total, likeness = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        usual = landmarks.sum(axis=1).mean()
        cut = [pieces(t) for t in texts]
        for some in batched(((i, piece) for i, parts in enumerate(cut) for piece in parts), STEP):
            owners = [i for i, _ in some]
            present = np.array([spectrum(piece) for _, piece in some], np.float32)
            out = np.maximum(_kernel(present, landmarks) @ self.weights, 1e-9)
            reach = np.sqrt(np.clip(present.sum(axis=1) / usual, 1 / BUCKETS, 1))
            np.add.at(total, owners, out)
            np.add.at(likeness, owners, out.max(axis=1) / reach)
        return total / total.sum(axis=1, keepdims=True), likeness / [len(parts) for parts in cut]


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Learn from ``text, lang`` rows, of which ``TRAINING_TEXTS`` per language are used, each as a whole.

    Rows without a language or a letter teach nothing, and repeated rows count once.  The
    choice follows a hash of the text, so it does not depend on the order or the partitions
    of the rows.  A landmark is one piece with letters of its text, the first for one text,
    the second for the next and so on.
    """
    usable = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy("pick")
    chosen = (
        usable.select("lang", F.xxhash64("text").alias("pick"))
        .distinct()
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= TRAINING_TEXTS)
    )
    sample = staged(
        usable.select("lang", "text", F.xxhash64("text").alias("pick"))
        .join(F.broadcast(chosen), ["lang", "pick"])  # TRAINING_TEXTS hashes per language
        .dropDuplicates(["lang", "pick"])
        .select("lang", "nth", "text"),
        "language-sample",
    )

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = [list(filter(_lettered, pieces(t))) or [t] for t in batch["text"].to_pylist()]
            chosen = [parts[n % len(parts)] for n, parts in zip(batch["nth"].to_pylist(), lettered)]
            rows = [np.packbits(spectrum(t)).tobytes() for t in chosen]
            yield pa.RecordBatch.from_pydict({"lang": batch["lang"], "nth": batch["nth"], "bits": rows})

    marks = sample.where(F.col("nth") <= LANDMARKS).mapInArrow(bits, "lang string, nth int, bits binary")
    marks = marks.toPandas().sort_values(["lang", "nth"])  # LANDMARKS rows of one kilobyte per language
    languages = sorted(marks["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS // 8), np.uint8), np.zeros((0, 0)))
    packed = np.frombuffer(b"".join(marks["bits"]), np.uint8).reshape(len(marks), -1)

    def likenesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = np.unpackbits(packed, axis=1).astype(np.float32)
        for batch in batches:
            rows = [_mean_kernel(t, landmarks).tolist() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "lang": batch["lang"], "nth": batch["nth"], "likeness": pa.array(rows, pa.list_(pa.float64()))
            })

    learned = sample.mapInArrow(likenesses, "lang string, nth int, likeness array<double>").toPandas()
    learned = learned.sort_values(["lang", "nth"])  # TRAINING_TEXTS rows per language, a number for each landmark
    present = np.unpackbits(packed, axis=1).astype(np.float32)
    values, vectors = np.linalg.eigh(_kernel(present, present).astype(float))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = np.array(learned["likeness"].tolist()) @ root
    truth = (learned["lang"].to_numpy()[:, None] == np.array(languages)).astype(float)
    balance = 1 / truth.sum(axis=0)[truth.argmax(axis=1)][:, None]
    gram = mapped.T @ (mapped * balance) + RIDGE * np.eye(mapped.shape[1]) / len(languages)
    weights = root @ np.linalg.solve(gram, mapped.T @ (truth * balance))
    return LanguageModel(languages, packed, weights.astype(np.float32))


def identified_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, likeness``.

    ``score`` lies between 0 and 1 and tells the language from the others; ``likeness``
    is near 0 for texts in none of them and null where the language is ``und``.  Texts that are null or hold no letter get
    ``und`` with score 1; so does every text when the model knows no language,
    with score 0.  Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = np.unpackbits(model.landmarks, axis=1).astype(np.float32)
        for batch in batches:
            for i in range(0, batch.num_rows, STEP):
                part = batch.slice(i, STEP)
                texts = part["text"].to_pylist()
                lettered = [j for j, t in enumerate(texts) if _lettered(t)]
                names, scores, likeness = [UNKNOWN] * len(texts), [1.0] * len(texts), [None] * len(texts)
                if lettered and model.languages:
                    for j, row, alike in zip(lettered, *model.scores([texts[j] for j in lettered], landmarks)):
                        names[j], scores[j], likeness[j] = model.languages[int(row.argmax())], float(row.max()), float(alike)
                for j in lettered if not model.languages else ():
                    scores[j] = 0.0
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "lang_pred": names, "score": scores, "likeness": pa.array(likeness, pa.float64())
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, likeness double")


def remainder(doc_id: Column, parts: int) -> Column:
    """A stable split of ids: the CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, base_dir)
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    return identified_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
