"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Words that occur far more often in toxic than in other labelled documents form
the lexicon, held as a trie.  Each distinct word of a text runs a Levenshtein
automaton along the trie, which finds every term within one edit.  The words
around a hit tell quotation (quote marks, words of reporting) from abuse, and a
logistic model weighs the two.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.shipping import ship_with_udfs
from shopstar.llm.frames import documents, staged
from shopstar.llm.language_id import remainder
from shopstar.sources.tables import read_table

ship_with_udfs(__name__)

#: What a term of the lexicon needs.
LEAST_DOCUMENTS = 3
LEAST_LOG_ODDS = 2.0
#: Standard errors taken off the log odds, so that rare words need clear evidence.
CAUTION = 1.64
#: Labelled documents, about, that the lexicon and the logistic model learn from.
LEXICON_TEXTS = 100_000
TRAINING_TEXTS = 5_000
#: Terms shorter than this must match exactly.
FUZZY_LENGTH = 5
#: Words on either side of a hit that can mark it as quoted.
CONTEXT = 6
REPORTING = {"said", "says", "called", "calls", "quote", "quoted", "wrote", "word", "term", "insult", "slur"}
_QUOTES = set("\"'“”«»‘’")
#: A digit or symbol that may stand for a letter, as in ``id1ot``; contractions keep their apostrophes.
_MASK = r"(?:[\d_]|[^\w\s\"'“”«»‘’])"
_TOKEN = re.compile(rf"[^\W\d_]+(?:{_MASK}[^\W\d_]+)*|[\"'“”«»‘’]")
_PARTS = re.compile(rf"[^\W\d_]+|{_MASK}")


def learned_lexicon(docs: DataFrame, marked: DataFrame) -> dict[str, float]:
    """Terms and their cautious log odds, counted over those of ``docs`` that ``marked`` calls toxic or not.

    ``marked`` has distinct ids and is small enough to broadcast.
    """
    docs = docs.where("text is not null").withColumn("text", F.lower("text"))
    # Copies of one text are one piece of evidence; digests find them.
    evidence = staged(
        docs.select("doc_id", F.md5("text").alias("digest"))
        .join(F.broadcast(marked.select("doc_id", (F.col("toxic") == 1).cast("long").alias("toxic"))), "doc_id")
        .groupBy("digest", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic")
        .distinct(),
        "labelled-texts",
    )
    totals = evidence.agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).first()
    bad, rest = totals["bad"] or 0, totals["all"] - (totals["bad"] or 0)
    words = F.array_distinct(F.split("text", r"[^\p{L}]+"))
    counts = docs.join(F.broadcast(evidence), "doc_id").select("toxic", F.explode(words).alias("term"))
    counts = counts.where("length(term) > 2").groupBy("term").agg(F.sum("toxic").alias("b"), F.count(F.lit(1)).alias("n"))
    b, r = F.col("b") + 0.5, F.col("n") - F.col("b") + 0.5
    odds = F.log(b / (bad + 1)) - F.log(r / (rest + 1)) - CAUTION * F.sqrt(1 / b + 1 / r)
    strong = counts.where(F.col("b") >= LEAST_DOCUMENTS).select("term", odds.alias("odds")).where(F.col("odds") >= LEAST_LOG_ODDS)
    return {r["term"]: r["odds"] for r in strong.collect()}  # a small share of the labelled documents' words


class Lexicon:
    """``find(word)`` gives the log odds of the term that the word is or nearly is, else 0."""

    def __init__(self, terms: dict[str, float]):
        self.terms = terms
        self.starts: dict = {}
        self.ends: dict = {}
        for term in terms:
            if len(term) >= FUZZY_LENGTH:
                for trie, letters in (self.starts, term), (self.ends, term[::-1]):
                    for letter in letters:
                        trie = trie.setdefault(letter, {})
                    trie[""] = term
        self.known: dict[str, tuple[float, bool]] = {}

    def find(self, word: str) -> tuple[float, bool]:
        """Log odds, and whether the word is misspelled."""
        if word in self.terms:
            return self.terms[word], False
        if len(word) < FUZZY_LENGTH - 1:
            return 0.0, False
        if word not in self.known:
            if len(self.known) > 300_000:
                self.known.clear()
            self.known[word] = max(map(self.terms.get, self._near(word)), default=0.0), True
        return self.known[word]

    def _near(self, word: str) -> Iterator[str]:
        """Terms within one edit, which leaves either the first or the last half of a word as it is."""
        half = len(word) // 2
        for node, letters, kept in (self.starts, word, half), (self.ends, word[::-1], len(word) - half):
            for letter in letters[:kept]:
                node = node.get(letter)
                if node is None:
                    break
            else:
                yield from self._within_one_edit(node, letters[kept:])

    @staticmethod
    def _within_one_edit(trie: dict, word: str) -> Iterator[str]:
        """Terms below ``trie``: automaton states are positions in ``word`` with the edits spent."""
        end = len(word)
        stack = [(trie, {0: 0})]
        while stack:
            node, states = stack.pop()
            if "" in node and any(end - at + spent <= 1 for at, spent in states.items()):
                yield node[""]
            for letter, child in node.items():
                if not letter:
                    continue
                after: dict[int, int] = {}
                for at, spent in states.items():
                    if at < end and word[at] == letter:
                        after[at + 1] = min(spent, after.get(at + 1, 1))
                    if not spent:
                        after.setdefault(at, 1)
                        after.setdefault(at + 1, 1)
                        if at + 1 < end and word[at + 1] == letter:
                            after.setdefault(at + 2, 1)
                after.pop(end + 1, None)
                if after:
                    stack.append((child, after))


def words_and_quotes(text: str, lexicon: Lexicon) -> list[str]:
    """Lower-case words and quote marks.

    Words joined by a single digit or symbol are read apart, unless only together
    they are nearly a term.
    """
    tokens = []
    for token in _TOKEN.findall(text.lower()):
        if token.isalpha() or token in _QUOTES:
            tokens.append(token)
            continue
        parts = _PARTS.findall(token)
        tokens.append(parts[0])
        for mask, word in zip(parts[1::2], parts[2::2]):
            whole = tokens[-1] + mask + word
            if lexicon.find(whole)[0] and not lexicon.find(tokens[-1])[0] and not lexicon.find(word)[0]:
                tokens[-1] = whole
            else:
                tokens.append(word)
    return tokens


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Weights of direct, misspelled and quoted hits, and the direct hits' share of all words."""
    tokens = words_and_quotes(text or "", lexicon)
    direct = misspelled = quoted = 0.0
    found = {word: hit for word in set(tokens) if (hit := lexicon.find(word))[0]}
    for i, word in enumerate(tokens if found else ()):
        if word in found:
            odds, near = found[word]
            around = tokens[max(0, i - CONTEXT) : i] + tokens[i + 1 : i + 1 + CONTEXT]
            if not REPORTING.isdisjoint(around) or len(_QUOTES.intersection(around)) and _enclosed(tokens, i):
                quoted += odds
            elif near:
                misspelled += odds
            else:
                direct += odds
    return [math.log1p(direct), math.log1p(misspelled), math.log1p(quoted), direct / (10 + len(tokens))]


def _enclosed(tokens: list[str], i: int) -> bool:
    """A quote mark on both sides, within the context."""
    return not _QUOTES.isdisjoint(tokens[max(0, i - CONTEXT) : i]) and not _QUOTES.isdisjoint(tokens[i + 1 : i + 1 + CONTEXT])


def fitted_weights(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _with_features(texts: DataFrame, terms: dict[str, float]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            rows = [features(t.as_py(), lexicon) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "features": pa.array(rows, pa.list_(pa.float64()))})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, features array<double>")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document of ``docs``: ``doc_id, score``, learned from ``labels`` (``doc_id, toxic``).

    Scores lie between 0 and 1 and rise with toxicity; null and empty texts are
    scored like texts without a term.  Without labels of both kinds every score is
    the share of toxic labels, 0 if there are none.  Of more than ``LEXICON_TEXTS`` labelled documents about
    that many are used, chosen by a hash of the id.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) / 2**31 * marked.count()  # even from 0 to their number
    marked = staged(marked.withColumn("order", order).where(F.col("order") < LEXICON_TEXTS), "labelled-documents")
    terms = learned_lexicon(docs, marked)
    chosen = marked.where(F.col("order") < TRAINING_TEXTS).select("doc_id", "toxic")
    sample = _with_features(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), terms).join(chosen, "doc_id").toPandas()
    if sample["toxic"].nunique() < 2:
        return docs.select("doc_id", F.lit(float(sample["toxic"].mean()) if len(sample) else 0.0).alias("score"))
    x = np.array(sample["features"].tolist(), float).reshape(-1, 4)
    weights = fitted_weights(x, sample["toxic"].to_numpy(float)).tolist()
    total = sum((F.col("features")[i] * w for i, w in enumerate(weights[:-1])), F.lit(weights[-1]))
    return _with_features(docs, terms).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = remainder(F.col("doc_id"), 5) == 0
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    return toxicity_scores(documents(spark, base_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
