"""Exact and near duplicates on small made-up texts, against direct comparison."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shopstar.llm.exact_dedup import exact_duplicates
from shopstar.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, digest string, group_size int"  # the last two clash with result columns
TEXTS = ["Same Text", "same text", "SAME TEXT ", None, "", "É x", "é x", "same text", "y" * 200_000, " "]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "d", -1) for i, t in enumerate(texts)], SCHEMA)


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("digest", [F.md5, lambda text: F.substring(F.md5(text), 1, 0)])
@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_equal_texts_form_groups_even_when_digests_collide(spark, digest, keep, pick):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(folded(text), []).append(i)
    want = {
        (i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    got = exact_duplicates(docs(spark, TEXTS), keep=keep, digest=digest)
    assert {tuple(r) for r in got.collect()} == want


def test_no_documents_give_no_rows(spark):
    empty = docs(spark, [])
    assert exact_duplicates(empty).count() == 0
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=n) for n in (60, 120, 300)]
    texts = [None, "", " \t\n", "one two", "ONE two", "one two three", "repeat " * 30]
    for copy in range(40):  # edits that leave similarities on both sides of the threshold
        text = list(base[copy % 3])
        for _ in range(copy // 6):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join(text))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert len(set(root)) < len(texts) - 5
