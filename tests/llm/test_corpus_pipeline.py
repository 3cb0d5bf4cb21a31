"""The whole pipeline on a small corpus made up for the test: what each stage must drop, and that nothing else goes."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopstar.llm.tokens import tokenizer_file
from shopstar.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def corpus(seed=31):
    """Documents by what should become of them, and benchmark items."""
    rng = random.Random(seed)
    syllables = {"xx": ["ka", "to", "mi", "ru", "so", "ne"], "yy": ["schl", "ung", "eit", "ver", "auf", "ben"]}

    def words(lang, n):
        return ["".join(rng.choices(syllables[lang], k=4)) for _ in range(n)]

    items = [("i1", " ".join(words("xx", 20))), ("i2", "too short"), ("i3", None)]
    clean = [(lang, " ".join(words(lang, 120))) for lang in syllables for _ in range(25)]
    long = [("xx", " ".join(words("xx", 6000)))]
    copies = [clean[0], ("xx", clean[0][1].upper()), clean[30]]
    near = []
    for lang, text in clean[5:10]:
        changed = text.split()
        changed[60] = "other"
        near.append((lang, " ".join(changed)))
    tainted = [("xx", " ".join(words("xx", 50) + items[0][1].split()[4:16] + words("xx", 50)))]
    wordless = [("xx", None), (None, ""), ("yy", "12 ?!")]
    return {"clean": clean + long, "copies": copies, "near": near, "tainted": tainted, "wordless": wordless}, items


@pytest.fixture(scope="module")
def tables(spark):
    groups, items = corpus()
    rows, ids = [], {}
    for name, found in groups.items():
        ids[name] = range(len(rows), len(rows) + len(found))
        rows += [(len(rows) + i, text, lang, "made up", len(text or "")) for i, (lang, text) in enumerate(found)]
    folder = new_run_dir(spark, "small-corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, ids


def test_only_clean_documents_are_packed_and_whole(spark, tables):
    folder, rows, ids = tables
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces["doc_id"]) == set(ids["clean"])
    tokens = pieces.groupby("doc_id")["length"].sum()
    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    for doc_id, n in tokens.items():
        assert n == len(tokenizer.encode(rows[doc_id][1], add_special_tokens=False).ids) + 1
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= corpus_pipeline.SEQUENCE_TOKENS


def test_each_stage_drops_its_own_group(spark, tables):
    folder, rows, ids = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped = {"language_id": "wordless", "exact_dedup": "copies", "near_dedup": "near", "decontamination": "tainted"}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        # Each stage sees the clean documents and those that it should drop.
        wanted = [*ids["clean"], *ids[dropped[name]]]
        kept = stage(spark, docs.where(F.col("doc_id").isin(wanted)), folder)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == set(ids["clean"]), name


def test_no_documents(spark, tables):
    folder, _, _ = tables
    empty = new_run_dir(spark, "empty-corpus")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
