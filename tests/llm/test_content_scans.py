"""Benchmark passages, secrets, licences, languages and toxic terms on made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopstar.llm.decontamination import contaminated_documents
from shopstar.llm.language_id import fit_languages, identified_languages
from shopstar.llm.licenses import TEXTS, Matcher, document_licenses, file_licenses, known_templates
from shopstar.llm.secret_scan import document_secrets, found_secrets
from shopstar.llm.toxicity import Lexicon, features, toxicity_scores
from shopstar.session import new_run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_every_shared_window_is_found(spark):
    rng = random.Random(13)
    some = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([25, 10, 11, 40, 3, 9, 1, 0])] + [(8, None), (9, "É É É"), (10, "!?")]
    texts = [None, "", "?!", "a", "é É é"]
    for i in range(60):  # passages cut to lengths around a window, between other words
        source = words(items[i % 6][1])
        at = rng.randrange(len(source))
        texts.append(", ".join(some(15) + source[at : at + rng.randint(1, 20)] + some(rng.randint(0, 15))).upper())
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    want = {}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        want[i] = (len(w), len(hit), sorted(found))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contaminated_documents(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert contaminated_documents(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contaminated_documents(docs.limit(0), benchmark).count() == 0


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    items = [(0, "the"), (1, "of course"), (2, passage + " eleven")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["the cat", "of course the dog", f"so {passage} it is", passage[4:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.clean_of_benchmarks(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {0, 1, 3}


def test_secrets_and_their_places(spark):
    # Invented credentials: none opens anything.
    key = "q7Zp2Lx9Vb4Nw8Kd3Rt6Ym1Hc5"
    texts = [
        None, "", 'é Password = "hunter2-long" x', "token=short", "token=api_key:abcdefghij", "AKIA" + "Q7" * 8, "AKIA12",
        "0f" * 20 + " " + "0f" * 15, f"see {key} here", "z" * 54 + "1", "a-long-hyphenated-name-without-digits",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in found_secrets(docs).collect()}
    assert got[2] == [("assign", 2, 26)]
    assert got[5] == [("access", 0, 20)]
    assert got[7] == [("hex", 0, 40)]
    assert got[8] == [("random", 4, 4 + len(key))]
    assert all(got[i] == [] for i in (0, 1, 3, 4, 6, 9, 10))


def test_nearest_licence_above_a_file(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0."),
        ("a/b/f.txt", "text"), ("c/f.txt", None), ("a/g.txt", "y\nAll rights reserved."), (None, None), ("ab/f", "a licence to nothing in particular"),
    ]
    got = file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    found = {r.path: (r.license, r.source, r.inherited_from) for r in got}
    assert len(got) == len(files)
    assert found["a/b/f.txt"] == ("Apache-2.0", "directory", "a")
    assert found["c/f.txt"] == ("MIT", "directory", "") == found["ab/f"]
    assert found["a/g.txt"] == ("LicenseRef-Proprietary", "notice", None)
    assert found[None] == (None, "none", None)


GPL_2 = """/*
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 */"""


def test_documents_have_only_licences_from_their_own_text(spark):
    folder = new_run_dir(spark, "licensed-documents")
    rows = [(3, "web", "A tale.\nReleased under the MIT License."), (4, "web", "A tale."), (5, None, None), (6, "a/b", "")]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: (r.license, r.source) for r in document_licenses(spark, folder).collect()}
    assert got == {3: ("MIT", "notice"), 4: (None, "none"), 5: (None, "none"), 6: (None, "none")}


@pytest.mark.parametrize("text, license", [
    ("Licensed under the BSD 3-Clause License", "BSD-3-Clause"),
    ("// Copyright (c) Example Ltd. All rights reserved.\n// Licensed under the MIT License. See LICENSE in the project root "
     "for license information.", "MIT"),
    ("# SPDX-License-Identifier: MIT", "MIT"),
    ("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", "GPL-2.0-only WITH Linux-syscall-note"),
    (GPL_2, "GPL-2.0-or-later"),
    ("Foo is distributed under the MIT license, see the file COPYING.", "MIT"),
    ("This file is licensed under the AGPLv3", "AGPL-3.0-only"),
    ("The driver lost his license in 2003 and never drove again.", None),
    ("He asked for permission to sit at the table, which was reserved for guests.", None),
])
def test_notices_in_other_words(text, license):
    found = Matcher(known_templates()).license_of("a/f.c", text)
    assert (found and found[1]) == license


@pytest.mark.parametrize("license", ["BSD-2-Clause", "BSD-3-Clause", "MIT", "GPL-3.0-only", "LGPL-2.1-only"])
def test_whole_licence_texts(license):
    title, _, body = (TEXTS / f"{license}.txt").read_text().partition("\n\n")
    text = body.replace("<copyright holders>", "Jane Roe. All rights reserved.")
    matcher = Matcher(known_templates())
    assert matcher.license_of("COPYING", text)[1] == license
    if len(text) < 3000:  # short enough to stand at the head of a source file
        assert matcher.license_of("a/f.c", text + "\n\nint x;")[1] == license


def test_languages_of_unseen_texts(spark):
    rng = random.Random(17)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["schl", "ung", "eit", "ver"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20))
    rows = [(lang, text(lang)) for lang in syllables for _ in range(40)] + [(None, "zz"), ("xx", None), ("yy", "12")]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    tests = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 20)] + [(90, None, "und"), (91, "", "und"), (92, "12 ?", "und")]
    docs = spark.createDataFrame(tests, "doc_id long, text string, lang_pred string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identified_languages(docs, model).collect()}
    assert {i: lang for i, (lang, _) in got.items()} == {i: lang for i, _, lang in tests}
    assert all(0 <= score <= 1 for _, score in got.values())
    unknown = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang_pred for r in identified_languages(docs, unknown).collect()} == {"und"}


def test_every_part_of_a_labelled_text_teaches(spark):
    rng = random.Random(29)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["schl", "ung", "eit", "ver"], "both": ["pla", "pon", "dex"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    # The first 4,000 characters are alike in both languages.
    rows = [(lang, text("both", 600) + " " + text(lang, 600)) for lang in ("xx", "yy") for _ in range(10)]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    tests = [(i, text(lang, 30), lang) for i, lang in enumerate(["xx", "yy"] * 10)]
    docs = spark.createDataFrame(tests, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in identified_languages(docs, model).collect()} == {i: lang for i, _, lang in tests}


def test_long_texts_and_many_languages_are_kept(spark):
    rng = random.Random(23)
    letters = "abcdefghijklmnopqrstuvwxyz"
    syllables = {f"l{k}": ["".join(rng.choices(letters, k=3)) for _ in range(60)] for k in range(8)}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(n))
    rows = [(f"{lang}-{i}", text(lang, 150), lang) for lang in syllables for i in range(20)]
    rows += [(f"{lang}-long", text(lang, 100_000), None) for lang in syllables]
    foreign = " ".join("".join(rng.choices("абвгдежзиклмнопрстуфхцчшэюя", k=6)) for _ in range(200))
    docs = spark.createDataFrame(rows + [("foreign", foreign, None), ("digits", "12 ?", None)], "doc_id string, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == len(rows) + 1


@pytest.mark.parametrize("word", ["clown", "clwn", "cloown", "clowm", "klown", "clowns", "lown"])
def test_terms_within_one_edit(word):
    assert Lexicon({"clown": 2.0, "ass": 3.0}).find(word) == (2.0, word != "clown")


@pytest.mark.parametrize("text", ["you id1ot", "you.id1ot", "what an idi*t!", "id_iot", "such a stup1d-looking thing", "IDI0T"])
def test_masked_terms_are_misspelled_terms(text):
    # Made-up insults with one letter masked.
    direct, misspelled, quoted, _ = features(text, Lexicon({"idiot": 2.0, "stupid": 2.0}))
    assert misspelled > 0 == direct == quoted


def test_joined_words_are_still_read_apart():
    lexicon = Lexicon({"idiot": 2.0})
    assert features("you/idiot,you", lexicon) == features("you idiot you", lexicon)
    assert features("an id. 1 ot, so-called", lexicon)[:3] == [0.0] * 3


def test_distant_and_short_words_are_not_terms():
    lexicon = Lexicon({"clown": 2.0, "ass": 3.0})
    assert [lexicon.find(w)[0] for w in ("clo", "cwoln", "as", "bass", "town", "")] == [0.0] * 6


def test_quotation_is_told_from_abuse():
    lexicon = Lexicon({"clown": 2.0})
    direct, _, quoted, _ = features("you are a clown", lexicon)
    assert direct > 0 == quoted
    direct, _, quoted, _ = features('the word "clown" is rude', lexicon)
    assert quoted > 0 == direct


def test_toxic_documents_score_higher(spark):
    rng = random.Random(19)
    neutral = [f"n{chr(97 + i)}{chr(97 + j)}x" for i in range(26) for j in range(10)]
    rows = []
    for i in range(300):
        text = rng.choices(neutral, k=30) + (["clown", "moron"] if i % 5 == 0 else [])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0), (902, "nabx clowm morron", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 2], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert all((got[i] >= 0.5) == bool(t) for i, _, t in rows)
    assert got[900] == got[901] < 0.5
    assert len(got) == 303
    untaught = toxicity_scores(docs, labels.limit(0))
    assert untaught.count() == 303


@pytest.mark.parametrize("toxic, score", [([], 0.0), ([0, 0], 0.0), ([1, 1], 1.0)])
def test_toxicity_without_labels_of_both_kinds(spark, toxic, score):
    docs = spark.createDataFrame([(0, "Good day."), (1, "Well then."), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    assert [r.score for r in toxicity_scores(docs, labels).collect()] == [score] * 3


def test_columns_of_the_secrets_report(spark, sf001):
    assert document_secrets(spark, sf001).columns[:7] == [
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]
