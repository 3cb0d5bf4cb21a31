"""Token alignment against a byte-by-byte comparison with the tokenizers' own results."""

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopstar.llm import alignment
from shopstar.llm.alignment import aligned_tokens, common_cuts, link_statistics
from shopstar.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string"
FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def contents():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        return tokenizer_file("byte_bpe_50k.json"), f.read()


def direct(rows, contents):
    """Every document's expected row, from whole-text encodings and sets of byte ends."""
    byte_level = Tokenizer.from_str(contents[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=contents[1])
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as f:  # the same vocabulary as plain bytes
        token_bytes = {int(i): base64.b64decode(t) for t, i in map(bytes.split, f)}
    groups_of = {}
    for doc_id, text in rows:
        whole = f" {text or ''}".encode()
        a, spans_a = [], []
        if text:
            encoded = byte_level.encode(f" {text}", add_special_tokens=False)
            a, spans_a = encoded.ids, [token_bytes[i] for i in encoded.ids]
        b = pieces.encode(text) if text else []
        spans_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(spans_a) != whole or b"".join(spans_b) != whole:
            a, b, spans_a, spans_b = [], [], [], []
        ends_a, ends_b = np.cumsum([len(s) for s in spans_a]), np.cumsum([len(s) for s in spans_b])
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            k, m = ends_a.tolist().index(end) + 1, ends_b.tolist().index(end) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        groups_of[doc_id] = (len(a), len(b), groups)
    links = {d: [(x, y) for xs, ys in g for x in xs for y in ys] for d, (_, _, g) in groups_of.items()}
    count = Counter(pair for found in links.values() for pair in set(found))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    out = {}
    for d, (n_a, n_b, groups) in groups_of.items():
        written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        out[d] = (n_a, n_b, len(groups), len(links[d]), sum(count[p] == best[p[0]] for p in links[d]),
                  sum(count[p] for p in links[d]), hashlib.sha256(written.encode()).hexdigest() if groups else "")
    return out


ODD = [None, "", " ", "  two  spaces ", "tab\tand\nlines\n", "สวัสดี ชาวโลก", "🙂🙃 smile", "<|endoftext|> <s> text", "a ▁ b",
       "ﬁne Ｗide", "x" * 300, "0" * 3000 + " " * 500 + "end", "naïve café", " non breaking"]


def text_rows(seed, n=120):
    rng = random.Random(seed)
    words = ["the", "tokenizer", "Alignment", "of", "unbelievable", "größer", "1234567", "don't", "(see", "below).", "x=y", "niño"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(n)]
    return list(enumerate(ODD + texts))


def got(spark, rows, contents):
    found = link_statistics(spark.createDataFrame(rows, SCHEMA), *contents).collect()
    assert len(found) == len(rows)
    return {r[0]: tuple(r)[1:] for r in found}


def test_equals_direct_comparison(spark, contents):
    rows = text_rows(1)
    assert got(spark, rows, contents) == direct(rows, contents)


def test_equals_direct_comparison_in_small_blocks(spark, contents, monkeypatch):
    for name, value in (("CHARACTERS", 200), ("STRIDE", 3), ("MANY", 3), ("REMEMBERED", 20)):
        monkeypatch.setattr(alignment, name, value)
    rows = text_rows(2)
    assert got(spark, rows, contents) == direct(rows, contents)


def test_groups_cover_all_tokens(spark, contents):
    rows = aligned_tokens(spark.createDataFrame(text_rows(3), SCHEMA), *contents).collect()
    want = direct(text_rows(3), contents)
    for r in rows:
        assert (len(r.a_ids), len(r.b_ids), len(r.a_cuts)) == want[r.doc_id][:3] and len(r.a_cuts) == len(r.b_cuts)
        assert [*r.a_cuts[-1:], *r.b_cuts[-1:]] == ([len(r.a_ids), len(r.b_ids)] if r.a_ids else [])


def test_common_cuts_of_random_lists():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (np.unique(np.append(rng.integers(1, 400, rng.integers(1, 200)), 400)) for _ in range(2))
        i, j = common_cuts(a, b)
        assert (a[i - 1] == np.intersect1d(a, b)).all() and (b[j - 1] == np.intersect1d(a, b)).all()


def test_empty_table_repeated_rows_and_other_columns(spark, contents):
    assert got(spark, [], contents) == {}
    docs = spark.createDataFrame([(1, "Twice."), (1, "Twice.")], SCHEMA).selectExpr("*", "3 as block", "4 as a_ids", "5 as pairs")
    rows = link_statistics(docs, *contents).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
