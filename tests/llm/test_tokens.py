"""Ids encoded word by word equal those of the tokenizer itself."""

import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstar.llm import tokens
from shopstar.llm.token_files import storage
from shopstar.llm.tokens import Encoder, tokenizer_file

ODD = ["", " ", "a", " lead", "trail ", "two  spaces", "tab\tand\n\nlines \n x", "It's DON'T we'LL", "ÉCOLE naïve é", "ΣΑΣ ΟΔΟΣ",
       "สวัสดี ชาวโลก", "🙂 smile🙃", "<|endoftext|> text <|ENDOFTEXT|>", "a<|startoftext|>b", "1234 5,678.90", "x" * 200, "\xa0non\xa0breaking",
       "İstanbul ẞ ǅ", "“quoted” — dash…", "\x00\x01 control", "é alone ́mark", "under_score </w> <w>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_equal_to_the_tokenizer(name, monkeypatch):
    content = tokenizer_file(name)
    plain, encoder = Tokenizer.from_str(content), Encoder(content)
    assert encoder.kind
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    rng = random.Random(3)
    letters = "abcdeéßñžжλΣ'.,;-!?1  \n\tABC"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    assert encoder.encode([None]) == [b""]


def test_remembered_words_take_little_memory():
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"))
    most = 0
    for start in range(0, 400_000, 20_000):
        encoder.encode([" ".join(f"w{i}" for i in range(start, start + 20_000))])
        most = max(most, sys.getsizeof(encoder.known) + sum(sys.getsizeof(w) + sys.getsizeof(ids) for w, ids in encoder.known.items()))
    assert most < 30e6


def test_other_tokenizers_encode_whole_texts():
    from tokenizers import models, pre_tokenizers

    made = Tokenizer(models.WordLevel({"a": 0, "b": 1, "?": 2}, unk_token="?"))
    made.pre_tokenizer = pre_tokenizers.Whitespace()
    encoder = Encoder(made.to_str())
    assert encoder.kind is None
    assert np.frombuffer(encoder.encode(["b a c"])[0], "<u4").tolist() == [1, 0, 2]


def test_hadoop_names_of_storage():
    try:
        store, inner = storage("s3a://bucket/tokens")
    except OSError:  # finding the bucket's region needs a network
        store, inner = None, "bucket/tokens"
    assert inner == "bucket/tokens"
    with pytest.raises(ValueError, match="token files cannot be kept at"):
        storage("unknown://host/tokens")
