"""Token ids of whole texts, encoded once per distinct word.

Two common kinds of tokenizer never form a token across a space that follows other
text: byte-level ones, whose tokens start with the space before a word, and those that
drop white space and mark the ends of words.  For these, a text's ids are its words' ids
put together.  Words repeat a great deal; each Python worker remembers those it has
encoded, and merges the bytes of new ones by the tokenizer's own ranks.  Texts that hold
anything out of the ordinary, and all texts for tokenizers of other kinds, go through the
tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
import sys
import types
import unicodedata
from array import array
from collections.abc import Iterable

from shopstar.functions.shipping import ship_with_udfs

ship_with_udfs(__name__)

#: Distinct words a worker remembers before it starts afresh (about 30 MB).  Frequent words are soon
#: learned again; most of the others never recur, and idle workers keep their memory.
REMEMBERED = 100_000
#: Letters before this one (Latin, Greek, Cyrillic) are letters in every Unicode version in use.
LATER_SCRIPTS = "\u0530"
#: White space that a tokenizer with spaces in its tokens may read as one token across a space.
_UNEVEN = re.compile(r"\s (?:\s|\Z)")
#: How byte-level tokenizers cut a text before they merge bytes.
SPACED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How the tokenizers with marked word ends do.
ENDED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
END = "</w>"
#: Stands for the end of a word among bytes; UTF-8 never holds it.
END_BYTE = b"\xff"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; ``folder`` defaults to the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenizer_kind(described: dict) -> str | None:
    """``spaced`` or ``ended`` for a tokenizer file whose words can be encoded by themselves, else None."""
    model = described["model"]
    if model.get("type", "BPE") != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix"):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):  # ids are taken for ranks
        return None
    before, normal = described["pre_tokenizer"] or {}, described["normalizer"]
    if before.get("type") == "ByteLevel" and not before["add_prefix_space"] and before.get("use_regex", True):
        return "spaced" if normal is None and not model.get("end_of_word_suffix") else None
    steps = before.get("pretokenizers", [])
    normal = [n["type"] for n in (normal or {}).get("normalizers", [])]
    if [s["type"] for s in steps] == ["Split", "ByteLevel"] and normal == ["NFC", "Replace", "Lowercase"]:
        return "ended" if steps[0]["pattern"].get("Regex") == ENDED_WORDS and model["end_of_word_suffix"] == END else None
    return None


def byte_ranks(described: dict) -> dict[bytes, int]:
    """Every token's bytes and id; a marked word end is ``END_BYTE``."""
    # Bytes that print stand for themselves in tokens, the others for the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"] for t in described["added_tokens"]}
    suffix = described["model"].get("end_of_word_suffix") or None
    ranks = {}
    for token, i in described["model"]["vocab"].items():
        if token not in special:
            ended = suffix is not None and token.endswith(suffix) and token != suffix
            body = token.removesuffix(suffix) if ended else token
            ranks[bytes(value[c] for c in body) + END_BYTE * ended] = i
    return ranks


class Encoder:
    """``encode(texts)`` gives each text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.vocabulary = self.tokenizer.get_vocab_size()
        described = json.loads(content)
        self.kind = tokenizer_kind(described)
        self.special = [t["content"] for t in described["added_tokens"]]
        if self.kind:
            self.merging = tiktoken.Encoding(
                "words", pat_str=SPACED_WORDS, mergeable_ranks=byte_ranks(described), special_tokens={}
            )
            self.pieces = regex.compile(ENDED_WORDS).findall
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: Iterable[str]) -> None:
        lead = " " if self.kind == "spaced" else ""
        merge = self.merging._core_bpe.encode_single_piece
        for word in words:
            if not word.isascii() and max(word) >= LATER_SCRIPTS:
                self.known[word] = self._whole(lead + word)
            elif lead:
                self.known[word] = array("I", self.merging.encode_ordinary(lead + word)).tobytes()
            else:
                # Letter by letter, as the tokenizer does it: a final sigma is like any other.
                plain = word if word.isascii() else unicodedata.normalize("NFC", word).replace("\u03a3", "\u03c3")
                ids = array("I")
                for piece in self.pieces(plain.lower()):
                    ids.extend(merge(piece.encode() + END_BYTE))
                self.known[word] = ids.tobytes()

    def _words(self, text: str) -> list[str] | None:
        """The text's words, or None if it has to be encoded whole."""
        if any(name in text for name in self.special):
            return None
        if self.kind == "ended":  # white space only separates
            return text.replace("\n", " ").split(" ")
        return None if text[:1].isspace() or _UNEVEN.search(text) else text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if self.kind is None:
            return [self._whole(t) if t else b"" for t in texts]
        split = [self._words(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        first = self.kind == "spaced"  # a text's first word has no space before it
        self._learn({word for words in split if words for word in words[first:] if word not in self.known})
        out = []
        for text, words in zip(texts, split):
            if words is None:
                out.append(self._whole(text))
            else:
                start = self._whole(words[0]) if first and words else b""
                out.append(start + b"".join(map(self.known.__getitem__, words[first:])))
        return out


def encoder(content: str) -> Encoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    kept = vars(sys.modules.setdefault("_shopstar_encoders", types.ModuleType("_shopstar_encoders")))
    key = f"e{hash(content)}"
    if key not in kept:
        kept[key] = Encoder(content)
    return kept[key]
