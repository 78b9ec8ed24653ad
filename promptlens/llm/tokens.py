"""Token ids of whole texts, equal to those of the tokenizers library, at about twice its speed.

A byte-pair vocabulary of the tokenizers library is handed to tiktoken, whose merging is faster:

* vocabularies that keep a space with the word after it need their split pattern only;
* vocabularies with word ends, lower case and no white space get texts with one space after every
  word. Merging that space with the last byte comes before all other merges, so it is the word's end.

Every other vocabulary, and texts with characters that the two libraries may class differently, go to
the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
import re
import sys
from unicodedata import category, is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# How the two kinds of vocabulary split texts. The last part tells runs of white space apart, which few texts have.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_SPLIT_RUNS = _SPLIT.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# All that ends a word of letters in such a text, other than a space; in the syntax of Arrow's functions.
_BLANK = r"\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_BETWEEN = rf"('(?:[stmd]|re|ve|ll)|\pN|[^ {_BLANK}\pL\pN]+|[{_BLANK}])"
_RUN = re.compile(r"\s\s")
# White space to Python only, numbers that are no digits, letters whose lower case depends on their place,
# and characters that are unassigned in some version of Unicode.
_ODD_ASCII = "\x1c\x1d\x1e\x1f"
_ODD = frozenset(_ODD_ASCII + "Σİ").union(
    chr(c) for c in range(0x80, sys.maxunicode + 1) if category(chr(c)) in ("Nl", "No", "Cn"))


def _odd(text: str) -> bool:
    if text.isascii():
        return any(c in text for c in _ODD_ASCII)
    return not _ODD.isdisjoint(text) or not is_normalized("NFC", text)


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, others from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextTokenizer:
    """``encode`` gives each text's ids as little-endian unsigned 32-bit integers.

    Names of special tokens within a text are ordinary text. Null and empty texts have no ids.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores already run one task each
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        settings = json.loads(definition)
        model, split = settings["model"], settings["pre_tokenizer"] or {}
        self.word_ends = model.get("end_of_word_suffix") or ""
        if self.word_ends:
            self.fast = json.dumps(_WORDS) in json.dumps(split)
            patterns = [r"\S+ "] * 2
        else:
            self.fast = split.get("type") == "ByteLevel" and split["use_regex"] and not (
                split["add_prefix_space"] or settings["normalizer"])
            patterns = [_SPLIT, _SPLIT_RUNS]
        if self.fast:
            ranks, self.ids = self._ranks(model)
            self.plain, self.runs = (tiktoken.Encoding(f"split {i}", pat_str=p, mergeable_ranks=ranks, special_tokens={})
                                     for i, p in enumerate(patterns))

    def _ranks(self, model: dict) -> tuple[dict[bytes, int], np.ndarray]:
        """Every token's place in the order of merging, and the ids by place."""
        letters, end = _byte_letters(), self.word_ends

        def raw(token: str) -> bytes:
            if end and token.endswith(end):
                return bytes(map(letters.__getitem__, token.removesuffix(end))) + b" "
            return bytes(map(letters.__getitem__, token))

        order = [*letters, *(letter + end for letter in letters if end)]
        order += ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        order = list(dict.fromkeys(order))
        return {raw(token): place for place, token in enumerate(order)}, np.array(
            [model["vocab"][token] for token in order], "<u4")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        usual = [i for i, text in enumerate(texts) if text and self.fast and not _odd(text)]
        found = [None if text else b"" for text in texts]
        if self.word_ends:
            lower = pa.array([texts[i].lower() for i in usual], pa.large_string())
            spaced = pc.replace_substring_regex(lower, pattern=_BETWEEN, replacement=r" \1 ")
            for i, text in zip(usual, spaced):
                found[i] = self._places(self.plain, text.as_py() + " ")
        else:
            for i in usual:
                found[i] = self._places(self.runs if _RUN.search(texts[i]) else self.plain, texts[i])
        return [self._by_library(text) if ids is None else ids for text, ids in zip(texts, found)]

    def _places(self, coder: tiktoken.Encoding, text: str) -> bytes | None:
        try:
            return self.ids[coder.encode_to_numpy(text, disallowed_special=())].tobytes()
        except ValueError:  # a run of a million spaces is too long for the look-ahead in a pattern
            return None

    def _by_library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_LOADED: dict[str, TextTokenizer] = {}


def loaded(definition: str) -> TextTokenizer:
    """One tokenizer per Python worker, kept from task to task."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = TextTokenizer(definition)
    return _LOADED[definition]
