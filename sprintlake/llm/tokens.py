"""Token ids of whole texts, whatever their length and white space."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_SPECIAL = {"<|endoftext|>": 50256}
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = " \\t-\\r\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORD_END = re.compile(f"[^{_SPACE}][{_SPACE}]")
_LONG_SPACE = re.compile(r"\s{10000}")
#: Characters that are encoded at a time, about.
_STRETCH = 1 << 20


class Vocabulary(NamedTuple):
    """One byte-level vocabulary as two libraries read it: a rank file and a tokenizer's definition."""

    ranks: bytes
    definition: bytes


def _file(folder: str | None, name: str) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def ranks_of(folder: str | None = None) -> bytes:
    """The rank file of the byte-level tokenizer in a folder, by default the one TOKENIZER_DIR names."""
    return _file(folder, "byte_bpe_50k.tiktoken")


def vocabulary_of(folder: str | None = None) -> Vocabulary:
    """The byte-level vocabulary in a folder, by default the one TOKENIZER_DIR names."""
    return Vocabulary(ranks_of(folder), _file(folder, "byte_bpe_50k.json"))


@cache
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level tokenizer from the lines of its rank file."""
    rank = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=rank, special_tokens=_SPECIAL)


def _stretches(text: str) -> Iterator[str]:
    """Parts of a text that end where a word does. No token joins white space to the word before it."""
    at = 0
    while len(text) - at > _STRETCH and (end := _WORD_END.search(text, at + _STRETCH)):
        yield text[at : end.start() + 1]
        at = end.start() + 1
    yield text[at:]


class Encoder:
    """Encodes texts. The faster library can't split very long runs of white space, so parts with such runs go to the other."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._fast, self._definition, self._other = tokenizer(vocabulary.ranks), vocabulary.definition, None
        self.size = self._fast.n_vocab

    def encode(self, text: str | None) -> np.ndarray:
        """The ids as unsigned 32-bit integers; none for null and empty texts."""
        found = []
        for part in _stretches(text or ""):
            if _LONG_SPACE.search(part):
                self._other = self._other or Tokenizer.from_buffer(self._definition)
                ids = self._other.encode(part, add_special_tokens=False).ids
            else:
                ids = self._fast.encode(part, allowed_special="all")
            found.append(np.array(ids, "<u4"))
        return np.concatenate(found)
