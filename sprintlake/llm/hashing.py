"""Vectorised hashing of the words and byte windows of many texts at once.

Texts stand back to back in one byte array with their offsets, as Arrow
stores them. Hashes are polynomials modulo 2**64 over a random table of byte
values, so the hash of any stretch comes from two prefix sums; they depend on
the bytes alone and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one round of vector operations takes; a longer single text is taken alone.
SLICE_BYTES = 2_000_000

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to a word. Bytes from 0x80 up are parts of letters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[65:91] = ALPHANUMERIC[128:] = True
NON_SPACE = np.ones(256, bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Words and runs of symbols apart, so that both are found in "word***".
WORDS_AND_SYMBOLS = NON_SPACE.astype(np.uint8) + ALPHANUMERIC


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows with about SLICE_BYTES of text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which stretch() gives the hash of any stretch."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def stretch(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end)."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it (one more entry than texts).

    kind: for each byte, 0 if it parts words; bytes of different kinds don't stand in one word.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.zeros(len(data) + 2, kind.dtype)
    inside[1:-1] = kind[data]
    turn = inside[1:] != inside[:-1]
    starts = np.flatnonzero((inside[1:-1] != 0) & (turn[:-1] | edge[:-1]))
    ends = np.flatnonzero((inside[1:-1] != 0) & (turn[1:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and for each text the number of words before it."""
    starts, ends, first = word_bounds(data, offsets, kind)
    return stretch(prefix_sums(LOWER[data]), starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of size words, and the text each lies in. A text with fewer words, but some, is one run."""
    counts = np.diff(first)
    multipliers = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) + np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs)
    hashes = np.zeros(len(at), np.uint64)
    for i in range(size):
        hashes += words[at + i] * multipliers[i]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        own = np.array([np.sum(words[first[i] : first[i + 1]] * multipliers[: counts[i]]) for i in short], np.uint64)
        hashes, text = np.concatenate([hashes, own]), np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
    return mix(hashes), text
