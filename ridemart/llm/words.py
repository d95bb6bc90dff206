"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters count in
lower case.  Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked through in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240101))
_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
FACTORS = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)

IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[128:] = True
for _first, _last in ("09", "AZ", "az"):
    IS_WORD[ord(_first) : ord(_last) + 1] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE_BASE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit given."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[first], np.diff(np.append(first, len(values)))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset of each text (one more than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split texts into slices of about SLICE_BYTES: first text's index, bytes and offsets."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        j = min(j, n, i + 4096)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


@dataclass
class Words:
    """Words of several texts in order: hash, text index, and each text's first word."""

    hash: np.ndarray
    text: np.ndarray
    first: np.ndarray  # one more than texts


def hash_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD) -> Words:
    """Words of texts given as ``utf8`` returns them; ``is_word`` tells of each byte if words hold it."""
    n = len(data)
    if not n:
        empty = np.zeros(len(offsets), np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), empty)
    inside = is_word[data]
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[data] * power[:n], out=total[1:])
    hashed = mix((total[end] - total[start]) * inverse[start])
    first = np.searchsorted(start, offsets)
    return Words(hashed, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within one text, and the text index of each.

    A text with fewer words has one shingle of all its words; a text without words has none.
    """
    n = len(words.hash)
    if not n:
        return words.hash, words.text
    at = np.arange(n)
    last = words.first[1:][words.text]
    keep = (at + size <= last) | (at == words.first[words.text])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        part = words.hash[k:] * FACTORS[k]
        total[: n - k] += np.where(at[k:] < last[: n - k], part, np.uint64(0))
    return mix(total[keep]), words.text[keep]
