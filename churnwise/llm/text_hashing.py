"""Hashes of the words and word shingles of a whole text, computed in bulk.

A word is a run of bytes other than ASCII white space, with A-Z in lower
case. Its 64-bit hash is a polynomial over its bytes with a scrambled end, so
numpy gets all words of a text in a few passes.
"""

from __future__ import annotations

import numpy as np


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


FACTOR = 0x9E3779B97F4A7C15
SLICE = 1 << 17  # bytes that are hashed at once, which bounds the memory for a text of any length


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, FACTOR, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


SPACES = [0x20, *range(0x09, 0x0E)]
BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
BYTE_VALUES[SPACES] = 0
_weights = _powers(SLICE)


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text with A-Z in lower case."""
    return np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)


def word_starts(values: np.ndarray) -> np.ndarray:
    """Where words begin in an array that is 0 at white space."""
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    return np.flatnonzero(begins)


def hash_words(
    data: np.ndarray, byte_values: np.ndarray = BYTE_VALUES, prefix: int = 1 << 62
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word, or the hash of the first ``prefix`` bytes of each.

    ``byte_values`` is 0 for bytes that separate words. A word that goes on in
    the next slice has its sum continued there.
    """
    hashes, starts, ends = [], [], []
    begun, total, length = 0, np.uint64(0), 0  # of a word that reaches into this slice
    for begin in range(0, len(data), SLICE):
        values = byte_values[data[begin : begin + SLICE]]
        first = word_starts(values)
        if length and values[0] == 0:
            hashes.append([total])
            starts.append([begun])
            ends.append([begin])
            length = 0
        if not len(first):
            continue
        gaps = np.flatnonzero(values == 0)
        last = np.append(gaps, len(values))[np.searchsorted(gaps, first)]
        place = np.arange(first[0], len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))
        weighted = values[first[0] :] * _weights[place]
        if length:
            place[: last[0]] += length
        weighted[place >= prefix] = 0
        sums, first = np.add.reduceat(weighted, first - first[0]), first + begin
        if length:
            sums[:1] = total + sums[:1] * np.uint64(pow(FACTOR, length, 1 << 64))
            first[0] = begun
        length = 0
        if last[-1] == len(values):
            begun, total, length = first[-1], sums[-1], begin + len(values) - int(first[-1])
            sums, first, last = sums[:-1], first[:-1], last[:-1]
        hashes.append(sums)
        starts.append(first)
        ends.append(last + begin)
    if length:
        hashes.append([total])
        starts.append([begun])
        ends.append([len(data)])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return scramble(np.concatenate(hashes)), np.concatenate(starts), np.concatenate(ends)


def word_hashes(text: str | None, prefix: int = 1 << 62) -> np.ndarray:
    """One hash for each word in order, or for the first ``prefix`` bytes of each."""
    return hash_words(text_bytes(text), prefix=prefix)[0]


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of ``k`` words; fewer words make one shingle together."""
    k = min(k, len(words))
    if not k:
        return words
    n = len(words) - k + 1
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return scramble(total + np.uint64(k))
