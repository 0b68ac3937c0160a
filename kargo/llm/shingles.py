"""Hashes of words and word shingles for Arrow text columns, computed on whole byte buffers.

A word's hash is a difference of running polynomial sums over the bytes, so the
cost per text does not depend on the number of words and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WIDTH = 5
DOC_BITS = 12
BLOCK_BYTES = 1 << 20
U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=U64)


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of runs of texts of about ``size`` bytes; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + (1 << DOC_BITS), len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end."""
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * _powers(BASE, size)[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(UNBASE, size)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and where each text's words begin and end."""
    if not len(data):
        return np.zeros(0, U64), np.zeros(len(offsets), np.int64)
    solid = ~IS_SPACE[data]
    fresh = np.empty(len(data), bool)
    fresh[0], fresh[1:] = True, ~solid[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(solid & fresh)
    stops = np.empty(len(data), bool)
    stops[-1], stops[:-1] = True, fresh[1:] | ~solid[1:]
    ends = np.flatnonzero(solid & stops) + 1
    return slice_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text and how often each occurs.

    A shingle is ``WIDTH`` words; a shorter text has one, of all its words.  The
    upper ``DOC_BITS`` bits of each number are the text's place in the block.
    """
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    text_of = np.repeat(np.arange(len(counts), dtype=U64), counts)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    left = np.repeat(counts, counts) - place
    total = np.zeros(len(words), U64)
    for k in range(min(WIDTH, len(words))):
        there = left > k
        total[: len(words) - k] += np.where(there[: len(words) - k], words[k:] * U64(pow(BASE, k + 1, 1 << 64)), U64(0))
    whole = (left >= WIDTH) | (place == 0)
    keys = (text_of[whole] << U64(64 - DOC_BITS)) | (mixed(total[whole]) >> U64(DOC_BITS))
    return np.unique(keys, return_counts=True)


def text_places(keys: np.ndarray) -> np.ndarray:
    return (keys >> U64(64 - DOC_BITS)).astype(np.int64)


def shingle_ids(keys: np.ndarray) -> np.ndarray:
    return keys & U64((1 << (64 - DOC_BITS)) - 1)
