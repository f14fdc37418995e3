"""Whole-batch text arithmetic for Arrow string columns: word bounds and 64-bit hashes in NumPy.

A batch of texts is one UTF-8 byte array plus offsets, so every function here works on all texts
at once and never loops over characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankforge.llm import packing as pk

#: Text handled at once: small enough for the working arrays to stay in the processor cache.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the powers 0..n-1 and their inverses, modulo 2**64."""
    up, down = _powers(max(1 << 20, 1 << n.bit_length()))
    return up[:n], down[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``values``: element i covers the first i of them."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of each span [start, end) from the running hash, wherever the span lies."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, last row + 1, bytes, offsets); null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first : last + 1]
        yield first, last, data[own[0] : own[-1]], own - own[0]
        first = last
    pk.release_memory()


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z only; all other bytes stay."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space, and each text's offset among them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    word = _IS_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    change = np.ones(len(data) + 1, bool)
    np.not_equal(word[1:], word[:-1], out=change[1:-1])
    change |= cut
    starts = np.flatnonzero(change[:-1] & word)
    ends = np.flatnonzero(change[1:] & word) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and each text's offset among the words."""
    starts, ends, at = word_bounds(data, offsets)
    return span_hashes(prefix_sums(data.astype(np.uint64) + np.uint64(1)), starts, ends), at


def window_hashes(items: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive items inside one text, with its start position."""
    if len(items) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.ones(len(items), bool)
    for back in range(1, size):
        np.put(inside, (at[1:] - back)[at[1:] - back >= at[:-1]], False)
    starts = np.flatnonzero(inside)
    return span_hashes(prefix_sums(items), starts, starts + size), starts
