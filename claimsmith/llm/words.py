"""Words of whole text batches as 64-bit hashes, computed on the UTF-8 bytes.

Everything works on Arrow string arrays inside a Spark task: no Python object
is made per word, so a task's memory follows the slice size, not the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
HASHED_BYTES = 1 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PRIME_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.RandomState(20240229).randint(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_upper = np.arange(ord("A"), ord("Z") + 1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[_upper] = _BYTE_CODES[_upper + 32]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(n - 1, 0), base, np.uint64))])


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or len(_tables["up"]) < n:
        _tables["up"], _tables["down"] = _powers(_PRIME, n), _powers(_PRIME_INVERSE, n)
    return _tables["up"], _tables["down"]


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, run of whole texts of about max_bytes together); nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    sizes = np.asarray(pa.compute.binary_length(texts))
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + max_bytes, "right")))
        yield at, texts[at:stop]
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the n + 1 offsets of the texts in it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return every[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the n + 1 offsets of each text's words.

    `between` marks the bytes that separate words; a text's end separates too.
    """
    inside = ~between[data]
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    closes[before] = inside[before]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; fold_case reads A-Z as a-z."""
    out = np.empty(len(starts), np.uint64)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + HASHED_BYTES, "right")))
        low, high = starts[at], ends[stop - 1]
        up, down = _power_tables(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[: high - low], out=sums[1:])
        out[at:stop] = (sums[ends[at:stop] - low] - sums[starts[at:stop] - low]) * down[starts[at:stop] - low]
        at = stop
    return mixed(out)


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of `size` consecutive words of one text, and the n + 1 offsets of each text's runs."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    outs = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
    if not outs[-1]:
        return np.zeros(0, np.uint64), outs
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        rolled = rolled * _PRIME + words[k : len(words) - size + 1 + k]
    first = np.repeat(offsets[:-1] - outs[:-1], counts) + np.arange(outs[-1])
    return mixed(rolled[first]), outs
