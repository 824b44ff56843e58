"""Word and shingle hashes of whole texts, computed for an Arrow batch at a time.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
All functions work on the UTF-8 bytes of a batch as one numpy array, so the
cost per word is a few vector operations and memory follows the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_BLOCK_BYTES = 1 << 17
# Masks that keep the first 0 to 8 bytes of a little-endian 64-bit value.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and UTF-8 bytes of a string column; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return ends, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of neighbouring whole texts as ``(first row, offsets from 0, bytes)``, each small enough for the CPU cache unless one text is larger."""
    offsets, data = text_buffers(column)
    rows, first = len(offsets) - 1, 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, side="right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def find_words(block: np.ndarray, edges: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of ``inside`` bytes; no run crosses an edge."""
    cut = np.zeros(len(block) + 1, dtype=bool)
    cut[edges] = True
    cut[0] = cut[-1] = True
    outside = ~inside
    begins = inside & cut[:-1]
    begins[1:] |= inside[1:] & outside[:-1]
    ends = inside & cut[1:]
    ends[:-1] |= inside[:-1] & outside[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_runs(block: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the lower-cased bytes of each run, taken eight at a time."""
    low = np.zeros(len(block) + 8, dtype=np.uint8)
    np.take(LOWER, block, out=low[: len(block)])
    eights = np.ndarray((len(block) + 1,), dtype="<u8", buffer=low, strides=(1,))
    left = ends - begins
    hashes = left.astype(np.uint64)
    runs, done = np.arange(len(begins)), 0
    while len(runs):
        value = eights[begins[runs] + done] & _FIRST_BYTES[np.minimum(left[runs] - done, 8)]
        hashes[runs] = mix(hashes[runs] * _WORD_BASE + value)
        done += 8
        runs = runs[left[runs] > done]
    return hashes


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts as ``(first row, words before each row and in all, hash of every word)``."""
    for first, edges, block in text_blocks(column):
        begins, ends = find_words(block, edges, ~SPACE[block]) if len(block) else (edges[:0], edges[:0])
        yield first, np.searchsorted(begins, edges), hash_runs(block, begins, ends)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` neighbouring words (none when there are fewer)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n].copy()
    for k in range(1, width):
        total = total * _WORD_BASE + words[k : k + n]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    ordered = np.sort(values)
    keep = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=keep[1:])
    return ordered[keep]


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct windows of a text; a shorter text is one window, an empty one has none."""
    return distinct(window_hashes(words, min(width, len(words)))) if len(words) else words
