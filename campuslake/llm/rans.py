"""Static range asymmetric numeral system over token ids, vectorised over lanes.

A block deals its ids round-robin to ``LANES`` interleaved coder states that
share one frequency table; every step codes one id of each lane at once.
States hold 64 bits and move 32 bits at a time to and from the stream.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"rANS"
LANES = 2048
BITS = 20
CHECKPOINT = 128 * LANES
# Magic, lanes, ids and checkpoints of a block; stream position and checksum of a checkpoint.
_HEADER = struct.Struct("<4sIQQ")
_POINT = struct.Struct("<QQ")
_LOW = np.uint64(1 << 31)
_HALF = np.uint64(32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of ``2**BITS``, at least 1 for every id that occurs."""
    total = int(counts.sum())
    if not total:
        return np.zeros(len(counts), dtype=np.uint32)
    scaled = np.where(counts > 0, np.maximum(1, counts.astype(np.float64) * ((1 << BITS) / total)).astype(np.int64), 0)
    order = np.argsort(-scaled, kind="stable")
    spare, at = (1 << BITS) - int(scaled.sum()), 0
    while spare:
        top = order[at % len(order)]
        step = spare if spare > 0 else max(spare, 1 - int(scaled[top]))
        scaled[top] += step
        spare, at = spare - step, at + 1
    return scaled.astype(np.uint32)


class Coder:
    """Encodes and decodes blocks of ids under one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.kind = np.dtype(np.min_scalar_type(max(len(frequencies) - 1, 0))).newbyteorder("<")
        self._symbol: np.ndarray | None = None

    def encode(self, ids: np.ndarray) -> bytes:
        """A block: header, checkpoints and the stream.

        A checkpoint stands before every :data:`CHECKPOINT` ids.  It holds
        the lanes' states and the place in the stream from which those ids
        can be decoded on their own, and their checksum.
        """
        frequency, start = self.frequency[ids], self.start[ids]
        state, words, written, points = np.full(LANES, _LOW, dtype=np.uint64), [], 0, []
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES) if len(ids) else ():
            f, s = frequency[at : at + LANES], start[at : at + LANES]
            x = state[: len(f)]
            full = x >= (f << np.uint64(63 - BITS))
            if full.any():
                words.append(x[full].astype("<u4")[::-1])
                written += len(words[-1])
                x = np.where(full, x >> _HALF, x)
            whole, rest = np.divmod(x, f)
            state[: len(f)] = (whole << np.uint64(BITS)) + rest + s
            if at % CHECKPOINT == 0:
                points.append((written, zlib.crc32(ids[at : at + CHECKPOINT].astype(self.kind).tobytes()), state.astype("<u8").tobytes()))
        stream = np.concatenate(words)[::-1].astype("<u4").tobytes() if words else b""
        table = b"".join(_POINT.pack(written - upto, crc) + states for upto, crc, states in reversed(points))
        return _HEADER.pack(MAGIC, LANES, len(ids), len(points)) + table + stream

    def decode(self, block: bytes, part: int | None = None) -> np.ndarray:
        """The ids of a block, or of one checkpoint's part of it; a wrong checksum raises ValueError."""
        magic, lanes, count, points = _HEADER.unpack_from(block)
        if magic != MAGIC or lanes != LANES:
            raise ValueError("not a block of this format")
        width = _POINT.size + 8 * lanes
        words = np.frombuffer(block, dtype="<u4", offset=_HEADER.size + points * width)
        parts = []
        for k in range(points) if part is None else [part]:
            at = _HEADER.size + k * width
            first, crc = _POINT.unpack_from(block, at)
            states = np.frombuffer(block, dtype="<u8", count=lanes, offset=at + _POINT.size).astype(np.uint64)
            parts.append(self._decode(states, words[first:], min(CHECKPOINT, count - k * CHECKPOINT)))
            if zlib.crc32(parts[-1].tobytes()) != crc:
                raise ValueError(f"part {k} of a block does not match its checksum")
        return np.concatenate(parts) if parts else np.zeros(0, dtype=self.kind)

    def _decode(self, state: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        if self._symbol is None:
            self._symbol = np.repeat(np.arange(len(self.frequency), dtype=self.kind), self.frequency.astype(np.int64))
        ids, read, mask = np.empty(count, dtype=self.kind), 0, np.uint64((1 << BITS) - 1)
        for at in range(0, count, LANES):
            x = state[: min(LANES, count - at)]
            slot = x & mask
            found = self._symbol[slot]
            ids[at : at + LANES] = found
            x = self.frequency[found] * (x >> np.uint64(BITS)) + slot - self.start[found]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << _HALF) | words[read : read + len(short)]
            read += len(short)
            state[: len(x)] = x
        return ids
