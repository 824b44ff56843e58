"""Packing documents into windows of several lengths, all of them full.

Short documents in long windows cost attention for nothing, and windows that
hold one document each leave gaps.  So there are several window lengths, or
tiers:

1. Each document goes to the shortest window that holds it; longer ones are
   first cut into windows of the longest kind.
2. Tiers are packed from the longest down.  The gap beside a window's first
   document is filled with documents of shorter tiers, largest first.
3. What is still free is filled by cutting one more document, whose rest goes
   back to the tier of its new length.
4. Windows are dealt to training steps so that each step gets its share of
   every tier, and within a tier its share of attention work.

A task packs the texts it reads in blocks, so nothing is shuffled and memory
is bounded.  What is left when a task ends fills no window; the leftovers of
many tasks are packed together in the same way, until one task remains.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.storage import RunTables
from campuslake.llm.tokens import encoder

TOKENIZER = "word_bpe_49k.json"
END = 2
TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 18
_BLOCK_TOKENS = 1 << 22
_BLOCK_PIECES = 1 << 14
_TASKS_TOGETHER = 64

_FIELDS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "window": pa.int32(), "step": pa.int64(), "ids": pa.binary(),
}
_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window int, step long, ids binary"


@dataclass(frozen=True, slots=True, order=True)
class Piece:
    """Neighbouring ids of one document, with their place in it."""

    length: int
    number: int  # tells pieces of equal length apart
    start: int
    doc_id: int | None
    doc_tokens: int
    ids: memoryview

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids and the rest."""
        return (
            Piece(length, self.number, self.start, self.doc_id, self.doc_tokens, self.ids[: 4 * length]),
            Piece(self.length - length, self.number, self.start + length, self.doc_id, self.doc_tokens, self.ids[4 * length :]),
        )


def full_windows(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[list[Piece]], list[Piece]]:
    """Pieces arranged in windows that each hold exactly a tier's length, and what fills none."""
    windows: list[list[Piece]] = []
    pool: list[Piece] = []
    for piece in pieces:
        while piece.length > tiers[-1]:
            head, piece = piece.cut(tiers[-1])
            windows.append([head])
        pool.append(piece)
    pool.sort()
    while pool:
        window = [pool.pop()]
        size = next(tier for tier in tiers if tier >= window[0].length)
        gap = size - window[0].length
        while gap and pool:
            # Everything left is of this tier or a shorter one; the largest that fits goes first.
            at = bisect_right(pool, gap, key=lambda piece: piece.length)
            if at:
                window.append(pool.pop(at - 1))
            else:
                head, rest = pool.pop(0).cut(gap)
                window.append(head)
                insort(pool, rest)
            gap -= window[-1].length
        if gap:
            return windows, window
        windows.append(window)
    return windows, []


def balanced_steps(windows: list[list[Piece]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each window: steps differ by one window of a tier at most, and little in attention work."""
    sizes = [sum(piece.length for piece in window) for window in windows]
    steps = max(1, round(sum(sizes) / step_tokens))
    work = [sum(piece.length**2 for piece in window) for window in windows]
    order = sorted(range(len(windows)), key=lambda i: (sizes[i], work[i]), reverse=True)
    dealt = [0] * len(windows)
    for place, i in enumerate(order):
        turn, step = divmod(place, steps)
        # Every other turn runs backwards, so that no step always gets the heaviest window.
        dealt[i] = step if turn % 2 == 0 else steps - 1 - step
    return dealt


class _Packer:
    """Packs the pieces of one task; ``level`` counts how often leftovers were gathered before."""

    def __init__(self, tiers: tuple[int, ...], level: int, last: bool):
        self.tiers, self.last = tiers, last
        self.windows_made = self.steps_made = (level << 22 | TaskContext.get().partitionId()) << 36
        self.pool: list[Piece] = []
        self.tokens = self.seen = 0

    def add(self, doc_id: int | None, start: int, doc_tokens: int, ids: bytes) -> Iterator[pa.RecordBatch]:
        self.seen += 1
        self.pool.append(Piece(len(ids) // 4, self.seen, start, doc_id, doc_tokens, memoryview(ids)))
        self.tokens += len(ids) // 4
        if self.tokens >= _BLOCK_TOKENS or len(self.pool) >= _BLOCK_PIECES:
            yield self._pack()

    def finish(self) -> Iterator[pa.RecordBatch]:
        yield self._pack()
        if self.last and self.pool:
            yield self._rows([self.pool], [0], self.tiers[-1])
        elif self.pool:
            left = [(p.doc_id, p.start, p.length, None, p.doc_tokens, None, None, None, None, bytes(p.ids)) for p in self.pool]
            yield self._batch(left)

    def _pack(self) -> pa.RecordBatch:
        windows, self.pool = full_windows(self.pool, self.tiers)
        self.tokens = sum(piece.length for piece in self.pool)
        return self._rows(windows, balanced_steps(windows))

    def _rows(self, windows: list[list[Piece]], steps: list[int], padded_to: int | None = None) -> pa.RecordBatch:
        rows = []
        for window, step in zip(windows, steps):
            size, offset = padded_to or sum(piece.length for piece in window), 0
            for p in window:
                rows.append((p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, self.windows_made, offset, size, self.steps_made + step, None))
                offset += p.length
            self.windows_made += 1
        self.steps_made += max(steps, default=-1) + 1
        return self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(_FIELDS)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FIELDS.values())], list(_FIELDS))


def _pack_texts(tokenizer_file: str, end: int, tiers: tuple[int, ...]):
    mark = np.array([end], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(tiers, 0, last=False)
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer_file).encode(batch.column("text").to_pylist())):
                yield from packer.add(doc, 0, len(ids) // 4 + 1, ids + mark)
        yield from packer.finish()

    return pack


def _pack_leftovers(tiers: tuple[int, ...], level: int, last: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(tiers, level, last)
        for batch in batches:
            for row in batch.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist():
                yield from packer.add(**row)
        yield from packer.finish()

    return pack


def tiered_sequences(
    docs: DataFrame, tokenizer_file: str, end: int = END, tiers: tuple[int, ...] = TIERS, tables: RunTables | None = None
) -> DataFrame:
    """Tokenize ``docs`` and place every id in a sequence that is as long as one of ``tiers``.

    ``tiers`` ascend.  ``end`` follows each text's ids.  Returns, for each
    piece of a document, ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, window, step``: ``window`` is the sequence's length
    and ``step`` the training step it belongs to.  Only one sequence of the
    result may need padding, up to the longest tier.  A null or empty text is
    its end id alone.  Rows may repeat or lack an id.  Other columns are not
    read.  An empty table gives an empty result.
    """
    tables = tables or RunTables(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = [tables.keep(texts.mapInArrow(_pack_texts(tokenizer_file, end, tiers), _SCHEMA), "packed")]
    tasks = len(packed[0].inputFiles())
    while tasks > 1 or len(packed) == 1:
        tasks = -(-tasks // _TASKS_TOGETHER)
        left = packed[-1].where("ids IS NOT NULL").coalesce(max(tasks, 1))
        packed.append(tables.keep(left.mapInArrow(_pack_leftovers(tiers, len(packed), tasks <= 1), _SCHEMA), f"leftovers-{len(packed)}"))
    return reduce(DataFrame.unionAll, packed).where("ids IS NULL").drop("ids")


def tiered_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 512 to 4096 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return tiered_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
