"""Stupid-backoff scores of documents under an n-gram model of the rest of the corpus.

A document must not vouch for itself: its own n-grams are taken off the
corpus counts before it is scored.

Documents are read once into blocks of some hundred thousand words, and each
block gives one row for each of its distinct n-grams.  Their counts are summed
by n-gram hash and go back to the blocks, where the scores are summed per
document.  A frequent n-gram has one row for each block, however often it
occurs.  Longer n-grams come last, and only those whose pairs of words all occur
in other documents are counted: no other can occur elsewhere.

The rows of all n-grams take many times the room of the texts.  So they are
counted in parts, by length and ranges of their hashes: of each part only the corpus counts
stay, one compressed list for each block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.llm.storage import RunTables
from campuslake.llm.text import word_hashes

ORDER = 3
BACKOFF = 0.4
BLOCK_WORDS = 1 << 19
# Parts in which the n-grams of each length are counted; single words are few and take one.
PARTS = 3

# What a word that occurs nowhere else counts as.
_UNSEEN = 0.5
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _pack(values: np.ndarray) -> bytes:
    """Compressed byte planes of 64-bit values, without the upper ones if no value reaches them."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()
    return bytes([width]) + len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[9:], int.from_bytes(data[1:9], "little"), codec="zstd", asbytes=True)
    planes = np.frombuffer(planes, dtype=np.uint8).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for at, plane in enumerate(planes):
        values[:, at] = plane
    return values.view("<u8").ravel()


def _sorted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of the hashes, and the sorted hashes.  Sorting their upper bits with their places is several times as fast as ``argsort``."""
    bits = np.uint64(len(hashes).bit_length())
    order = hashes >> bits
    order <<= bits
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= (np.uint64(1) << bits) - np.uint64(1)
    order = order.view(np.int64)
    found = hashes[order]
    if (found[1:] < found[:-1]).any():
        order = np.argsort(hashes, kind="stable")
        found = hashes[order]
    return order, found


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal rows begin, and how long they are."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    begins = np.flatnonzero(new)
    return begins, np.diff(begins, append=len(columns[0]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time: a block's arrays are large."""
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def _blocks(block_words: int):
    """Word hashes of neighbouring documents, each word as its place in the block's sorted vocabulary."""

    def block(docs: list, words: list[np.ndarray]) -> pa.RecordBatch:
        by_word, hashes = _sorted(np.concatenate(words))
        begins, times = _runs(hashes)
        vocabulary, places = hashes[begins], np.empty(len(hashes), np.int64)
        places[by_word] = np.repeat(np.arange(len(begins)), times)
        row = [int.from_bytes(os.urandom(8), "little", signed=True), sum(map(len, words)), docs, [len(w) for w in words], _pack(np.diff(vocabulary, prepend=np.uint64(0))), _pack(places)]
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["block", "n_words", "docs", "lengths", "vocabulary", "places"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, words, size = [], [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, edges, hashes in word_hashes(batch.column("text")):
                docs += ids[first : first + len(edges) - 1]
                words += [hashes[a:b] for a, b in zip(edges[:-1], edges[1:])]
                size += len(hashes)
                if size >= block_words:
                    yield block(docs, words)
                    docs, words, size = [], [], 0
        if docs:
            yield block(docs, words)

    return collect


def _grams(row: dict, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: at which words of the block an n-gram to count ends, and the hash of the n-gram there.

    An n-gram of three words or more is left out if it has a pair of words that no other document has.
    """
    vocabulary = np.cumsum(_unpack(row["vocabulary"]), dtype=np.uint64)
    words = vocabulary[_unpack(row["places"]).view(np.int64)]
    whole, total = np.ones(len(words), dtype=bool), words
    yield whole, total
    for n in range(2, order + 1):
        if n == 2:
            lengths = np.array(row["lengths"], np.int64)
            whole = np.ones(len(words), dtype=bool)
            whole[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
        else:
            whole = np.unpackbits(np.frombuffer(row["known"], np.uint8), count=len(words)).astype(bool) if n == 3 else whole
            whole = whole & np.roll(whole, 1)
        total = np.roll(total, 1)
        total *= _BASE
        total += words
        yield whole, total


def _elsewhere(whole: np.ndarray, total: np.ndarray, doc: np.ndarray, shared: list[dict], parts: int) -> np.ndarray:
    """For every word, how often the n-gram ending there occurs in other documents."""
    ends = np.flatnonzero(whole)
    order, hashes = _sorted(total[ends])
    ends = ends[order]
    begins, times = _runs(hashes)
    _, own = _runs(hashes, doc[ends])
    totals = times.copy()
    first = np.searchsorted(_part(hashes[begins], parts), np.arange(parts, dtype=np.uint64))
    for row in shared:
        found = _unpack(row["totals"]).view(np.int64)
        here = totals[first[row["part"]] :][: len(found)]
        np.maximum(here, found, out=here)
    rest = np.zeros(len(doc))
    rest[ends] = np.repeat(totals, times) - np.repeat(own, own)
    return rest


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _counted(words: int, part: int, parts: int):
    """One row for each distinct n-gram of ``words`` words of a block in this part.

    ``own`` holds two numbers, as these rows are many: the n-gram's place in the
    part, and in the lower 32 bits its count in the block.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            *_, (whole, total) = _grams(row, words)
            grams, counts = np.unique(total[whole & (_part(total, parts) == part)], return_counts=True)
            columns = [np.full(len(grams), row["block"]), grams.view(np.int64), np.arange(len(grams)) << 32 | counts]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["block", "gram", "own"])

    return rows


def _listed(words: int, part: int):
    """The corpus counts of a block's n-grams in this part by place; 0 for those that no other block has."""

    def totals(rows: pa.Table) -> pa.Table:
        place = rows["own"].to_numpy() >> 32
        found = np.zeros(place.max() + 1, np.int64)
        found[place] = rows["total"].to_numpy()
        columns = {"words": pa.array([words], pa.int64()), "part": pa.array([part], pa.int64()), "totals": pa.array([_pack(found)], pa.binary())}
        return pa.table({"block": rows["block"][:1]} | columns)

    return totals


def _with_known_pairs(parts: int):
    """The block, with one bit for each word: whether it and the word before it make a pair that other documents have."""

    def known(block: pa.Table, shared: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        doc = np.repeat(np.arange(len(row["lengths"])), row["lengths"])
        *_, (whole, total) = _grams(row, 2)
        bits = np.packbits(_elsewhere(whole, total, doc, shared.to_pylist(), parts) > 0).tobytes()
        return block.append_column("known", pa.array([bits], pa.binary()))

    return known


def _scored(parts: list[int], corpus_words: int):
    def score(block: pa.Table, shared: pa.Table) -> pa.Table:
        row, shared = block.to_pylist()[0], shared.to_pylist()
        lengths = np.array(row["lengths"], np.int64)
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        doc = np.repeat(np.arange(len(lengths)), lengths)
        for words, (whole, total) in enumerate(_grams(row, len(parts)), 1):
            rest = _elsewhere(whole, total, doc, [r for r in shared if r["words"] == words], parts[words - 1])
            if words == 1:
                logs = np.log(np.maximum(rest, _UNSEEN)) - np.log(np.maximum(corpus_words - lengths, 1))[doc]
            else:
                seen = rest > 0
                logs[within >= words - 1] += np.log(BACKOFF)
                at = np.flatnonzero(seen)
                logs[at] = np.log(rest[at]) - np.log(context[at - 1])
            context = rest
        n_docs = len(lengths)
        return pa.table(
            {
                "doc_id": pa.array(row["docs"], pa.int64()),
                "n_words": lengths,
                "n_seen": np.bincount(doc, seen, n_docs).astype(np.int64),
                "log_score": np.bincount(doc, logs, n_docs).astype(np.float64),
            }
        )

    return score


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove shuffle files as soon as the table made from them is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _shared(grams: DataFrame) -> DataFrame:
    """Rows ``block, own, total`` of the n-grams found in more than one block, with their corpus counts.

    A frequent n-gram has one row among the hundred thousands of each block, too
    few to make its partition stand out.
    """
    n = F.col("own").bitwiseAND(F.lit(0xFFFFFFFF))
    return grams.withColumn("total", F.sum(n).over(Window.partitionBy("gram"))).where(F.col("total") > n).select("block", "own", "total")


def backoff_scores(docs: DataFrame, order: int = ORDER, tables: RunTables | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Log score of every text of ``docs`` given the n-grams (``order`` 2 or more) of all other rows.

    Returns ``doc_id, n_words, n_seen, log_score, mean_log_score``: ``n_seen``
    words end an n-gram of full ``order`` that occurs elsewhere.  The first
    words of a text have shorter contexts.  Null, empty and blank texts have
    no words, a score of 0 and no mean.  Rows may repeat or lack an id; each
    counts as a document.  Other columns are not read.  An empty table gives
    an empty result.
    """
    tables = tables or RunTables(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    columns = "block long, n_words long, docs array<long>, lengths array<long>, vocabulary binary, places binary"
    blocks = tables.keep(texts.mapInArrow(_blocks(block_words), columns), "blocks")
    n_blocks, corpus_words = blocks.agg(F.count("block"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    parts = [1] + [max(1, min(PARTS, n_blocks))] * (order - 1)
    shared = []
    with _freed_shuffles(docs.sparkSession):
        for words, part in [(n, part) for n, count in enumerate(parts, 1) for part in range(count)]:
            if (words, part) == (3, 0):
                pairs = reduce(DataFrame.union, shared[1:]).groupBy("block")
                blocks = tables.keep(blocks.groupBy("block").cogroup(pairs).applyInArrow(_with_known_pairs(parts[1]), f"{columns}, known binary"), "known")
                tables.drop("blocks")
            grams = blocks.mapInArrow(_counted(words, part, parts[words - 1]), "block long, gram long, own long")
            totals = _shared(grams).groupBy("block").applyInArrow(_listed(words, part), "block long, words long, part long, totals binary")
            shared.append(tables.keep(totals, f"totals-{words}-{part}"))
    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.union, shared).groupBy("block"))
        .applyInArrow(_scored(parts, corpus_words), "doc_id long, n_words long, n_seen long, log_score double")
        .withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score under the trigram model of all other documents."""
    return backoff_scores(spark.read.parquet(f"{root}/documents.parquet"))
