"""Near-duplicate documents by MinHash bands, exact confirmation and connected components.

1. Each text becomes its set of distinct word windows and the minima of many
   universal hash functions over that set.  Texts with equal sets are one
   node from here on, however many copies there are.
2. Minima are grouped into bands; texts that agree on a whole band belong to
   one family.  Families are found by linking each band's texts to its
   smallest one and taking connected components.
3. A family is compared in pairs of blocks of bounded size, so that a family
   of any size is spread over tasks.  The minima rule out pairs first; the
   others are decided on their full sets, and each block pair returns only
   the links needed to connect what belongs together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.components import connected_components
from campuslake.llm.storage import RunTables
from campuslake.llm.text import mix, shingle_set, word_hashes

WIDTH = 5
PERCENT = 85
ROWS = 7
BLOCK = 128
# Share of the pairs at exactly the least similarity that may agree on no band.
MISSED = 1e-6

# How far the share of agreeing minima may fall below a pair's true similarity
# before the pair is ruled out: five standard deviations of the estimate.
_SLACK = 0.12


def _hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``count`` universal hash functions on 32 bits."""
    made = mix(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32)
    return made[:count] | np.uint32(1), made[count:]


def bands_for(percent: int) -> int:
    """Bands that let at most ``MISSED`` of the pairs with a similarity of ``percent`` go unseen."""
    agree = (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


def minima(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The least value of every hash function over a set, a slice of the set at a time."""
    multiply, add = functions
    least = np.full(len(add), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at : at + 512, None] * multiply + add).min(axis=0), out=least)
    return least


def _band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(len(least) // ROWS, dtype=np.uint64)
    for row in least.reshape(-1, ROWS).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _signed(width: int, bands: int):
    functions = _hash_functions(bands * ROWS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for _, edges, words in word_hashes(batch.column("text")):
                for begin, end in zip(edges[:-1], edges[1:]):
                    shingles = shingle_set(words[begin:end], width)
                    sizes.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    keys.append(_band_keys(minima(shingles, functions)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return sign


def _with_sets(width: int, bands: int):
    """Replace the text by its shingle set and one byte of each minimum."""
    functions = _hash_functions(bands * ROWS)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, signs = [], []
            for _, edges, words in word_hashes(batch.column("text")):
                for begin, end in zip(edges[:-1], edges[1:]):
                    shingles = shingle_set(words[begin:end], width)
                    made.append(shingles.tobytes())
                    signs.append(mix(minima(shingles, functions).astype(np.uint64)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("node", "family", "block", "blocks")] + [pa.array(made, pa.binary()), pa.array(signs, pa.binary())],
                ["node", "family", "block", "blocks", "shingles", "sign"],
            )

    return sets


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, from the values that two or more of them hold."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        here = slice(*np.searchsorted(column, [at, at + 4096]))
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[owner[here], column[here] - at] = 1
        total += part @ part.T
    return total


def _compare(percent: int):
    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        sign = np.frombuffer(b"".join(group.column("sign").to_pylist()), dtype=np.uint8).reshape(len(nodes), -1)
        close = np.array([(sign == s).mean(axis=1) >= percent / 100 - _SLACK for s in sign])
        np.fill_diagonal(close, False)
        rows = np.flatnonzero(close.any(axis=1))
        links: list[tuple[int, int]] = []
        if len(rows):
            sets = [np.frombuffer(group.column("shingles")[int(r)].as_py(), dtype=np.uint64) for r in rows]
            sizes = np.array([len(s) for s in sets], dtype=np.float64)
            both = intersections(sets).astype(np.float64)
            linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
            left = np.ones(len(rows), dtype=bool)
            while left.any():
                reached = [int(np.argmax(left))]
                left[reached[0]] = False
                for r in reached:
                    near = np.flatnonzero(linked[r] & left)
                    left[near] = False
                    reached.extend(near.tolist())
                    links.extend((int(nodes[rows[r]]), int(nodes[rows[n]])) for n in near)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, tables: RunTables | None = None) -> DataFrame:
    """Groups of documents whose sets of ``width``-word windows overlap by ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs``.  ``component_id`` is the smallest id reachable over such links,
    and the document with that id is kept.  A text with fewer words than
    ``width`` is one window; a null, empty or blank text has none and is
    linked with nothing.  Rows that repeat an id count as one document and
    are kept or not together; a row without an id stays alone and is kept.
    Other columns are not read.  An empty table gives an empty result.
    """
    tables = tables or RunTables(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = bands_for(percent)
    signed = tables.keep(
        texts.mapInArrow(_signed(width, bands), "doc_id long, n_shingles long, digest binary, bands array<long>"), "signed"
    )

    # One node for each distinct set, named by the smallest id that has it.
    nodes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    keys = tables.keep(
        signed.join(nodes, "digest").where("doc_id = node").select("node", F.explode("bands").alias("band")), "bands"
    )
    first = keys.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    agree = keys.join(first, "band").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    families = tables.keep(
        connected_components(agree, tables, "families").withColumnRenamed("component", "family"), "families"
    )
    tables.drop("bands")

    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = families.join(blocks, "family").select(
        "node", "family", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    )
    other = F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), c -> c != block))"))
    pairs = (
        texts.join(members.hint("shuffle_hash"), F.col("doc_id") == F.col("node"))
        .select("node", "family", "block", "blocks", "text")
        .mapInArrow(_with_sets(width, bands), "node long, family long, block int, blocks int, shingles binary, sign binary")
        .select("*", other.alias("other"))
        .select("node", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "shingles", "sign")
    )
    links = pairs.groupBy("family", "low", "high").applyInArrow(_compare(percent), "a long, b long")
    groups = tables.keep(connected_components(links, tables, "groups"), "groups")

    named = nodes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return (
        signed.join(named, "digest", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents for which :func:`near_duplicates` keeps another one."""
    gone = near_duplicates(docs, width, percent).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
