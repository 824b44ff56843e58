"""The prefix trie of a conversation corpus: which openings are shared, and what sharing them saves.

Conversations that start with the same turns need these turns only once, for
example when their key-value caches are computed.  Each distinct opening is a
node.  Most openings belong to one conversation, and need no shuffle:

1. Each conversation's turns are chained into one digest for every opening.
2. A count-min sketch counts all digests.  It never counts too low, so an
   estimate of one proves that no other conversation starts this way.  That
   conversation's later turns are then nodes of its own, made where it lies.
3. Only openings that may be shared are grouped exactly.

Figures of whole subtrees need no walk over the tree.  A node belongs to its
smallest conversation, so each conversation has one chain of own nodes.  A
subtree holds the chains of its members, but for the part of its smallest
member's chain that lies above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm.storage import RunTables

# Rows of the sketch, and the most cells in each.  The driver and the tasks hold one bit for a cell at the end.
SKETCH_ROWS = 3
SKETCH_CELLS = 1 << 24
_CHUNK = 1 << 14
_RUN_BYTES = 1 << 16

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number sorted turns and give each the digest of everything up to it."""
    conv, depth, digest = None, 0, b""
    for batch in batches:
        depths, parents, prefixes = [], [], []
        for one, turn in zip(batch.column("conv_id").to_pylist(), batch.column("digest").to_pylist()):
            if one != conv:
                conv, depth, digest = one, 0, b""
            parents.append(digest)
            depth, digest = depth + 1, hashlib.blake2b(digest + turn, digest_size=16).digest()
            depths.append(depth)
            prefixes.append(digest)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(depths, pa.int64()), pa.array(parents, pa.binary()), pa.array(prefixes, pa.binary()), batch.column("size")],
            ["conv_id", "depth", "parent", "prefix", "size"],
        )


def _cells(prefixes: pa.Array, width: int) -> np.ndarray:
    """The cell of each digest in each row of the sketch."""
    parts = np.frombuffer(b"".join(prefixes.to_pylist()), dtype="<u4").reshape(-1, 4)
    return parts[:, :SKETCH_ROWS].T & np.uint32(width - 1)


def _count(width: int):
    """Count the digests of a task; two stands for more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((SKETCH_ROWS, width), dtype=np.uint8)
        for batch in batches:
            for row, cells in zip(counters, _cells(batch.column("prefix"), width)):
                used, times = np.unique(cells, return_counts=True)
                row[used] = np.minimum(row[used] + times, 2)
        chunks = counters.reshape(-1, min(_CHUNK, width))
        used = np.flatnonzero(chunks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([chunks[i].tobytes() for i in used], pa.binary())], ["chunk", "cells"])

    return count


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the chunks of all tasks, and keep one bit for each cell: counted more than once."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, cells in zip(batch.column("chunk").to_pylist(), batch.column("cells").to_pylist()):
            counted = np.frombuffer(cells, dtype=np.uint8)
            total[chunk] = np.minimum(total[chunk] + counted, 2) if chunk in total else counted
    bits = [np.packbits(cells > 1).tobytes() for cells in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(bits, pa.binary())], ["chunk", "cells"])


def _repeated_cells(prefixes: DataFrame, width: int) -> np.ndarray:
    """The sketch of all digests as bits: which cells counted more than one."""
    schema = "chunk long, cells binary"
    merged = prefixes.select("prefix").mapInArrow(_count(width), schema).repartition("chunk").mapInArrow(_merge, schema)
    chunk = min(_CHUNK, width)
    bits = np.zeros((SKETCH_ROWS * width // chunk, chunk // 8), dtype=np.uint8)
    for row in merged.toLocalIterator():
        bits[row.chunk] = np.frombuffer(row.cells, dtype=np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def _screen(sketch, width: int):
    """Mark openings whose estimated count is one."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = np.ones(len(batch), dtype=bool)
            for bits, cells in zip(sketch.value, _cells(batch.column("prefix"), width)):
                repeated &= (bits[cells >> 3] >> (7 - (cells & 7)) & 1).astype(bool)
            yield batch.append_column("alone", pa.array(~repeated))

    return screen


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids of one node as text, so that a node with many ends is few rows."""
    node, first, ids, size = None, None, [], 0

    def run() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([first], pa.int64()), pa.array([",".join(ids)], pa.string())], ["prefix", "first", "ids"])

    for batch in batches:
        for prefix, conv in zip(batch.column("prefix").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (prefix != node or size > _RUN_BYTES):
                yield run()
                ids, size = [], 0
            if not ids:
                node, first = prefix, conv
            ids.append(str(conv))
            size += len(ids[-1]) + 1
    if ids:
        yield run()


def _hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted runs, joined by commas."""
    nodes, hashes, node, state = [], [], None, None
    for batch in batches:
        for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
            if prefix == node:
                state.update(b"," + ids.encode())
                continue
            if state is not None:
                nodes.append(node)
                hashes.append(state.hexdigest())
            node, state = prefix, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["prefix", "ends_sha256"])
        nodes, hashes = [], []
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()], pa.string())], ["prefix", "ends_sha256"])


def _ends(members: DataFrame) -> DataFrame:
    """``prefix, ends_sha256`` of every node where conversations end; many ends of one node are spread over tasks."""
    runs = members.where("last").select("prefix", "conv_id").repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id")
    joined = runs.mapInArrow(_joined_ids, "prefix binary, first long, ids string")
    return joined.repartition("prefix").sortWithinPartitions("prefix", "first").mapInArrow(_hashed_runs, "prefix binary, ends_sha256 string")


def _openings(turns: DataFrame, tables: RunTables) -> DataFrame:
    """Every opening of every conversation, with what the sketch says about it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.octet_length(text).cast("long").alias("size"),
    )
    chained = hashed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").drop("turn")
    prefixes = tables.keep(chained.mapInArrow(_chain, "conv_id long, depth long, parent binary, prefix binary, size long"), "prefixes")

    width = 1 << min(max(8 * prefixes.count(), 1 << 10).bit_length(), SKETCH_CELLS.bit_length() - 1)
    sketch = turns.sparkSession.sparkContext.broadcast(_repeated_cells(prefixes, width))
    screened = prefixes.mapInArrow(_screen(sketch, width), "conv_id long, depth long, parent binary, prefix binary, size long, alone boolean")
    turn = Window.partitionBy("conv_id").orderBy("depth")
    # Everything after an opening of its own is the conversation's own too, whatever the sketch says of it.
    own_before = F.coalesce(F.max("alone").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    marked = screened.select(
        "conv_id", "depth", "parent", "prefix", "size",
        (F.col("alone") | own_before).alias("own"),
        (F.col("alone") & ~own_before).alias("top"),
        F.coalesce(F.lead("alone").over(turn), F.lit(False)).alias("tail"),
        F.lead("depth").over(turn).isNull().alias("last"),
    )
    return tables.keep(marked, "openings")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, tables: RunTables | None = None) -> DataFrame:
    """The trie's nodes, from the textless root (depth 0) to whole conversations.

    ``turns`` holds ``conv_id, turn, role, text``; turns of one number are
    ordered by their digests, turns without a number come first, and
    repeated rows are turns of their own.  A null role or text is empty.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name further ``conv_id``s, which have no turns.
    Other columns are not read.  Without any conversation there is no node.

    Returns, for each node: ``conv_id``, its smallest conversation;
    ``depth``, its turns; ``parent_conv_id``; ``n_convs`` that start with
    it; ``n_children``; ``n_leaves``, the childless nodes of its subtree;
    ``saved_tokens``, the bytes that the subtree's conversations repeat of
    each other; and ``ends_sha256``, the digest of the ids of conversations
    that end there, ascending and joined by commas.
    """
    tables = tables or RunTables(turns.sparkSession)
    openings = _openings(turns, tables)

    first = openings.where("depth = 1").select("conv_id", F.lit(False).alias("last"), F.col("own").alias("tail"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        first = first.unionByName(named.join(first, "conv_id", "left_anti").select("conv_id", F.lit(True).alias("last"), F.lit(False).alias("tail")))
    zero = F.lit(0).cast("long")
    roots = first.select(F.lit(b"").alias("prefix"), F.lit(None).cast("binary").alias("parent"), zero.alias("depth"), zero.alias("size"), "conv_id", "last", "tail")
    shared = openings.where("NOT own").select("prefix", "parent", "depth", "size", "conv_id", "last", "tail")
    members = tables.keep(roots.unionByName(shared), "members")

    # All but the counts is the same for all members of a node.
    nodes = tables.keep(
        members.groupBy("prefix", "parent", "depth", "size").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("tail").cast("long")).alias("tails")
        ),
        "nodes",
    )
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("found"))
    counted = tables.keep(
        nodes.join(children, "prefix", "left").select(
            "prefix", "parent", "depth", "conv_id", "n_convs",
            (F.coalesce("found", F.lit(0)) + F.col("tails")).alias("n_children"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        ),
        "counted",
    )

    chains = (
        counted.select("conv_id", "saved", (F.col("n_children") == 0).cast("long").alias("leaf"))
        .unionByName(members.where("tail").select("conv_id", zero.alias("saved"), F.lit(1).cast("long").alias("leaf")))
        .groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    )
    below = (
        members.select("conv_id", "prefix").join(tables.keep(chains, "chains"), "conv_id")
        .groupBy("prefix").agg(F.sum("saved").alias("below_saved"), F.sum("leaves").alias("n_leaves"))
    )
    above = F.coalesce(F.sum("saved").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    nothing = F.sha2(F.lit(""), 256)
    grouped = (
        counted.withColumn("above", above).join(below, "prefix").join(_ends(members), "prefix", "left")
        .select("conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", (F.col("below_saved") - F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    )

    one = F.lit(1).cast("long")
    own = openings.where("own").select(
        "conv_id", "depth", "parent", one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"), one.alias("n_leaves"),
        zero.alias("saved_tokens"), F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"), "top",
    )
    below_own = own.where("NOT top").withColumn("parent_conv_id", F.col("conv_id"))
    attached = grouped.unionByName(own.where("top").drop("top"))
    # Every first turn has the root as its parent, so these need no join.
    root = F.broadcast(nodes.where("depth = 0").select(F.col("conv_id").alias("root_conv_id")))
    high = attached.where("depth <= 1").join(root).withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.col("root_conv_id")))
    low = attached.where("depth > 1").join(nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return below_own.select(*COLUMNS).unionByName(high.select(*COLUMNS)).unionByName(low.select(*COLUMNS))
