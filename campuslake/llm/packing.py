"""Packing token sequences into rows of fixed length with little padding.

The plan is made on the histogram of lengths, which never has more entries
than the row length, whatever the number of documents:

1. Lengths above a bound are large.  They are dealt in order of length into
   groups of equal cardinality and rounded up to their group's largest.
2. With so few sizes, rows are filled by the configuration that wastes
   least, found by dynamic programming, as often as its sizes last.
3. The documents themselves take the places of the rounded sizes; what they
   leave free is filled with the small lengths, largest first, each into the
   row where it fits best.

Rows that hold the same lengths are one entry of the plan with a count, so
the plan stays small too.  Documents then find their rows by their rank among
the documents of equal length, a join on that length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.llm.storage import RunTables
from campuslake.llm.tokens import encoder

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 2048
SEPARATOR = 0
GROUPS = 128
LARGE_SHARE = 8
_SLICES = 256


def _cut(tokenizer_file: str, capacity: int):
    """Tokenize texts and describe their pieces; only the first piece of a long text is shorter."""
    end = np.array([SEPARATOR], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer_file).encode(batch.column("text").to_pylist())):
                ids += end
                count, start = len(ids) // 4, 0
                length = (count - 1) % capacity + 1
                for piece in range(-(-count // capacity)):
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, length = start + length, capacity
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def _rounded_groups(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Large lengths in descending order, dealt into groups of equal cardinality as ``(length, count)`` runs."""
    total = sum(counts.values())
    size, out, room = -(-total // groups) if total else 1, [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = size
            taken = min(left, room)
            out[-1].append((length, taken))
            left, room = left - taken, room - taken
    return out


def _best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill a row that holds the largest remaining size and wastes least."""
    first = next(i for i, n in enumerate(left) if n)
    reach: list[tuple[int, int] | None] = [None] * (capacity - sizes[first] + 1)
    reach[0] = (-1, 0)
    for i, size in enumerate(sizes):
        spare = left[i] - (i == first)
        if spare <= 0 or size >= len(reach):
            continue
        used = [0] * len(reach)
        for total in range(size, len(reach)):
            if reach[total] is None and reach[total - size] is not None and used[total - size] < spare:
                reach[total], used[total] = (i, total - size), used[total - size] + 1
    at = max(t for t, r in enumerate(reach) if r is not None)
    chosen = [0] * len(sizes)
    chosen[first] = 1
    while at:
        i, at = reach[at]
        chosen[i] += 1
    return chosen


def plan_rows(histogram: dict[int, int], capacity: int, groups: int = GROUPS, large_share: int = LARGE_SHARE) -> list[tuple[int, tuple[int, ...]]]:
    """Rows of at most ``capacity`` that hold every length of ``histogram``, as ``(count, lengths)`` entries."""
    large = {n: c for n, c in histogram.items() if n * large_share > capacity}
    runs = _rounded_groups(large, groups)
    sizes = [group[0][0] for group in runs]
    left = [sum(c for _, c in group) for group in runs]
    rows: list[tuple[int, tuple[int, ...]]] = []

    def take(group: int, count: int) -> list[tuple[int, int]]:
        """The next ``count`` documents of a group, as runs of equal length."""
        taken = []
        while count:
            length, there = runs[group][0]
            n = min(there, count)
            taken.append((length, n))
            runs[group][0] = (length, there - n)
            if n == there:
                runs[group].pop(0)
            count -= n
        return taken

    while any(left):
        chosen = _best_configuration(sizes, left, capacity)
        times = min(left[i] // n for i, n in enumerate(chosen) if n)
        places = [take(i, times) for i, n in enumerate(chosen) for _ in range(n)]
        left = [have - times * n for have, n in zip(left, chosen)]
        while times:
            n = min(place[0][1] for place in places)
            rows.append((n, tuple(place[0][0] for place in places)))
            for place in places:
                place[0] = (place[0][0], place[0][1] - n)
                if not place[0][1]:
                    place.pop(0)
            times -= n

    # Rows by free space; best fit takes the smallest space that is large enough.
    free: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for count, lengths in rows:
        free.setdefault(capacity - sum(lengths), []).append((count, lengths))
    spaces = sorted(free)
    for length in sorted((n for n in histogram if n not in large), reverse=True):
        count = histogram[length]
        while count:
            at = bisect.bisect_left(spaces, length)
            if at == len(spaces):
                per_row = min(capacity // length, count)
                count, entry, space = count % per_row, (count // per_row, (length,) * per_row), capacity - per_row * length
            else:
                space = spaces[at]
                n, lengths = free[space].pop()
                if not free[space]:
                    del free[space], spaces[at]
                per_row = min(space // length, count)
                used = min(n, count // per_row)
                if used < n:
                    if space not in free:
                        bisect.insort(spaces, space)
                    free.setdefault(space, []).append((n - used, lengths))
                count, entry, space = count - used * per_row, (used, lengths + (length,) * per_row), space - per_row * length
            if space not in free:
                bisect.insort(spaces, space)
            free.setdefault(space, []).append(entry)
    return [entry for space in spaces for entry in free[space]]


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, tables: RunTables | None = None) -> DataFrame:
    """Tokenize ``docs`` and place every piece in a sequence of at most ``capacity`` tokens.

    Each text's ids are followed by one separator id; longer ones are cut
    into full pieces, of which the first may be shorter.  Returns ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``.  A null or empty
    text is its separator alone.  Rows may repeat or lack an id.  Other
    columns are not read.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    tables = tables or RunTables(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    # Pieces of equal length are ranked in slices, so that a common length is not one task's work.
    pieces = tables.keep(
        texts.mapInArrow(_cut(tokenizer_file, capacity), schema).withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_SLICES)).cast("int")),
        "pieces",
    )
    slices = pieces.groupBy("length", "slice").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in slices.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    placed, seen, sequence = [], dict.fromkeys(histogram, 0), 0
    for count, lengths in plan_rows(histogram, capacity):
        offset = 0
        for length in lengths:
            placed.append((length, seen[length], seen[length] + count - 1, sequence, offset))
            seen[length] += count
            offset += length
        sequence += count
    plan = spark.createDataFrame(placed, "for_length long, first long, last long, sequence long, offset long")

    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    rank = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")) - 1
    return (
        pieces.withColumn("rank", rank)
        .join(before, ["length", "slice"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        # The plan's size is bounded by the row length, not by the data.
        .join(F.broadcast(plan), (pieces["length"] == plan["for_length"]) & F.col("rank").between(F.col("first"), F.col("last")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
