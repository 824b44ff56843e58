"""Documents that hold benchmark questions, also with other numbers, names and units.

Texts become templates: numbers, names and units are replaced by typed
placeholders, other words stay; a name of several words is one placeholder.  Windows of template words are joined by hash
between documents and benchmark items.  Where an item's windows line up in a
document, the values behind the placeholders are compared: a
re-parameterised question replaces each value by one other value throughout.
Words added or left out move what follows them, so a passage is put together
from windows at neighbouring distances.

Short items, and items made mostly of numbers, units and names, leave no
template worth a search.  They are searched for word for word.

A bitmap of fixed size, made from the benchmark's windows, lets the scan of
the documents pass on only windows that can match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.text import find_words, hash_runs, mix, text_blocks, window_hashes

WIDTH = 8
MIN_SHARE = 0.5

# Units of measure that follow a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg lb lbs oz ton tons ml l liter liters litre litres "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "percent usd eur dollar dollars euro euros cent cents kmh mph km2 m2 m3 degrees c f k"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(code) for code in (1, 2, 3))
_BITMAP_BITS = 25

_bytes = np.arange(256)
_DIGIT = (_bytes >= 48) & (_bytes <= 57)
_UPPER = (_bytes >= 65) & (_bytes <= 90)
_WORD = _DIGIT | _UPPER | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
_POINT = np.isin(_bytes, [44, 46])
_STOP = np.isin(_bytes, [10, 33, 46, 58, 63])
# Between two names, these mean that they are not one.
_APART = _STOP | np.isin(_bytes, list(b',;/|()[]"'))


def _hash_words(words: list[str]) -> np.ndarray:
    block = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    return np.sort(hash_runs(block, *find_words(block, np.array([0, len(block)]), _WORD[block])))


_UNIT_HASHES = _hash_words(UNITS)


def templates(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its row, template words, the values behind placeholders (0 elsewhere) and the words as written."""
    for first, edges, block in text_blocks(column):
        if not len(block):
            continue
        inside, digit = _WORD[block], _DIGIT[block]
        inside[1:-1] |= _POINT[block[1:-1]] & digit[:-2] & digit[2:]
        begins, ends = find_words(block, edges, inside)
        values = hash_runs(block, begins, ends)
        number = digit[begins] & digit[ends - 1]
        # A capital letter makes a name unless a sentence, or the text, begins there.
        stops = np.concatenate([[0], np.cumsum(_STOP[block])])
        second = block[np.minimum(begins + 1, len(block) - 1)]
        capital = _UPPER[block[begins]] | ((block[begins] == 0xC3) & (second >= 0x80) & (second <= 0x9E))
        inner = np.zeros(len(begins), dtype=bool)
        inner[1:] = stops[begins[1:]] == stops[ends[:-1]]
        rows = np.searchsorted(begins, edges)
        inner[rows[:-1][rows[:-1] < len(begins)]] = False
        unit = np.zeros(len(begins), dtype=bool)
        unit[1:] = number[:-1]
        unit &= np.isin(values, _UNIT_HASHES) & ~number
        code = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(capital & inner, _NAME, np.uint64(0))))
        # Names side by side are one name.
        apart = np.concatenate([[0], np.cumsum(_APART[block])])
        heads = np.ones(len(begins), dtype=bool)
        heads[1:] = (code[1:] != _NAME) | (code[:-1] != _NAME) | (apart[begins[1:]] != apart[ends[:-1]])
        at = np.flatnonzero(heads)
        within = (np.arange(len(begins)) - at[np.cumsum(heads) - 1]).astype(np.uint64) if len(at) else values
        whole = np.add.reduceat(mix(values + within), at) if len(at) else values
        words = np.where(code > 0, code, values)[at]
        slots = np.where(code[at] > 0, whole, np.uint64(0))
        heads = np.searchsorted(begins[at], edges)
        for row, (a, b, c, d) in enumerate(zip(heads[:-1], heads[1:], rows[:-1], rows[1:])):
            yield first + row, words[a:b], slots[a:b], values[c:d]


def _windows(id_column: str, width: int, bitmap: np.ndarray | None, literal_widths: tuple[int, ...] = ()):
    """Windows with their place and slot values; only those in the bitmap, where there is one.

    ``literal`` is 0 for template windows and the width of windows of words as
    written.  Without a bitmap only texts that have no usable template window
    get the latter; with one, every text gets those of ``literal_widths``.
    """

    def in_bitmap(found: np.ndarray) -> np.ndarray:
        bit = found & np.uint64((1 << _BITMAP_BITS) - 1)
        return np.flatnonzero((bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1))

    def of_text(words: np.ndarray, slots: np.ndarray, written: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        found = window_hashes(words, width)
        if bitmap is not None:
            yield 0, in_bitmap(found), found
            for size in literal_widths:
                found = window_hashes(written, size)
                at = in_bitmap(found)
                # An item shorter than the width is one window: its first place is enough.
                yield size, at if size == width else at[np.unique(found[at], return_index=True)[1]], found
            return
        # A window that is mostly placeholders says too little.
        open_slots = np.convolve(slots > 0, np.ones(width, dtype=int), "valid") if len(found) else found
        at = np.flatnonzero(open_slots <= width // 2)
        if len(at):
            yield 0, at, found
        elif len(written):
            found = window_hashes(written, min(width, len(written)))
            yield min(width, len(written)), np.arange(len(found)), found

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, hashes, literals, values = [], [], [], [], []
            ids = batch.column(id_column)
            for row, words, slots, written in templates(batch.column("text")):
                for literal, at, found in of_text(words, slots, written):
                    if len(at):
                        owners += [ids[row].as_py()] * len(at)
                        places.append(at)
                        hashes.append(found[at].view(np.int64))
                        literals += [literal] * len(at)
                        values += [[] if literal else slots[p : p + width][slots[p : p + width] > 0].view(np.int64) for p in at]
            flat = lambda x: np.concatenate(x) if x else np.zeros(0, dtype=np.int64)
            columns = [(owners, pa.int64()), (flat(places), pa.int64()), (flat(hashes), pa.int64()), (literals, pa.int32()), (values, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], [id_column, "place", "window", "literal", "slots"])

    return windows


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item whose template it holds.

    Returns ``doc_id, item_id, share, n_slots, n_changed``: the share of the
    item's windows found in one passage, its placeholders compared, and how many of
    them have another value in the document.  A pair counts when ``share`` is
    at least ``min_share`` and every value of the item stands for one value of
    the document.  Words added or left out may move the parts of a passage by up
    to half of the item's length.  An item with fewer than ``width`` words, or
    with more placeholders than other words throughout, counts where the
    document holds all of it word for word; it has no slots.
    Null and empty texts hold nothing; rows without an id are left out; rows
    that repeat an id count as one document.  Other columns are not read.
    Empty tables give an empty result.
    """
    schema = "place long, window long, literal int, slots array<long>"
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = items.mapInArrow(_windows("item_id", width, None), f"item_id long, {schema}")

    bit = F.col("window").bitwiseAND(F.lit((1 << _BITMAP_BITS) - 1))
    words = items.select("literal", F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, int(window & 63))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"), F.collect_set("literal").alias("literals"))
    bitmap = np.zeros(1 << (_BITMAP_BITS - 6), dtype=np.uint64)
    literals = set()
    for row in words.collect():
        bitmap[row.word] = row.bits & 0xFFFFFFFFFFFFFFFF
        literals.update(row.literals)

    sizes = items.groupBy("item_id", "literal").agg(F.countDistinct("place").alias("n_windows"), (F.max("place") + width).alias("n_words"))
    wanted = items.select("item_id", "literal", "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    met = texts.mapInArrow(_windows("doc_id", width, bitmap, tuple(sorted(literals - {0}))), f"doc_id long, {schema}").join(wanted, ["window", "literal"])

    # A part of a passage that has no word more or less keeps one distance between its places and the item's.
    one_to_one = lambda pairs: F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"]))) == F.size(pairs)
    parts = (
        met.groupBy("doc_id", "item_id", "literal", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(
            F.collect_set("item_place").alias("places"),
            F.array_distinct(F.flatten(F.collect_set(F.zip_with("item_slots", "slots", lambda i, d: F.struct(i.alias("item"), d.alias("doc")))))).alias("pairs"),
        )
        .where(one_to_one(F.col("pairs")))
        .join(sizes, ["item_id", "literal"])
        .where((F.col("literal") == 0) | (F.size("places") == F.col("n_windows")))
    )

    # Stretches of distances overlap by half, so that parts close enough to each other share one.
    stretch = F.floor(F.col("shift") / F.greatest(F.lit(width), F.col("n_words") / 2))
    passages = (
        parts.select("*", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
        .groupBy("doc_id", "item_id", "literal", "n_windows", "stretch")
        .agg(F.sum(F.size("places")).alias("most"), F.collect_list(F.struct(F.size("places").alias("n"), "shift", "places", "pairs")).alias("parts"))
        .where(F.col("most") >= min_share * F.col("n_windows"))
    )

    def joined(passage: Column, part: Column) -> Column:
        """The passage with a part added, unless the part gives one of its values another meaning."""
        pairs = F.array_union(passage["pairs"], part["pairs"])
        more = F.struct(F.array_union(passage["places"], part["places"]).alias("places"), pairs.alias("pairs"))
        return F.when(one_to_one(pairs), more).otherwise(passage)

    nothing = F.expr("cast(named_struct('places', array(), 'pairs', array()) as struct<places: array<bigint>, pairs: array<struct<item: bigint, doc: bigint>>>)")
    return (
        passages.withColumn("passage", F.aggregate(F.reverse(F.array_sort("parts")), nothing, joined))
        .select("doc_id", "item_id", (F.size("passage.places") / F.col("n_windows")).alias("share"), "passage.pairs")
        .where(F.col("share") >= min_share)
        .withColumn("changed", F.size(F.filter("pairs", lambda p: p["item"] != p["doc"])))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("share", -F.col("changed"), F.size("pairs").alias("n_slots"), "changed")).alias("best"))
        .select("doc_id", "item_id", "best.share", "best.n_slots", F.col("best.changed").alias("n_changed"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.col("doc_id") == F.col("_leak"), "left_anti")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
