"""Token ids of a corpus in a compact binary format that decodes in parallel.

A token file is a folder of two Parquet tables: ``frequencies``, the one
frequency table that all blocks share, and ``blocks``.  A block holds the ids
of neighbouring documents in ascending id order, compressed by an asymmetric
numeral system (:mod:`campuslake.llm.rans`), with the documents' ids and
lengths beside it.  Blocks are independent, and each has checkpoints and
checksums, so readers decode any part of the corpus on their own.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.llm.rans import BITS, Coder, scaled_frequencies
from campuslake.llm.storage import RunTables
from campuslake.llm.tokens import encoder
from campuslake.plans.queries import output_root

TOKENIZER = "word_bpe_49k.json"
END = 2
BLOCK_IDS = 1 << 20
_BLOCKS = "part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, ids binary"


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes for each id where all ids of the block fit, else four."""
    return ids.astype("<u2" if len(ids) == 0 or ids.max() < 1 << 16 else "<u4").tobytes()


def _wide(ids: pa.BinaryScalar, count: int) -> np.ndarray:
    return np.frombuffer(ids.as_buffer(), dtype="<u2" if ids.as_buffer().size == 2 * count else "<u4")


def _collected(tokenizer_file: str, end: int):
    """Tokenize sorted documents and gather neighbours into blocks of about ``BLOCK_IDS`` ids."""
    mark = np.array([end], dtype="<u4").tobytes()

    def block_of(part, number, docs, ids):
        lengths = [len(i) // 4 for i in ids]
        row = [[part], [number], [sum(lengths)], [docs], [lengths], [_narrow(np.frombuffer(b"".join(ids), dtype="<u4"))]]
        return pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(row, [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()])],
            ["part", "block", "n_ids", "doc_ids", "lengths", "ids"],
        )

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, docs, ids, size = 0, 0, [], [], 0
        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else part
            for doc, found in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer_file).encode(batch.column("text").to_pylist())):
                docs.append(doc)
                ids.append(found + mark)
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block_of(part, number, docs, ids)
                    number, docs, ids, size = number + 1, [], [], 0
        if docs:
            yield block_of(part, number, docs, ids)

    return collect


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids, n in zip(batch.column("ids"), batch.column("n_ids").to_pylist()):
            counts = np.bincount(_wide(ids, n), minlength=len(total))
            counts[: len(total)] += total
            total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])


def _encoded(coder: Coder):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                ids = coder.encode(_wide(one.column("ids")[0], one.column("n_ids")[0].as_py()))
                yield one.set_column(one.schema.get_field_index("ids"), "ids", pa.array([ids], pa.binary()))

    return encode


def _documents(coder: Coder, with_ids: bool):
    """Decode blocks to one row per document."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, block, _, docs, lengths, coded = (column[row].as_py() for column in batch.columns)
                ids = memoryview(coder.decode(coded).astype("<u4").tobytes())
                ends = np.cumsum(lengths)
                each = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths)]
                columns = [
                    pa.array([part] * len(docs), pa.int32()), pa.array([block] * len(docs), pa.int32()), pa.array(docs, pa.int64()),
                    pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64()), pa.array([zlib.crc32(i) for i in each], pa.int64()),
                ]
                names = ["part", "block", "doc_id", "offset", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array([bytes(i) for i in each], pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return split


def write_token_file(docs: DataFrame, tokenizer_file: str, path: str, end: int = END, tables: RunTables | None = None) -> None:
    """Tokenize ``docs`` and write their ids, in ascending ``doc_id`` order, as a token file at ``path``.

    ``end`` follows every document's ids.  A null or empty text is its end id
    alone.  Rows without an id come first; rows may repeat.  Other columns
    are not read.  An empty table gives a file without blocks.
    """
    tables = tables or RunTables(docs.sparkSession)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("text"))
    plain = tables.keep(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(_collected(tokenizer_file, end), _BLOCKS), "ids")

    # One row for each id of the vocabulary at most.
    counted = plain.select("n_ids", "ids").mapInArrow(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in counted), default=-1) + 1, dtype=np.int64)
    for r in counted:
        counts[r.id] = r.n
    frequencies = scaled_frequencies(counts)
    rows = [(i, int(f)) for i, f in enumerate(frequencies)]
    docs.sparkSession.createDataFrame(rows, "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    plain.mapInArrow(_encoded(Coder(frequencies)), _BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    tables.drop("ids")


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token file, decoded: ``doc_id, start, n_tokens, ids_crc32`` and, if asked, ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are
    little-endian 32-bit integers and ``ids_crc32`` is their checksum.
    """
    table = spark.read.parquet(f"{path}/frequencies").where(F.col("id") < (1 << BITS)).collect()
    frequencies = np.zeros(len(table), dtype=np.uint32)
    for r in table:
        frequencies[r.id] = r.frequency
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")

    earlier = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", earlier(Window.orderBy("part")).alias("part_start"))
    starts = blocks.select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("block_start")).join(parts, "part")
    schema = "part int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return (
        blocks.mapInArrow(_documents(Coder(frequencies), with_ids), schema)
        .join(starts, ["part", "block"])
        .select("doc_id", (F.col("part_start") + F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
    )


def corpus_token_file(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a token file beside the other tables of ``root``, and describe them as read back."""
    path = f"{output_root(spark, root)}/token_files/{uuid.uuid4().hex}"
    write_token_file(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return read_token_file(spark, path, with_ids=False)
