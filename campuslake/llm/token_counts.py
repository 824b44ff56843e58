"""Token counts through a cache of what was counted before.

The cache maps a digest of the content and of the tokenizer's file to a
count.  Documents are joined to it by digest; only the distinct contents that
it lacks are encoded, once each, and added as a new batch.  A batch is
visible to readers when it is complete, so a run that dies half way costs its
own work only, and a changed tokenizer file never meets old counts.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.storage import RunTables
from campuslake.llm.tokens import encoder
from campuslake.plans.queries import output_root

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512
_CACHE = "digest binary, n_tokens long"


def tokenizer_version(tokenizer_file: str) -> str:
    """Digest of a tokenizer file's bytes."""
    with open(tokenizer_file, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _counted(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(tokenizer_file).encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array([len(i) // 4 for i in ids], pa.int64())], ["digest", "n_tokens"])

    return count


def _complete_batches(spark: SparkSession, cache: str) -> list[str]:
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(cache).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path(cache)):
        return []
    found = [status.getPath().toString() for status in fs.listStatus(fs_path(cache))]
    return [path for path in found if fs.exists(fs_path(path, "_SUCCESS"))]


def _read_cache(spark: SparkSession, cache: str) -> DataFrame:
    batches = _complete_batches(spark, cache)
    stored = spark.read.schema(_CACHE).parquet(*batches) if batches else spark.createDataFrame([], _CACHE)
    # Two runs may have counted the same content side by side.
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = LIMIT, tables: RunTables | None = None) -> DataFrame:
    """Tokens of every text of ``docs``, from the cache folder or counted and added to it.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` for every row.  A null
    text counts as empty: no bytes, no tokens.  Special tokens are not added;
    their strings inside a text are encoded as the tokenizer does by default.
    Rows may repeat or lack an id.  Other columns are not read.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    tables = tables or RunTables(spark)
    text = F.coalesce("text", F.lit(""))
    version = tokenizer_version(tokenizer_file)
    digest = F.unhex(F.sha2(F.concat(F.lit(version), text), 256))
    asked = tables.keep(docs.select("doc_id", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes")), "asked")

    misses = asked.select("digest").distinct().join(_read_cache(spark, cache), "digest", "left_anti")
    # The copy with the smallest id stands for a content.
    chosen = asked.join(misses, "digest").groupBy("digest").agg(F.min("doc_id").alias("id"))
    chosen = chosen.withColumnRenamed("digest", "chosen").hint("shuffle_hash")
    texts = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2(F.concat(F.lit(version), F.col("text")), 256)))
    picked = texts.join(chosen, (F.col("digest") == F.col("chosen")) & F.col("doc_id").eqNullSafe(F.col("id")))
    batch = f"{cache.rstrip('/')}/batch-{uuid.uuid4().hex}"
    picked.select("digest", "text").mapInArrow(_counted(tokenizer_file), _CACHE).write.parquet(batch)
    return asked.join(_read_cache(spark, cache), "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, with the documents of more than 512 tokens marked.

    The cache lies with the other tables derived from ``root``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), f"{output_root(spark, root)}/token_counts")
