"""Writing and reading warehouse tables stored as partitioned Parquet folders.

A table lives at ``<root>/<name>``.  Writes either append, replace only the
``dt``/``dn`` partitions present in the data (dynamic overwrite), or replace
the whole table.  Files are compressed with a selectable codec, and rows are
rebalanced by partition key before writing so each partition gets a few
well-sized files instead of one file per task, even when one site holds a
large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPEND = "append"
REPLACE_PARTITIONS = "partitions"
REPLACE_WHOLE = "whole"

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("dn", T.StringType()),
        T.StructField("num_rows", T.LongType()),
    ]
)


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def layout(df: DataFrame, partition_by: tuple[str, ...] | list[str], max_files: int | None = None) -> DataFrame:
    """Group rows by partition key before a write.

    By default a rebalance by the partition columns lets adaptive execution
    split a hot partition into several files and merge small ones.  With
    ``max_files`` each partition is spread over at most that many files.
    """
    cols = list(partition_by)
    if max_files is None:
        return df.hint("rebalance", *cols) if cols else df.hint("rebalance")
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(max_files))
    return df.repartition(*[F.col(c) for c in cols], spread)


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: tuple[str, ...] | list[str] = ("dt", "dn"),
    mode: str = REPLACE_PARTITIONS,
    codec: str = "snappy",
    max_files: int | None = None,
    sort_by: list[str] | None = None,
) -> str:
    """Write ``df`` as table ``name`` below ``root`` and return its location."""
    path = table_location(root, name)
    out = layout(df, partition_by, max_files)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.format("parquet").option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == APPEND:
        writer = writer.mode("append")
    elif mode == REPLACE_PARTITIONS:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == REPLACE_WHOLE:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        raise ValueError(f"unknown write mode {mode}")
    writer.save(path)
    return path


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema (partition columns stay strings)."""
    return spark.read.schema(schema).parquet(table_location(root, name))


def partition_rows(spark: SparkSession, root: str, name: str, schema: T.StructType, day: str | None = None) -> DataFrame:
    """Table name and partition of every row of a written table: ``(table, dt, dn)``.

    Tables without ``dt`` report it as NULL.  With ``day`` only that day's
    partitions are read (the filter prunes partitions at the scan).
    """
    df = read_table(spark, root, name, schema)
    has_dt = "dt" in schema.fieldNames()
    if day is not None and has_dt:
        df = df.where(F.col("dt") == day)
    dt = F.col("dt") if has_dt else F.lit(None).cast("string")
    return df.select(F.lit(name).alias("table"), dt.alias("dt"), "dn")


def count_partitions(rows: list[DataFrame]) -> DataFrame:
    """Rows per table and partition: ``(table, dt, dn, num_rows)``.

    All tables are counted by one aggregation.  A union of one aggregation for
    each table would run them all in the same tasks, each with memory of its own.
    """
    return union_all(rows).groupBy("table", "dt", "dn").agg(F.count(F.lit(1)).alias("num_rows"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
