"""Shards that all hold the same mixture of sources, by proportional interleaving.

Rows of each source are put in a seeded random order and spread evenly over
the interval from 0 to 1; sorting all rows by that fraction interleaves the
sources in proportion, and cutting the order into equal runs gives every
shard each source's share.

No rank is taken over all rows of a source or of the table in one task.
Random order means uniform keys, so rows fall into equal slices by key; rows
are ranked within a slice, and the slices before it, counted once, are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.llm.storage import RunTables

SHARDS = 16
SEED = 17
SLICES = 4096


def _offsets(sizes: DataFrame, by: list[str], slice_column: str) -> DataFrame:
    """Rows in earlier slices, and in all, for each slice of ``by``."""
    earlier = Window.partitionBy(*by).orderBy(slice_column).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn(
        "all", F.sum("n").over(Window.partitionBy(*by))
    )


def interleaved_shards(
    docs: DataFrame, shards: int = SHARDS, seed: int = SEED, slices: int = SLICES, tables: RunTables | None = None
) -> DataFrame:
    """Assign every row of ``docs`` to one of ``shards`` shards with equal source mixtures.

    Returns ``doc_id, source, size, text_crc32, shard, slot``: shard row
    counts differ by at most one, and ``slot`` counts from 0 within a shard.
    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum;
    a null text counts as empty.  Rows without a source form a source of
    their own.  Repeated rows are placed one by one.  Other columns are not
    read.  An empty table gives an empty result.
    """
    tables = tables or RunTables(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("draw"),
    ).withColumn("slice", F.pmod(F.shiftright("draw", 40), F.lit(slices)).cast("int"))
    order = ["draw", "doc_id", "size", "text_crc32"]

    # Rank r of n rows lies at the fraction (2r + 1) / 2n; the part is its slice of the interval.
    in_slice = F.row_number().over(Window.partitionBy("stratum", "slice").orderBy(*order)) - 1
    fractions = tables.keep(
        rows.withColumn("rank", in_slice)
        .join(_offsets(rows.groupBy("stratum", "slice").agg(F.count("*").alias("n")), ["stratum"], "slice"), ["stratum", "slice"])
        .withColumn("odd", 2 * (F.col("before") + F.col("rank")) + 1)
        .select("doc_id", "source", "size", "text_crc32", "stratum", "draw", (F.col("odd") / F.col("all")).alias("fraction"),
                F.expr(f"int(odd * {slices} div (2 * all))").alias("part")),
        "fractions",
    )
    in_part = F.row_number().over(Window.partitionBy("part").orderBy("fraction", "stratum", *order)) - 1
    return (
        fractions.withColumn("rank", in_part)
        .join(_offsets(fractions.groupBy("part").agg(F.count("*").alias("n")), [], "part"), "part")
        .withColumn("place", F.col("before") + F.col("rank"))
        .withColumn("shard", F.expr(f"int(place * {shards} div all)"))
        .select("doc_id", "source", "size", "text_crc32", "shard",
                F.expr(f"place - (shard * all + {shards - 1}) div {shards}").alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts and source mixtures."""
    placed = interleaved_shards(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
