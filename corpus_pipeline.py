"""From raw documents to packed training sequences, stage by stage.

Each stage works on the documents that the one before it kept.  Results are
written as Parquet between stages, so a stage that fails is run again alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from campuslake.llm.decontamination import drop_leaks
from campuslake.llm.line_copies import drop_copied_lines
from campuslake.llm.near_duplicates import drop_near_duplicates
from campuslake.llm.packing import TOKENIZER, packed_sequences
from campuslake.llm.quality_rules import drop_low_quality
from campuslake.llm.storage import RunTables

# Least overlap, in percent, of documents that count as near copies.
NEAR_COPY_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break a rule of the current quality policy."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that repeat an earlier line, and documents made of nothing else."""
    return drop_copied_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, percent=NEAR_COPY_PERCENT)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table below ``root``."""
    return drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return the packed pieces."""
    tables = RunTables(spark)
    docs, before = spark.read.parquet(f"{root}/documents.parquet"), None
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, root), name)
        if before:
            tables.drop(before)
        before = name
    return docs
