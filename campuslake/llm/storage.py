"""Intermediate tables of a job, kept in the folder that all executors share.

Writing a table once cuts its lineage: a lost executor costs a read, not the
work before it.  Tables lie below ``spark.checkpoint.dir`` (or the session's
warehouse folder when no checkpoint folder is named), in a new folder for
each run, beside Spark's own checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from campuslake.session import checkpoint_dir, warehouse_dir


class RunTables:
    """Tables written by one run; :meth:`drop` removes one that no later step reads."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{(checkpoint_dir(spark) or warehouse_dir(spark)).rstrip('/')}/tables-{uuid.uuid4().hex}"
        self.made: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read from the written table."""
        path = f"{self.root}/{len(self.made)}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        self.made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for name in names:
            path = hadoop.Path(self.made.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
