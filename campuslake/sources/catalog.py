"""Where the model and report jobs get their detail tables from.

Jobs are written against a ``DetailSource``: ``LandedLogs`` parses the
landed line tables on the fly (one pass, nothing stored), ``Warehouse``
reads the typed detail tables a load job wrote, so day filters prune
partitions at the scan.  Both return the same columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.sources import specs as S
from campuslake.sources.ingest import parse_log
from campuslake.sources.raw import read_raw
from campuslake.sources.tables import read_table


class DetailSource:
    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def raw(self, name: str) -> DataFrame:
        raise NotImplementedError


class LandedLogs(DetailSource):
    """Detail tables parsed from the landed line tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        spec = S.SPECS[name]
        return parse_log(self.raw(spec.source), spec)


class Warehouse(DetailSource):
    """Detail tables stored below ``root`` by the load jobs; landed tables below ``landed_root``.

    With ``landed_before``, facts hold only the lines that landed before that day.
    """

    def __init__(self, spark: SparkSession, root: str, landed_root: str | None = None, landed_before: str | None = None):
        self.spark = spark
        self.root = root
        self.landed_root = landed_root
        self.landed_before = landed_before

    def raw(self, name: str) -> DataFrame:
        if self.landed_root is None:
            raise ValueError("no landed root configured")
        return read_raw(self.spark, self.landed_root, name)

    def with_landed(self, name: str) -> DataFrame:
        """A detail table with the landing day of each row (facts only)."""
        schema = S.SPECS[name].schema
        if S.SPECS[name].lands:
            schema = T.StructType([*schema.fields, T.StructField("landed", T.StringType())])
        return read_table(self.spark, self.root, name, schema)

    def table(self, name: str) -> DataFrame:
        spec = S.SPECS[name]
        rows = self.with_landed(name)
        if self.landed_before is not None and spec.lands:
            rows = rows.where(F.col("landed") < self.landed_before)
        return rows.select(*spec.schema.names)
