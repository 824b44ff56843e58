"""Daily full copies kept as dated versions, so that only changes take space.

A version is one distinct record of a table and site, valid over
``[start_dt, end_dt)``.  The versions valid on a day are exactly that day's
distinct records; the open end is ``99991231``.  A record that goes and
returns has several versions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_DAY = "99991231"
KEYS = ["table", "dn"]
VERSION_COLUMNS = ["table", "dn", "record", "start_dt", "end_dt"]


def versions_of(copies: DataFrame) -> DataFrame:
    """Versions from the copies of all days: rows of ``table, dn, record, dt``, repeats counting once."""
    rows = copies.where("dt IS NOT NULL").select(*KEYS, "record", "dt").distinct()
    day = Window.partitionBy(*KEYS).orderBy("dt")
    days = rows.select(*KEYS, "dt").distinct().select(
        F.col("table").alias("d_table"), F.col("dn").alias("d_dn"), F.col("dt").alias("d_dt"),
        F.row_number().over(day).alias("number"), F.coalesce(F.lead("dt").over(day), F.lit(OPEN_DAY)).alias("next_dt"),
    )
    same = (F.col("table") == F.col("d_table")) & F.col("dn").eqNullSafe(F.col("d_dn")) & (F.col("dt") == F.col("d_dt"))
    # Days that follow each other keep the same distance to the record's own count.
    run = F.col("number") - F.row_number().over(Window.partitionBy(*KEYS, "record").orderBy("dt"))
    return rows.join(days, same).withColumn("run", run).groupBy(*KEYS, "record", "run").agg(
        F.min("dt").alias("start_dt"), F.max("next_dt").alias("end_dt")
    ).select(*VERSION_COLUMNS)


def add_copy(versions: DataFrame, copy: DataFrame, day: str) -> DataFrame:
    """Add the copy of ``day``, the newest one, to stored versions; adding it again changes nothing.

    Tables and sites without any row that day keep their versions as they are.
    """
    prefixed = lambda rows, mark: rows.withColumnsRenamed({c: f"{mark}_{c}" for c in rows.columns})
    match = lambda names, mark: reduce(and_, [F.col(c).eqNullSafe(F.col(f"{mark}_{c}")) for c in names])
    found = copy.where(F.col("dt") == day).select(*KEYS, "record").distinct()
    is_open = F.col("end_dt") == OPEN_DAY
    current = versions.where(is_open).select(*VERSION_COLUMNS)
    gone = F.col("site_table").isNotNull() & F.col("copy_table").isNull()
    kept = (
        current.join(prefixed(found, "copy"), match([*KEYS, "record"], "copy"), "left")
        .join(prefixed(found.select(*KEYS).distinct(), "site"), match(KEYS, "site"), "left")
        .withColumn("end_dt", F.when(gone, day).otherwise(OPEN_DAY)).select(*VERSION_COLUMNS)
    )
    new = found.join(prefixed(current, "old"), match([*KEYS, "record"], "old"), "left_anti").select(
        *KEYS, "record", F.lit(day).alias("start_dt"), F.lit(OPEN_DAY).alias("end_dt")
    )
    return versions.where(~is_open).select(*VERSION_COLUMNS).unionByName(kept).unionByName(new)
