"""Bringing the stored warehouse up to date with one landing day.

Lines land up to some days after the day they belong to, so one landing day
adds rows to several days' partitions.  The refresh stores these rows, works
out which models and reports they change, and rebuilds only those:

* the member wide table of each day with new members, or with members who got
  a registration or a payment, and its reports;
* the spending/VIP history of each day with new payments;
* the answer detail of each day with new answers, and its reports;
* the sales detail of each day with new carts or payments.

Each landing day's rows lie in folders of their own and every rebuild replaces
what it covers, so a refresh that stopped half way, or is run twice, ends with
the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.functions.columns import day_key
from campuslake.operators.joins import bounded_broadcast
from campuslake.plans import layers as P
from campuslake.plans import sales as SL
from campuslake.sources import snapshots
from campuslake.sources import specs as S
from campuslake.sources.catalog import Warehouse
from campuslake.sources.tables import count_partitions, partition_rows, union_all

DETAIL_TABLES = S.MEMBER_TABLES + S.QUIZ_TABLES + S.SALES_TABLES
FACTS = [name for name in DETAIL_TABLES if S.SPECS[name].lands]
DIMENSIONS = [name for name in DETAIL_TABLES if not S.SPECS[name].lands]
SALES_MODEL = "dws_salecourse_detail"
# All that counting the rows of a partition needs.
PARTITIONS = T.StructType([T.StructField("dt", T.StringType()), T.StructField("dn", T.StringType())])


def _days(frames: list[DataFrame]) -> list[str]:
    """Distinct ``dt`` values that name a day, in order; there are few, whatever the number of rows."""
    found = reduce(DataFrame.unionAll, [f.select("dt") for f in frames]).distinct()
    return sorted(r.dt for r in found.where(day_key(F.col("dt")).isNotNull()).collect())


def _add_landed(spark: SparkSession, landed_root: str, out_root: str, landed: Column, codec: str) -> None:
    """Store the lines that ``landed`` selects and rebuild all that depends on them."""
    P.store_details(spark, landed_root, out_root, FACTS, codec, landed)
    stored = Warehouse(spark, out_root)
    new = {name: stored.with_landed(name).where(landed) for name in FACTS}
    members, registrations, payments = (new[name] for name in ("dwd_member", "dwd_member_regtype", "dwd_pcentermempaymoney"))

    # Registrations and payments of all days stand in the wide rows of the day on which their member joined.
    changed = bounded_broadcast(registrations.select("uid", "dn").unionAll(payments.select("uid", "dn")).distinct())
    for day in _days([members, stored.table("dwd_member").join(changed, ["uid", "dn"], "left_semi")]):
        P.member_wide_build(spark, out_root, day, codec)
        P.member_report_build(spark, out_root, day, codec)
    replaced = None
    for day in _days([payments]):
        merged = P.merge_history_day(spark, landed_root, out_root, day, codec)
        if replaced:
            snapshots.remove(spark, replaced)
        replaced = merged
    for day in _days([new["dwd_qz_member_paper_question"]]):
        P.quiz_model_build(spark, out_root, day, codec)
        P.quiz_report_build(spark, out_root, day)
    for day in _days([new["dwd_course_shopping_cart"], new["dwd_course_pay"]]):
        P.sales_detail_build(spark, out_root, day, "broadcast", codec=codec)


def build_until(spark: SparkSession, landed_root: str, out_root: str, landing_day: str, codec: str = "snappy") -> None:
    """Build the whole warehouse from all lines that landed before ``landing_day``."""
    P.store_details(spark, landed_root, out_root, DIMENSIONS, codec)
    _add_landed(spark, landed_root, out_root, F.col("landed") < landing_day, codec)


def landing_day_refresh(spark: SparkSession, landed_root: str, out_root: str, landing_day: str, codec: str = "snappy") -> DataFrame:
    """Add the lines of ``landing_day`` to a warehouse that holds all earlier ones.

    Returns the partitions that gained rows, and the sales detail's partitions
    that carts or payments were added to: ``table, dt, dn, rows_before,
    rows_after``.
    """
    _add_landed(spark, landed_root, out_root, F.col("landed") == landing_day, codec)
    return refresh_summary(spark, out_root, landing_day)


def refresh_summary(spark: SparkSession, out_root: str, landing_day: str) -> DataFrame:
    """Rows before and after ``landing_day`` of each partition that it changed, counted from the stored tables."""
    stored = Warehouse(spark, out_root)
    earlier = F.col("landed") < landing_day
    # One aggregation for all tables: in a union, their own would all run in the same tasks.
    facts = [stored.with_landed(name).select(F.lit(name).alias("table"), "dt", "dn", "landed") for name in FACTS]
    changed = (
        union_all(facts).where(F.col("landed") <= landing_day).groupBy("table", "dt", "dn")
        .agg(F.count_if(earlier).alias("rows_before"), F.count("*").alias("rows_after"))
        .where("rows_after > rows_before")
    )
    new = [stored.with_landed(name).where(F.col("landed") == landing_day) for name in ("dwd_course_shopping_cart", "dwd_course_pay")]
    gained = new[0].select("dt", "dn").unionAll(new[1].select("dt", "dn")).distinct()
    days = _days(new)
    if days:
        before = SL.sales_detail(Warehouse(spark, out_root, landed_before=landing_day), None).where(F.col("dt").isin(days))
        before = before.groupBy("dt", "dn").agg(F.count("*").alias("rows_before"))
        after = count_partitions([partition_rows(spark, out_root, SALES_MODEL, PARTITIONS)]).where(F.col("dt").isin(days))
        same = lambda left, right: (left["dt"] == right["dt"]) & left["dn"].eqNullSafe(right["dn"])
        changed = changed.unionByName(
            after.join(gained, same(after, gained), "left_semi").join(before, same(after, before), "left")
            .select(after["table"], after["dt"], after["dn"], F.coalesce("rows_before", F.lit(0)).alias("rows_before"), F.col("num_rows").alias("rows_after"))
        )
    return changed
