"""What each member is likely to pay in the coming week.

A member is described on a day by what they did up to it: payments, course
orders and quiz answers per day since they were first seen, days since they
last paid, and the highest VIP level paid for.  A linear model learns from such
descriptions what members pay per day afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.functions.columns import day_key
from campuslake.operators.joins import bounded_broadcast
from campuslake.plans.analytics import _vip_rank
from campuslake.sources.catalog import DetailSource

ORDER = ["orderid", "dt", "dn"]
PER_DAY = ["paid", "payments", "orders", "course_paid", "answers"]
INPUTS = [*PER_DAY, "days_known", "days_unpaid", "level"]


def _daily_figures(src: DetailSource) -> DataFrame:
    """One row per member, site and day with any activity."""

    def rows(facts: DataFrame, uid: str = "uid", **figures) -> DataFrame:
        figures = [F.col(n).cast("double").alias(n) if v is None else F.lit(v).cast("double").alias(n) for n, v in figures.items()]
        return facts.select(F.col(uid).alias("uid"), "dn", day_key(F.col("dt")).alias("day"), *figures)

    levels = src.table("dwd_vip_level").groupBy("vip_id", "dn").agg(F.max(_vip_rank(F.col("vip_level"))).alias("level"))
    payments = src.table("dwd_pcentermempaymoney").join(bounded_broadcast(levels), ["vip_id", "dn"], "left").withColumnRenamed("paymoney", "paid")
    orders = src.table("order_member").where("orderid IS NOT NULL").select("uid", *ORDER).distinct()
    course_paid = src.table("dwd_course_pay").groupBy(*ORDER).agg(F.sum("paymoney").alias("course_paid"))
    facts = [
        rows(src.table("dwd_member")),
        rows(payments, paid=None, payments=1, level=None),
        rows(orders.join(course_paid, ORDER, "left"), orders=1, course_paid=None),
        rows(src.table("dwd_qz_member_paper_question"), "userid", answers=1),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).where("uid != 0 AND dn IS NOT NULL AND day IS NOT NULL")
    return every.groupBy("uid", "dn", "day").agg(*[F.sum(n).alias(n) for n in PER_DAY], F.max("level").alias("level"))


def _described(daily: DataFrame, last_day, held_days: int) -> DataFrame:
    """Each member as known ``back`` days before ``last_day``, with what they paid per day in the ``held_days`` after."""
    backs = F.array(*[F.lit(n * held_days) for n in range(3)])
    dated = daily.select("*", F.explode(backs).alias("back")).withColumn("until", F.date_sub(F.lit(last_day), F.col("back")))
    before = F.col("day") <= F.col("until")
    after = ~before & (F.col("day") <= F.date_add("until", held_days))
    seen = dated.groupBy("uid", "dn", "back", "until").agg(
        F.min(F.when(before, F.col("day"))).alias("first_day"),
        F.max(F.when(before & (F.col("payments") > 0), F.col("day"))).alias("paid_day"),
        F.coalesce(F.max(F.when(before, F.col("level"))), F.lit(0.0)).alias("level"),
        (F.coalesce(F.sum(F.when(after, F.col("paid"))), F.lit(0.0)) / held_days).alias("next_paid"),
        *[F.coalesce(F.sum(F.when(before, F.col(n))), F.lit(0.0)).alias(n) for n in PER_DAY],
    ).where("first_day IS NOT NULL")
    days = (F.datediff("until", "first_day") + 1).cast("double")
    return seen.select(
        "uid", "dn", "back", "next_paid", "level", days.alias("days_known"), *[(F.col(n) / days).alias(n) for n in PER_DAY],
        F.coalesce(F.datediff("until", "paid_day").cast("double"), days).alias("days_unpaid"),
    )


def _forecast(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the payments per day expected from ``known`` members; past ones where there is nothing to learn from."""
    if known.isEmpty():
        return wanted.withColumn("expected", F.col("paid"))
    vectors = VectorAssembler(inputCols=INPUTS, outputCol="features")
    model = LinearRegression(labelCol="next_paid", predictionCol="expected", regParam=0.1).fit(vectors.transform(known))
    return model.transform(vectors.transform(wanted)).withColumn("expected", F.greatest("expected", F.lit(0.0))).drop("features")


def member_spend_forecast(src: DetailSource, held_days: int = 3) -> DataFrame:
    """Expected payments of every member in the seven days after the last day with payments.

    The last ``held_days`` days are first held back and forecast from the days
    before: ``held_expected`` beside ``held_paid`` shows the error (NULL for
    members first seen in those days).  The forecast itself then learns from
    these days too.  Without any payment there are no rows.  Needs a checkpoint
    folder.
    """
    last_day = src.table("dwd_pcentermempaymoney").agg(F.max(day_key(F.col("dt")))).first()[0]
    members = _described(_daily_figures(src), last_day, held_days).checkpoint()
    coming = _forecast(members.where(F.col("back") > 0), members.where(F.col("back") == 0))
    held = _forecast(members.where(F.col("back") == 2 * held_days), members.where(F.col("back") == held_days))
    return coming.select("uid", "dn", F.round(7 * F.col("expected"), 2).alias("week_expected")).join(
        held.select(
            "uid", "dn",
            F.round(held_days * F.col("expected"), 2).alias("held_expected"),
            F.round(held_days * F.col("next_paid"), 2).alias("held_paid"),
        ),
        ["uid", "dn"], "left",
    )
