"""The spending forecast: error on held-back days, and members whose habits are known."""

import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from campuslake.plans import queries as Q
from campuslake.plans.forecast import member_spend_forecast
from campuslake.sources.catalog import DetailSource


class Tables(DetailSource):
    """Made-up members: odd ones pay ten a day, even ones only answer questions."""

    def __init__(self, spark, days):
        payments = [(u, 10.0, 1, f"202606{d:02}", "s") for u in range(1, 40, 2) for d in range(1, days + 1)]
        answers = [(u, f"202606{d:02}", "s") for u in range(2, 41, 2) for d in range(1, 13)]
        odd = [(0, 5.0, 1, "20260601", "s"), (None, 5.0, 1, "20260601", "s"), (1, None, None, None, "s"), (1, 5.0, 1, "20260601", None)]
        make = spark.createDataFrame
        self.tables = {
            "dwd_member": make([(99, "20260601", "s"), (98, "20260612", "s")], "uid long, dt string, dn string"),
            "dwd_pcentermempaymoney": make(payments + odd if days else [], "uid long, paymoney double, vip_id long, dt string, dn string"),
            "dwd_vip_level": make([(1, "VIP2", "s"), (1, None, "s")], "vip_id long, vip_level string, dn string"),
            "order_member": make([(1, 1, "20260601", "s")] * 2, "orderid long, uid long, dt string, dn string"),
            "dwd_course_pay": make([], "orderid long, paymoney double, dt string, dn string"),
            "dwd_qz_member_paper_question": make(answers, "userid long, dt string, dn string"),
        }

    def table(self, name):
        return self.tables[name]


def test_steady_payers_are_told_from_others(spark):
    got = {r.uid: r for r in member_spend_forecast(Tables(spark, 12)).collect()}
    assert set(got) == {*range(1, 41), 98, 99}
    for uid in range(1, 41):
        assert got[uid].week_expected == pytest.approx(70 * (uid % 2), abs=4)
        assert got[uid].held_expected == pytest.approx(got[uid].held_paid, abs=2) and got[uid].held_paid == 30 * (uid % 2)
    assert (got[98].held_expected, got[98].held_paid) == (None, None)


def test_without_payments_nothing_is_expected(spark):
    assert member_spend_forecast(Tables(spark, 0)).where("week_expected != 0").count() == 0


def test_held_back_days_are_forecast_no_worse_than_by_one_mean(spark):
    rows = Q.member_spend_forecast(spark, os.path.join(data_dir(), "sf0.01")).where("held_paid IS NOT NULL")
    spread = rows.agg(
        F.count("*").alias("n"), F.sqrt(F.avg((F.col("held_expected") - F.col("held_paid")) ** 2)).alias("error"),
        F.stddev_pop("held_paid").alias("base"),
    ).first()
    assert spread.n > 500 and spread.error < 1.05 * spread.base
