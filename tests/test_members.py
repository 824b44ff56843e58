"""Member wide table, history merge laws and member reports."""

from decimal import Decimal

import pytest
from comparison import bag_diff, duckdb_for

from campuslake.operators.history import history_from_increments, merge_history
from campuslake.plans import expected_sql as X
from campuslake.plans import queries as Q

HIST = "uid long, paymoney string, vip_level string, start_time string, end_time string, dn string"
INC = "uid long, dn string, paymoney decimal(20,4), vip_level string, start_time string"


def _rows(df):
    return sorted(
        (r.uid, str(r.paymoney), r.vip_level, r.start_time, r.end_time, r.dn) for r in df.collect()
    )


def _inc(spark, rows):
    return spark.createDataFrame([(u, dn, Decimal(a), lvl, d) for u, dn, a, lvl, d in rows], INC)


def test_history_merge_hand_case(spark):
    empty = spark.createDataFrame([], HIST)
    h = merge_history(empty, _inc(spark, [(1, "a", "10", "VIP1", "2026-07-22")]))
    h = merge_history(h, _inc(spark, [(1, "a", "5", "VIP2", "2026-07-24")]))
    assert _rows(h) == [
        (1, "10.0000", "VIP1", "2026-07-22", "2026-07-24", "a"),
        (1, "15.0000", "VIP2", "2026-07-24", "9999-12-31", "a"),
    ]
    replay = merge_history(h, _inc(spark, [(1, "a", "5", "VIP2", "2026-07-24")]))
    assert _rows(replay) == _rows(h)
    late = merge_history(h, _inc(spark, [(1, "a", "2", "VIP3", "2026-07-23")]))
    assert _rows(late) == [
        (1, "10.0000", "VIP1", "2026-07-22", "2026-07-23", "a"),
        (1, "12.0000", "VIP3", "2026-07-23", "2026-07-24", "a"),
        (1, "17.0000", "VIP2", "2026-07-24", "9999-12-31", "a"),
    ]


def test_untouched_keys_keep_their_rows(spark):
    # Stored history made up for the test: a repeated row and an unreadable total.
    stored = spark.createDataFrame(
        [(2, "3.5", "VIP1", "2026-01-01", "9999-12-31", "b"), (2, "3.5", "VIP1", "2026-01-01", "9999-12-31", "b"),
         (3, "n/a", None, "2026-01-01", "9999-12-31", "b")],
        HIST,
    )
    merged = merge_history(stored, _inc(spark, [(1, "a", "1", "VIP1", "2026-07-22")]))
    assert _rows(merged) == [
        (1, "1.0000", "VIP1", "2026-07-22", "9999-12-31", "a"),
        (2, "3.5000", "VIP1", "2026-01-01", "9999-12-31", "b"),
        (2, "3.5000", "VIP1", "2026-01-01", "9999-12-31", "b"),
        (3, "None", None, "2026-01-01", "9999-12-31", "b"),
    ]


def test_daily_merges_in_any_order_equal_backfill(spark, small_root):
    from campuslake.plans import members as M
    from campuslake.sources.catalog import LandedLogs

    src = LandedLogs(spark, small_root)
    days = ["20260603", "20260601", "20260602", "20260602"]
    hist = spark.createDataFrame([], HIST)
    for d in days:
        hist = M.member_history(src, hist, d)
        hist = hist.checkpoint(eager=True)
    inc = M.payment_increments(src, None).where("dt in ('20260601','20260602','20260603')")
    from pyspark.sql import functions as F

    from campuslake.functions.columns import day_key

    inc = inc.withColumn("start_time", F.date_format(day_key(F.col("dt")), "yyyy-MM-dd"))
    assert _rows(hist) == _rows(history_from_increments(inc))


def test_top3_keeps_large_totals(spark, small_root):
    df = Q.top3_paying_members(spark, small_root)
    assert df.where("rownum > 3").count() == 0
    assert dict(df.dtypes)["paymoney"] == "decimal(20,4)"


@pytest.mark.parametrize(
    "name",
    ["member_wide", "member_wide_zero_filled", "member_daily_payment", "member_history_backfill",
     "member_history_asof", "vip_level_changes", "members_by_reg_url", "members_by_site", "members_by_reg_source",
     "members_by_ad", "members_by_level", "members_by_vip_level", "top3_paying_members", "site_daily_kpis",
     "member_payment_cohorts", "member_retention"],
)
def test_member_jobs_match_duckdb(spark, small_root, name):
    sql = X.expected_sql()[name]
    missing, extra, n_exp, n_act = bag_diff(getattr(Q, name)(spark, small_root), duckdb_for(small_root), sql)
    assert not missing and not extra, (missing, extra)


@pytest.mark.parametrize("name", ["member_wide", "top3_paying_members", "site_daily_kpis"])
def test_member_jobs_on_odd_rows(spark, odd_root, name):
    sql = X.expected_sql()[name]
    missing, extra, _, _ = bag_diff(getattr(Q, name)(spark, odd_root), duckdb_for(odd_root), sql)
    assert not missing and not extra, (missing, extra)


def test_approx_distinct_payers_within_bound(spark, small_root):
    from campuslake.sources.catalog import LandedLogs

    from pyspark.sql import functions as F

    approx = {(r.dt, r.dn): r.payers for r in Q.approx_distinct_payers(spark, small_root).collect()}
    pays = LandedLogs(spark, small_root).table("dwd_pcentermempaymoney")
    exact = {(r.dt, r.dn): r.n for r in pays.groupBy("dt", "dn").agg(F.countDistinct("uid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n

