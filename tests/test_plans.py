"""Physical plan properties that matter on large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from campuslake.operators.history import merge_history
from campuslake.operators.joins import bounded_broadcast_all, fits
from campuslake.plans import members as M
from campuslake.plans import layers as P
from campuslake.plans import quizzes as QZ
from campuslake.sources.catalog import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["ingest_member", "member_wide", "top3_paying_members", "member_history", "user_paper_detail",
     "paper_band_users", "paper_top3_users", "sales_detail", "sales_detail_salted", "course_daily_sales",
     "bad_line_quarantine", "site_daily_kpis", "question_top3_missed"],
)
def test_no_python_evaluation(plan_of, name):
    plan = plan_of(name)
    assert not any(node in plan for node in PYTHON_NODES)


def test_log_filter_reaches_the_scan(plan_of):
    plan = plan_of("ingest_member")
    assert "PushedFilters: [IsNotNull(log), IsNotNull(line), EqualTo(log,member.log)]" in plan


def test_day_filter_prunes_stored_partitions(spark, small_root, scratch_dir):
    P.member_detail_load(spark, small_root, scratch_dir)
    df = M.member_wide(Warehouse(spark, scratch_dir), "20260601")
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[[^\]]*\(dt#\d+ = 20260601\)", plan)


def test_answers_are_not_shuffled_for_dimension_lookups(spark, small_root):
    from campuslake.sources.catalog import LandedLogs

    plan = _plan(QZ.user_paper_detail(LandedLogs(spark, small_root), "20260601"))
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin [sitecourseid" not in plan and "SortMergeJoin [paperviewid" not in plan


def test_top3_limits_before_the_shuffle(plan_of):
    plan = plan_of("top3_paying_members")
    limit_then_exchange = plan.find("WindowGroupLimit", plan.find("Exchange hashpartitioning(dn"))
    assert limit_then_exchange > 0


def test_fields_are_counted_without_sorting_them(plan_of):
    before_the_shuffle = plan_of("log_field_report").split("Exchange hashpartitioning(")[-1]
    assert "HashAggregate" in before_the_shuffle and "Sort" not in before_the_shuffle


def test_untouched_history_is_not_shuffled(spark):
    hist = spark.createDataFrame(
        [(1, "1.0", "VIP1", "2026-01-01", "9999-12-31", "a"), (2, "2.0", "VIP2", "2026-01-01", "9999-12-31", "a")],
        "uid long, paymoney string, vip_level string, start_time string, end_time string, dn string",
    )
    inc = spark.createDataFrame([(1, "a", 5, "VIP3", "2026-07-01")], "uid long, dn string, paymoney int, vip_level string, start_time string")
    plan = _plan(merge_history(hist, inc))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_a_wide_dimension_is_not_broadcast(spark):
    rows = spark.range(100)
    frames = [rows.withColumn("text", F.repeat(F.lit("x"), n)) for n in (1, 5000)]
    assert [fits(f, 100_000) for f in frames] == [True, False]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [_plan(rows.join(f, "id")) for f in bounded_broadcast_all(frames, 100_000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_top_scores_rank_distinct_values_of_one_stored_detail(plan_of):
    plan = plan_of("paper_top3_users")
    # Both uses of the detail read the same rows in memory; the answers are not read beside them.
    assert len(set(re.findall(r"FileScan parquet \[(line#\d+)\][^\n]*answer_log", plan))) == 1
    assert "answer_log" not in plan[: plan.find("InMemoryRelation")]
    # The window gets one row for each distinct score, and rows find theirs without a shuffle.
    window = plan.find("WindowGroupLimit")
    assert 0 < window < plan.find("HashAggregate(keys=[paperviewid", window)
    assert plan.find("BroadcastHashJoin [coalesce(paperviewid") >= 0
