"""Load, model and report jobs: idempotence, restarts and partition replacement."""

import os
from collections import Counter

from pyspark.sql import functions as F

from campuslake.plans import layers as P
from campuslake.sources import snapshots
from campuslake.sources.catalog import LandedLogs, Warehouse
from campuslake.sources.tables import read_table, table_location, write_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_overwriting_one_day_keeps_the_others(spark, scratch_dir):
    schema = "v long, dt string, dn string"
    write_table(spark.createDataFrame([(1, "d1", "a"), (2, "d2", "a")], schema), scratch_dir, "t")
    write_table(spark.createDataFrame([(3, "d2", "a")], schema), scratch_dir, "t")
    got = sorted(tuple(r) for r in read_table(spark, scratch_dir, "t", spark.createDataFrame([], schema).schema).collect())
    assert got == [(1, "d1", "a"), (3, "d2", "a")]


def test_member_load_summary_counts_parsed_rows(spark, small_root, scratch_dir):
    summary = P.member_detail_load(spark, small_root, scratch_dir)
    src = LandedLogs(spark, small_root)
    pays = src.table("dwd_pcentermempaymoney").groupBy("dt", "dn").count()
    expected = {(r.dt, r.dn): r["count"] for r in pays.collect()}
    got = {(r.dt, r.dn): r.num_rows for r in summary.where("table = 'dwd_pcentermempaymoney'").collect()}
    assert got == expected
    assert summary.where("table = 'dwd_vip_level' and dt is not null").count() == 0


def test_partitions_of_all_tables_are_counted_by_one_aggregation(spark, small_root, scratch_dir):
    tables = ["dwd_base_ad", "dwd_vip_level", "dwd_pcentermempaymoney"]
    summary = P.load_details(spark, small_root, scratch_dir, tables)
    src = LandedLogs(spark, small_root)
    assert {r.table: r.n for r in summary.groupBy("table").agg(F.sum("num_rows").alias("n")).collect()} == {t: src.table(t).count() for t in tables}
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("Aggregate ") == 1


def test_daily_run_is_idempotent_and_resumable(spark, small_root, scratch_dir):
    day = "20260601"
    once = os.path.join(scratch_dir, "once")
    summary = P.warehouse_daily_run(spark, small_root, once, day)
    # One aggregation counts the partitions of all tables.
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("Aggregate ") == 1
    first = _bag(summary)
    again = _bag(P.warehouse_daily_run(spark, small_root, once, day))
    assert first == again

    # A run stopped after the model layer, then started again, ends the same.
    stopped = os.path.join(scratch_dir, "stopped")
    P.member_detail_load(spark, small_root, stopped)
    P.quiz_detail_load(spark, small_root, stopped)
    P.sales_detail_load(spark, small_root, stopped)
    P.member_model_build(spark, small_root, stopped, day)
    resumed = _bag(P.warehouse_daily_run(spark, small_root, stopped, day))
    assert resumed == first

    # The history holds the day once however often the model ran.
    def history(root):
        latest = snapshots.latest_snapshot(spark, table_location(root, P.HISTORY_TABLE))
        return _bag(spark.read.schema(P.HISTORY_SCHEMA).parquet(latest).select(*P.HISTORY_SCHEMA.fieldNames()))

    assert history(once) == history(stopped)
    hist = spark.read.schema(P.HISTORY_SCHEMA).parquet(
        snapshots.latest_snapshot(spark, table_location(once, P.HISTORY_TABLE))
    )
    per_key = hist.where("start_time = '2026-06-01'").groupBy("uid", "dn").count()
    assert per_key.where(F.col("count") > 1).count() == 0


def test_wide_answers_are_made_by_tasks_of_bounded_size(spark, small_root, scratch_dir, monkeypatch):
    P.quiz_detail_load(spark, small_root, scratch_dir)
    whole = sorted(map(tuple, P.quiz_model_build(spark, scratch_dir, "20260601").collect()), key=repr)
    answers = Warehouse(spark, scratch_dir).table("dwd_qz_member_paper_question").where("dt = '20260601'").count()
    made = []
    write_table = P.write_table
    monkeypatch.setattr(P, "write_table", lambda rows, *rest: made.append(rows) or write_table(rows, *rest))
    monkeypatch.setattr(P, "ANSWERS_PART", answers // 10)
    assert sorted(map(tuple, P.quiz_model_build(spark, scratch_dir, "20260601").collect()), key=repr) == whole
    assert made[-1].rdd.getNumPartitions() >= 10
