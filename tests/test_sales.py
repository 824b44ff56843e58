"""The four sales detail strategies agree, and their plans are the intended ones."""

import pytest
from comparison import bag_diff, duckdb_for

from campuslake.plans import expected_sql as X
from campuslake.plans import queries as Q


def _bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_strategies_equal(spark, small_root):
    plain = _bag(Q.sales_detail(spark, small_root))
    assert _bag(Q.sales_detail_salted(spark, small_root)) == plain
    assert _bag(Q.sales_detail_broadcast(spark, small_root)) == plain
    assert _bag(Q.sales_detail_bucketed(spark, small_root)) == plain


def test_broadcast_plan_ships_courses(plan_of):
    assert "BroadcastHashJoin" in plan_of("sales_detail_broadcast")


def test_each_partition_has_one_file_for_a_bucket(spark, small_root, scratch_dir):
    import glob
    import os
    from collections import Counter

    from campuslake.plans.layers import sales_bucketed_load
    from campuslake.plans.sales import BUCKETS

    sales_bucketed_load(spark, small_root, scratch_dir, "one_file_for_a_bucket")
    for table in ("dwd_course_pay_cluster", "dwd_course_shopping_cart_cluster"):
        files = glob.glob(os.path.join(scratch_dir, table, "dt=*", "dn=*", "*.parquet"))
        buckets = Counter((os.path.dirname(f), f.split("_")[-1].split(".")[0]) for f in files)
        assert files and set(buckets.values()) == {1}
        assert len({bucket for _, bucket in buckets}) == BUCKETS


def test_bucketed_join_needs_no_shuffle_of_carts_or_payments(plan_of):
    plan = plan_of("sales_detail_bucketed", physical=False)
    assert "SortMergeJoin [orderid" in plan and "Bucketed: true" in plan
    assert "Exchange hashpartitioning(orderid" not in plan and "Exchange hashpartitioning(p_orderid" not in plan


@pytest.mark.parametrize(
    "name",
    ["sales_detail", "sales_detail_salted", "sales_detail_broadcast", "course_daily_sales", "unpaid_orders",
     "orphan_payments", "hot_course_detection", "course_conversion"],
)
def test_sales_jobs_match_duckdb(spark, small_root, name):
    missing, extra, _, _ = bag_diff(getattr(Q, name)(spark, small_root), duckdb_for(small_root), X.expected_sql()[name])
    assert not missing and not extra, (missing, extra)


@pytest.mark.parametrize("name", ["sales_detail", "course_daily_sales", "unpaid_orders"])
def test_sales_jobs_on_odd_rows(spark, odd_root, name):
    missing, extra, _, _ = bag_diff(getattr(Q, name)(spark, odd_root), duckdb_for(odd_root), X.expected_sql()[name])
    assert not missing and not extra, (missing, extra)


def test_approx_hot_courses_bounds(spark, small_root):
    exact = {(r.courseid, r.dt, r.dn): (r.cart_lines, r.day_lines) for r in Q.hot_course_detection(spark, small_root, 0.0).collect()}
    got = {(r.courseid, r.dt, r.dn): r.est_lines for r in Q.approx_hot_courses(spark, small_root).collect()}
    for key, (n, total) in exact.items():
        if n > 0.05 * total:
            assert key in got and abs(got[key] - n) <= 0.01 * total
        if n <= 0.04 * total:
            assert key not in got


def test_late_payment_matches_with_a_tighter_bound(spark, small_root):
    from campuslake.plans.sales import late_payment_matches
    from campuslake.sources.catalog import LandedLogs

    got = late_payment_matches(LandedLogs(spark, small_root), late_days=0)
    sql = X.LATE_PAYMENT_MATCHES.replace("TRY_STRPTIME(landed, '%Y%m%d')) > 3", "TRY_STRPTIME(landed, '%Y%m%d')) > 0")
    missing, extra, n_exp, _ = bag_diff(got, duckdb_for(small_root), sql)
    assert n_exp > 0
    assert not missing and not extra, (missing, extra)
