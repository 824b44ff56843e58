"""The landing day refresh leaves the warehouse as one built afresh, also when run twice."""

import os

from campuslake.plans import layers, refresh
from campuslake.plans.expected_sql import expected_sql
from campuslake.sources import snapshots
from comparison import bag_diff, duckdb_for


def _rows(spark, root):
    """All rows of all tables below ``root``, without the landing folders that only facts have."""
    tables = {}
    for name in sorted(os.listdir(root)):
        path = os.path.join(root, name)
        if name == layers.HISTORY_TABLE:
            path = snapshots.latest_snapshot(spark, path)
        rows = spark.read.option("inferSchema", "false").parquet(path)
        tables[name] = sorted(map(repr, rows.select(sorted(rows.columns)).collect()))
    return tables


def test_refreshed_tables_equal_a_fresh_build(spark, small_root, scratch_dir):
    refreshed, fresh = os.path.join(scratch_dir, "refreshed"), os.path.join(scratch_dir, "fresh")
    refresh.build_until(spark, small_root, refreshed, "20260602")
    first = refresh.landing_day_refresh(spark, small_root, refreshed, "20260602")
    assert bag_diff(first, duckdb_for(small_root), expected_sql()["landing_day_refresh"])[:2] == ([], [])
    rows = sorted(map(tuple, first.collect()), key=repr)

    refresh.build_until(spark, small_root, fresh, "20260603")
    want = _rows(spark, fresh)
    assert _rows(spark, refreshed) == want
    again = refresh.landing_day_refresh(spark, small_root, refreshed, "20260602")
    assert sorted(map(tuple, again.collect()), key=repr) == rows
    assert _rows(spark, refreshed) == want
