"""Dated versions of daily copies: against DuckDB, and days added one by one."""

import pytest

from campuslake.operators.versions import VERSION_COLUMNS, add_copy, versions_of
from campuslake.plans import queries as Q
from campuslake.plans.expected_sql import expected_sql
from comparison import duckdb_for


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_dimension_history_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Q.dimension_history(spark, root)
    assert got.columns == VERSION_COLUMNS
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, duckdb_for(root).sql(expected_sql()["dimension_history"]).fetchall()))


def test_days_added_one_by_one_give_the_same_versions(spark):
    # "b" goes and returns; site "t" has no copy on the second day; one site has no name.
    days = {"1": {"s": "ab", "t": "x", None: "n"}, "2": {"s": "ac", None: "nm"}, "3": {"s": "bc", "t": "y", None: "m"}, "4": {"s": "bcc", "t": "y"}}
    rows = [("table", dn, [record, None], f"2026060{day}") for day, sites in days.items() for dn, records in sites.items() for record in records]
    copies = spark.createDataFrame(rows + [("table", "s", ["z"], None)], "table string, dn string, record array<string>, dt string")
    bag = lambda versions: sorted(map(repr, map(tuple, versions.collect())))
    whole = versions_of(copies)
    stored = spark.createDataFrame([], whole.schema)
    for day in days:
        for _ in range(2):  # adding a day again changes nothing
            added = add_copy(stored, copies, f"2026060{day}")
            stored = spark.createDataFrame(added.collect(), whole.schema)
    assert bag(stored) == bag(whole)
    for day, sites in days.items():
        valid = stored.where(f"start_dt <= '2026060{day}' AND end_dt > '2026060{day}' AND dn = 's'")
        assert sorted(r.record[0] for r in valid.collect()) == sorted(set(sites["s"]))
