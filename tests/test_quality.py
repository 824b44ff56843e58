"""Bad, late and duplicate line reports."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pytest
from comparison import bag_diff, duckdb_for

from campuslake.plans import expected_sql as X
from campuslake.plans import queries as Q
from campuslake.sources.raw import read_raw
from campuslake.sources.specs import LINE_TABLES, SPECS


@pytest.mark.parametrize("name", ["bad_line_quarantine", "late_arrival_report", "duplicate_line_report"])
def test_quality_jobs_match_duckdb(spark, odd_root, name):
    missing, extra, _, _ = bag_diff(getattr(Q, name)(spark, odd_root), duckdb_for(odd_root), X.expected_sql()[name])
    assert not missing and not extra, (missing, extra)


def test_bad_plus_object_lines_equal_row_count(spark, small_root):
    from pyspark.sql import functions as F

    from campuslake.sources.raw import with_object_flag

    bad = {r.source_table: r.n for r in Q.bad_line_quarantine(spark, small_root).groupBy("source_table").agg(
        F.sum("occurrences").alias("n")).collect()}
    for t in LINE_TABLES:
        raw = read_raw(spark, small_root, t)
        good = with_object_flag(raw).where("is_object").count()
        assert bad.get(t, 0) + good == raw.count()


def _reads(rule: str, text: str) -> bool:
    if rule.startswith("long"):
        return bool(re.fullmatch(r"-?[0-9]+", text)) and -(2**63) <= int(text) < 2**63
    if rule in ("money", "score", "score_or_zero"):
        try:
            return abs(Decimal(text)) < (10**6 if rule == "money" else 1000)
        except InvalidOperation:
            return False
    if rule == "timestamp":
        try:
            return bool(datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return False
    return True


def test_field_report_equals_a_count_line_by_line(spark, odd_root):
    rules = {}
    for spec in SPECS.values():
        for column in spec.columns:
            for name in (column.name, *column.json_keys):
                rules.setdefault((spec.source, spec.log, name), column.rule)
    want = defaultdict(lambda: [0, 0, 0, []])
    for table in LINE_TABLES:
        for row in read_raw(spark, odd_root, table).collect():
            try:
                fields = json.loads(row.line or "")
            except ValueError:
                continue
            if not isinstance(fields, dict):
                continue
            for name, value in fields.items():
                key = (table, row.log if "log" in row else None, name)
                text = "" if value is None else str(value)
                seen = want[key]
                seen[0] += 1
                seen[1] += text == ""
                seen[2] += text != "" and not _reads(rules.get(key, "string"), text)
                if fields.get("dt") is not None:
                    seen[3].append(str(fields["dt"]))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in Q.log_field_report(spark, odd_root).collect()}
    assert got == {k: (k in rules, n, e, u, min(d, default=None), max(d, default=None)) for k, (n, e, u, d) in want.items()}


def test_field_report_counts_a_repeated_key_once(spark, tmp_path):
    lines = ['{"courseid":"1","courseid":"n/a","dt":"20260601","Dt":""}', '{"courseid":"3.5"}', '{"courseid":""}', "{}", "[1]", None]
    for table in LINE_TABLES:
        spark.createDataFrame([(x,) for x in (lines if table == "course_catalog" else [])], "line string").write.parquet(f"{tmp_path}/{table}.parquet")
    got = {r.field: tuple(r)[3:] for r in Q.log_field_report(spark, str(tmp_path)).collect()}
    assert got == {
        "courseid": (True, 3, 1, 2, "20260601", "20260601"),
        "dt": (True, 1, 0, 0, "20260601", "20260601"),
        "Dt": (False, 1, 1, 0, "20260601", "20260601"),
    }


def test_field_report_adds_up_days_and_lines_without_one(spark, tmp_path):
    lines = ['{"courseid":"1","dt":"20260602"}', '{"courseid":"x","dt":"20260601"}', '{"courseid":"","dt":"20260601"}', '{"courseid":"2","dt":null}', '{"courseid":"3"}', '{"new":null}']
    for table in LINE_TABLES:
        spark.createDataFrame([(x,) for x in (lines * 2 if table == "course_catalog" else [])], "line string").write.parquet(f"{tmp_path}/{table}.parquet")
    got = {r.field: tuple(r)[3:] for r in Q.log_field_report(spark, str(tmp_path)).collect()}
    assert got == {
        "courseid": (True, 10, 2, 2, "20260601", "20260602"),
        "dt": (True, 8, 2, 0, "20260601", "20260602"),
        "new": (False, 2, 2, 0, None, None),
    }
