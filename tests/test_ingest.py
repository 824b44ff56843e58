"""Parsing landed lines into typed detail rows."""

import pytest
from comparison import bag_diff, duckdb_for

from campuslake.plans.expected_sql import INGEST_QUERIES, detail_sql
from campuslake.sources.catalog import LandedLogs
from campuslake.sources.ingest import parse_log
from campuslake.sources.specs import SPECS


def test_only_json_objects_are_kept(spark):
    # Ad lines made up for the test: three objects and eight kinds of bad line.
    lines = ['{"adid":1,"dn":"s"}', '{"adid":"2"}', "{}", '{"adid":3', '[{"adid":4}]', "null", "7", "",
             "   ", "{'adid':5}", '{"adid":6} trailing']
    df = spark.createDataFrame([("baseadlog.log", x) for x in lines], "log string, line string")
    rows = parse_log(df, SPECS["dwd_base_ad"]).collect()
    assert sorted(r.adid for r in rows) == [0, 1, 2]


def test_exact_text_of_bare_numbers(spark):
    # A member line made up for the test, with bare and quoted numbers.
    line = '{"uid":7,"paymoney":12.50,"phone":"13812345678","fullname":"Zed","qq":123,"dt":"20260601","dn":"s1"}'
    df = spark.createDataFrame([("member.log", line)], "log string, line string")
    row = parse_log(df, SPECS["dwd_member"]).collect()[0]
    assert row.paymoney == "12.50" and row.qq == "123" and row.uid == 7 and row.ad_id == 0
    assert row.fullname == "Zxx" and row.phone == "138*****5678" and row.password == "******"


def test_key_spellings(spark):
    # Course and point-question lines made up for the test, with both key spellings.
    course = ['{"courseid":1,"sequnece":"a","dt":"d","dn":"s"}', '{"courseid":2,"sequence":"b","dt":"d","dn":"s"}']
    df = spark.createDataFrame([("QzCourse.log", x) for x in course], "log string, line string")
    assert sorted(r.sequence for r in parse_log(df, SPECS["dwd_qz_course"]).collect()) == ["a", "b"]
    pq = ['{"pointid":1,"questtype":3}', '{"pointid":2,"questype":"4"}', '{"pointid":3}']
    df = spark.createDataFrame([("QzPointQuestion.log", x) for x in pq], "log string, line string")
    got = {r.pointid: r.questype for r in parse_log(df, SPECS["dwd_qz_point_question"]).collect()}
    assert got == {1: 3, 2: 4, 3: 0}


@pytest.mark.parametrize("name", sorted(INGEST_QUERIES))
def test_ingest_matches_duckdb(spark, small_root, name):
    df = LandedLogs(spark, small_root).table(INGEST_QUERIES[name])
    missing, extra, n_exp, n_act = bag_diff(df, duckdb_for(small_root), detail_sql(INGEST_QUERIES[name]))
    assert not missing and not extra, (missing, extra)
    assert n_exp == n_act


@pytest.mark.parametrize("name", ["ingest_member", "ingest_qz_answer", "ingest_course_shopping_cart"])
def test_ingest_odd_rows_match_duckdb(spark, odd_root, name):
    df = LandedLogs(spark, odd_root).table(INGEST_QUERIES[name])
    missing, extra, _, _ = bag_diff(df, duckdb_for(odd_root), detail_sql(INGEST_QUERIES[name]))
    assert not missing and not extra, (missing, extra)


def test_only_lines_of_exactly_one_object_count(spark):
    from campuslake.sources.raw import with_object_flag

    # Lines made up for this test; the second group is damaged on purpose.
    good = ['{}', '{"a":1}', ' {"a":"x}"} ', '{"a":{"b":[1]},"dt":"20260601"}', '{"dt":null}']
    bad = ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1} junk }', '{"a":NaN}', '{"a":1},{"b":2}', '[{"a":1}]', 'null', '1', '"x"', '', ' ', '{"a":', "{'a':1}", '{"a":1}]']
    flagged = with_object_flag(spark.createDataFrame([(line,) for line in good + bad], "line string"))
    assert {r.line: r.is_object for r in flagged.collect()} == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}
