"""Jobs that check facts against dimensions or span subject areas: against DuckDB, and hand cases for ties and repeats."""

import pytest

from campuslake.operators.history import repair_history
from campuslake.plans import queries as Q
from campuslake.plans import journeys, quizzes, sales
from campuslake.plans.expected_sql import expected_sql
from campuslake.sources.catalog import DetailSource
from comparison import bag_diff, duckdb_for

JOBS = ["dimension_gap_report", "paper_time_outliers", "mistake_review_list", "courses_bought_together", "site_course_funnel",
        "member_activity_profile", "member_history_repair", "sales_model_build", "study_sessions", "shared_wrong_answers",
        "course_recommendations"]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_jobs_match_sql(spark, request, folder, job):
    root = request.getfixturevalue(folder)
    missing, extra, _, _ = bag_diff(getattr(Q, job)(spark, root), duckdb_for(root), expected_sql()[job])
    assert (missing, extra) == ([], [])


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_revenue_matches_sql_and_adds_up_to_the_payments(spark, request, folder):
    root = request.getfixturevalue(folder)
    key = lambda row: tuple(map(repr, row[:3]))
    got = sorted(map(tuple, Q.course_revenue(spark, root).collect()), key=key)
    want = sorted(duckdb_for(root).sql(expected_sql()["course_revenue"]).fetchall(), key=key)
    assert [row[:4] for row in got] == [row[:4] for row in want]
    assert [row[4] for row in got] == pytest.approx([row[4] for row in want])
    paid = Q.ingest_course_pay(spark, root).distinct().groupBy().agg({"paymoney": "sum"}).first()[0]
    assert sum(row[4] for row in got) == pytest.approx(float(paid))


class Tables(DetailSource):
    def __init__(self, **tables):
        self.tables = tables

    def table(self, name):
        return self.tables[name]


def test_large_baskets_are_paired_in_parts(spark, monkeypatch):
    rows = [(1, "d", "s", c) for c in range(7)] + [(2, "d", "s", c) for c in (0, 1)] * 2 + [(3, "d", "s", 0), (4, "d", "s", 5), (None, "d", "s", 1)]
    carts = spark.createDataFrame(rows, "orderid long, dt string, dn string, courseid long")
    pays = spark.createDataFrame([(1, "d", "s"), (2, "d", "s"), (2, "d", "s"), (3, "d", "s")], "orderid long, dt string, dn string")
    src = Tables(dwd_course_shopping_cart=carts, dwd_course_pay=pays)
    whole = sorted(map(tuple, sales.courses_bought_together(src).collect()))
    monkeypatch.setattr(sales, "BASKET_PART", 2)
    assert sorted(map(tuple, sales.courses_bought_together(src).collect())) == whole
    # Orders 1 and 2 hold both courses; order 3 holds course 0 alone; order 4 is not paid.
    assert ("s", 0, 1, 2, 3, 2 / 3, 2 / 3 / (2 / 3)) in whole
    assert len(whole) == 7 * 6


def test_baskets_of_repeated_lines_and_missing_keys(spark):
    rows = [(1, 7, "d", "s"), (1, 7, "d", "s"), (1, 8, "d", "s"), (2, 8, "d", "s"), (2, None, "d", "s"), (3, None, "d", "s"), (None, 7, "d", "s"), (4, 7, None, "s"), (5, 7, "d", None)]
    carts = spark.createDataFrame(rows, "orderid long, courseid long, dt string, dn string")
    src = Tables(dwd_course_shopping_cart=carts, dwd_course_pay=carts.drop("courseid"))
    # The site has two baskets: courses 7 and 8, and course 8 alone.
    assert sorted(map(tuple, sales.courses_bought_together(src).collect())) == [("s", 7, 8, 1, 1, 1.0, 1.0), ("s", 8, 7, 1, 2, 0.5, 1.0)]


def test_carts_and_payments_are_parsed_once_to_pair_courses(spark, small_root):
    pairs = Q.courses_bought_together(spark, small_root)
    pairs.collect()
    final = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 2


def test_courses_are_scored_in_parts_and_only_the_best_leave_a_task(spark, small_root, monkeypatch):
    whole = sorted(map(tuple, Q.course_recommendations(spark, small_root).collect()))
    monkeypatch.setattr(journeys, "SCORED_PART", 300)
    left = []
    top_rows = journeys.top_rows
    monkeypatch.setattr(journeys, "top_rows", lambda rows, *rest: left.append(rows) or top_rows(rows, *rest))
    assert whole and sorted(map(tuple, Q.course_recommendations(spark, small_root).collect())) == whole
    plan = left[0]._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan
    assert left[0].groupBy("uid", "dn", "courseid").count().where("count > 1").count() == 0


def test_latest_answer_decides_and_ties_count_as_wrong(spark):
    answers = spark.createDataFrame(
        [
            (1, 10, "s", "20260601", "08:00", 0), (1, 10, "s", "20260602", None, 1),  # right at last
            (1, 11, "s", "20260602", "09:00", 1), (1, 11, "s", "20260602", "09:00", 0),  # right and wrong at once
            (1, 12, None, None, None, 0), (0, 13, "s", "20260601", "08:00", 0), (1, 14, "s", "20260601", "08:00", 2),
        ],
        "userid long, questionid long, dn string, dt string, lasttime string, question_answer long",
    )
    questions = spark.createDataFrame(
        [(11, "20260602", "s", "b", None, "x"), (11, "20260602", "s", "a", "c", None), (11, "20260601", "s", "z", "z", "z")],
        "questionid long, dt string, dn string, content string, answer string, analysis string",
    )
    got = sorted(map(tuple, quizzes.mistake_review_list(answers, questions).collect()))
    assert got == [(1, 11, "s", 2, 1, "20260602", "09:00", "b", "c", "x"), (1, 12, None, 1, 1, None, None, None, None, None)]


def test_a_larger_factor_reports_fewer_answers(spark, small_root):
    few, many = (Q.paper_time_outliers(spark, small_root, factor) for factor in (5, 2))
    assert few.count() < many.count()
    assert few.exceptAll(many).count() == 0


def test_repaired_histories_are_sound(spark, odd_root):
    from campuslake.sources.raw import read_raw

    once = repair_history(read_raw(spark, odd_root, "member_zipper"))
    again = repair_history(once)
    assert once.where("repaired").count() > 0
    assert again.where("repaired").count() == 0
    assert once.drop("repaired").exceptAll(again.drop("repaired")).count() == 0
    assert again.groupBy("uid", "dn").agg({"end_time": "max"}).where("`max(end_time)` != '9999-12-31'").count() == 0


def test_unknown_strategies_write_nothing(spark, small_root, scratch_dir):
    import os

    from campuslake.plans.layers import sales_model_build

    with pytest.raises(ValueError, match="unknown strategy"):
        sales_model_build(spark, small_root, scratch_dir, "20260601", "fastest")
    assert os.listdir(scratch_dir) == []


def test_sittings_end_after_a_longer_pause(spark):
    rows = [("10:00:00", 1, 5), ("10:30:00", 0, 5), ("11:00:01", 1, 6), ("11:00:01", 1, 6), ("11:10:00", 1, None)]
    answers = spark.createDataFrame(
        [(1, None, f"2026-06-01 {at}", right, paper) for at, right, paper in rows] + [(1, None, "soon", 1, 5), (0, None, "2026-06-01 10:00:00", 1, 5)],
        "userid long, dn string, lasttime string, question_answer long, paperviewid long",
    )
    got = sorted(tuple(r)[4:] for r in quizzes.study_sessions(answers).collect())
    assert got == [(2, 1, 1), (2, 2, 1)]
    assert quizzes.study_sessions(answers, gap_minutes=31).count() == 1


def test_common_wrong_answers_are_compared_in_parts(spark, small_root, monkeypatch):
    whole = sorted(map(tuple, Q.shared_wrong_answers(spark, small_root, 1).collect()))
    monkeypatch.setattr(quizzes, "USERS_PART", 2)
    assert whole and sorted(map(tuple, Q.shared_wrong_answers(spark, small_root, 1).collect())) == whole


def test_users_with_a_common_wrong_answer_are_shuffled_as_lists(spark):
    answers = spark.createDataFrame(
        [("s", q, "B", u, 0) for q in (1, 2) for u in range(1, 6)] + [("s", 3, "C", 1, 0), ("s", 3, " c", 2, 0), ("s", 3, "C", 9, 1)],
        "dn string, questionid long, useranswer string, userid long, question_answer long",
    )
    found = quizzes.shared_wrong_answers(answers)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(a, b, 2 + (b == 2), 2 + (b == 2)) for a in range(1, 6) for b in range(a + 1, 6)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Generate explode(others") < plan.index("REPARTITION_BY_COL")
